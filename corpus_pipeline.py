"""Preprocess raw documents into training shards.

Each stage takes the Spark session, the previous stage's output and the input table directory.
``run`` checkpoints each result as Parquet in shared storage before the next stage reads it, so
completed stages are not recomputed after an executor failure or a restart.

Null text is treated as empty, and duplicate rows and null IDs are allowed. All stages except the
last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from hailscope.llm import decontamination, mixing, sharding, simhash, toxicity
from hailscope.llm.queries import LAYOUT, MIXTURE, read_table, train_toxicity_model
from hailscope.runtime import scratch_dir
from hailscope.session import build_session
from hailscope.sources.table import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data and drop documents scoring 0.7 or higher."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the lowest-ID row per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their original IDs."""
    return mixing.mix(docs, MIXTURE)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to 16 shards of similar byte size, adding ``size``, ``shard`` and ``slot``."""
    return sharding.shard_documents(docs, LAYOUT)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and publish each result under its stage name.

    Results are written to ``output_dir``, or to a new directory in shared scratch space. Stages
    already published in ``output_dir`` are skipped.
    """
    base_dir = output_dir or scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{base_dir}/{name}")
        docs = (
            table.read() if table.exists else table.replace(stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where results go"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output).groupBy("shard").sum(
        "size"
    ).show()
