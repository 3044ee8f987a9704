"""Named corpus queries, each applying one operator to a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    char_length,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from hailscope.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    licenses,
    mixing,
    sharding,
    simhash,
    substring_dedup,
    token_records,
    toxicity,
)
from hailscope.llm.frames import text, text_bytes
from hailscope.runtime import scratch_dir

MIXTURE = mixing.Mixture(
    mixing.round_robin_weights([3, 1, 2]), volume=1.5, max_repeats=2
)
LAYOUT = sharding.Layout(shards=16)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding the site template and boilerplate."""
    articles = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", char_length("text").cast("long"))


def chunk_recipe_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id to keep."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.exact_duplicates(docs, text_sha256=sha2(text(), 256))


def best_fit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size; identical texts share a shard."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.plan_shards(docs, LAYOUT, text_crc32=crc32(text_bytes())).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_record_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record.

    ``output`` defaults to shared scratch space. The vocabulary is ``byte_bpe_50k.json`` in
    ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = output or scratch_dir(spark)
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    index = token_records.write_records(
        read_table(spark, data_dir, "documents"), path, vocab_path
    )
    return token_records.read_records(index, path, as_bytes=True).select(
        "doc_id",
        "start",
        expr("length(tokens) div 4").alias("n_tokens"),
        crc32("tokens").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    hits = decontamination.find_benchmark_hits(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix 1.5 times the corpus size."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common license notices in each document and report the best containment score."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        array_join("matches.license", ",").alias("licenses"),
        size("matches").cast("long").alias("n_licenses"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of 100-byte substrings and report per-document removal stats."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 4)."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


QUERIES = (
    page_main_text,
    chunk_recipe_dedup,
    best_fit_shards,
    token_record_export,
    benchmark_contamination,
    source_mix,
    toxicity_scores,
    license_scan,
    repeated_substring_removal,
    simhash_groups,
)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a model on the labelled documents, holding out a third of the ids for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
