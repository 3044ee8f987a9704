"""Synthetic test documents, including a range of edge cases."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailscope.runtime import literal_rows

# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = """
    a.b `q anchor chunks component_id content copies details digest document draw fingerprint group
    hits host identity kept matches rank rate recipe row_id salt score sentences shard size slot
    start target words
""".split()

# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["grobnik", "snarfle", "zügnot", "blorpish", "krelk"]

_SYLLABLES = "ka lo mi ré su ta ven dor ñu gal is e".split()


def prose(seed: object, words: int) -> str:
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(words)
    ).strip()


def insulting(seed: int, words: int) -> str:
    tokens = prose(seed, words).split(" ")
    rng = random.Random(seed)
    for i in range(rng.randrange(10), len(tokens), 25):
        tokens[i] = rng.choice(TOXIC_WORDS)
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return ``doc_id, text, source`` rows with nulls, duplicate rows and IDs, and extreme texts."""
    story = prose("story", 400)
    passage = prose("passage", 70)
    texts = [
        *(None, "", " \t\n\x0b\x0c\r", "word", "Word", "\0", "ÄÖ İß 漢字 🙂 x y\x1cz"),
        *(story, story, story + " ", story.replace("ka", "ko", 1), story.upper()),
        *(f"{prose(n, 40)} {passage} {prose(-n, 5 * n)}" for n in range(1, 6)),
        *("a" * 3000, "ab" * 900, "no end " * 3000, "." * 700, prose("long", 70_000)),
        *(prose(100 + n, 3 + 7 * n) for n in range(20)),
    ]
    sources = ["web", "Web", "bücher", None, "web", "𝔞rt", "～"]
    rows = [
        (3 * n - 7, text, sources[n % len(sources)]) for n, text in enumerate(texts)
    ]
    return rows + [
        *(
            rows[8],
            rows[8],
            rows[0],
            (rows[9][0], passage, "web"),
            (2**62, "", "blank"),
        ),
        *[
            (None, story, "web"),
            (None, prose("x", 50), None),
            (None, prose("x", 50), None),
        ],
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that have conflicting names."""
    padded = [(*row, "web")[:3] for row in rows]
    return add_conflicting_columns(
        literal_rows(spark, padded, "doc_id long, text string, source string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, in the same order as ``tests.comparing.collect_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_tables(
    folder: Path, docs: list[tuple], items: list[tuple], labels: list[tuple]
) -> str:
    integer, string = pa.int64(), pa.string()
    for name, rows, fields in (
        ("documents", docs, {"doc_id": integer, "text": string, "source": string}),
        ("benchmark", items, {"item_id": integer, "text": string}),
        ("labels", labels, {"doc_id": integer, "toxic": pa.int32()}),
    ):
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
