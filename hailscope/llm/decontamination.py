"""Detect benchmark contamination in a corpus with Wu-Manber search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram
of ``window`` words in a benchmark item is a search pattern; shorter items are matched in full.

The n-grams are broadcast, so the documents are never shuffled. Their size is estimated first to
split them into blocks of about ``block_bytes``; each block takes one pass over the corpus.

Null and empty texts have no words and never match. Every row of ``docs`` is searched
independently, regardless of its id. Items that share an id count as one, and an item with a null
id contributes to ``hit_words`` but is omitted from ``item_ids``.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    translate,
    xxhash64,
)

from hailscope.llm.batches import apply_text_udf, broadcast_with_code
from hailscope.llm.frames import checkpoint_frame, text, text_bytes
from hailscope.llm.words import Words
from hailscope.llm.wu_manber import WuManber
from hailscope.operators.joins import estimate_size_bytes

BLOCK_BYTES = 32 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, hit_words, item_ids`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. ``hit_words`` holds the sorted, zero-based
    positions of all matched words, and ``item_ids`` the matching item ids, sorted as strings.
    """
    search_udfs = _searches(benchmark, window, block_bytes)
    results = docs.select(
        "doc_id", "text", next(search_udfs)(text_bytes()).alias("hits")
    )
    for search_udf in search_udfs:
        merged_hits = col("hits")
        for name in ("hit_words", "item_ids"):
            merged_hits = merged_hits.withField(
                name, array_union(f"hits.{name}", f"more.{name}")
            )
        searched = checkpoint_frame(results).withColumn(
            "more", search_udf(text_bytes())
        )
        results = searched.select("doc_id", "text", merged_hits.alias("hits"))
    return results.select(
        "doc_id",
        "hits.n_words",
        sort_array("hits.hit_words").alias("hit_words"),
        sort_array("hits.item_ids").alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark n-gram, leaving the rest unchanged."""
    for block_idx, search_udf in enumerate(_searches(benchmark, window, block_bytes)):
        remaining = checkpoint_frame(docs) if block_idx else docs
        docs = remaining.filter(size(search_udf(text_bytes())["hit_words"]) == 0)
    return docs


def _searches(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Callable[[Column], Column]]:
    """Yield a search UDF for each block of n-grams. There is always at least one block."""
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}")
    windows = checkpoint_frame(_extract_windows(benchmark, window))
    num_blocks = max(1, math.ceil(estimate_size_bytes(windows) / block_bytes))
    for block_idx in range(num_blocks):
        block = windows.filter(
            pmod(xxhash64("phrase", "item_id"), lit(num_blocks)) == block_idx
        )
        yield _make_search_udf(
            broadcast_with_code(benchmark.sparkSession, _WindowIndex(block.toArrow()))
        )


def _make_search_udf(index: Broadcast) -> Callable[[Column], Column]:
    return lambda texts: apply_text_udf(
        lambda batch: index.value.hits(batch), texts, _HITS_SCHEMA
    )


def _extract_windows(benchmark: DataFrame, window: int) -> DataFrame:
    lowercased = translate(text(), string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    phrase = array_join(F.slice("words", col("start"), window), " ").cast("binary")
    windows = items.withColumn("start", explode(starts)).select(
        phrase.alias("phrase"), "item_id"
    )
    return windows.filter(F.length("phrase") > 0).distinct()


class _WindowIndex:
    """Index with one matcher per phrase length, so short items do not limit every skip distance."""

    def __init__(self, windows: pa.Table) -> None:
        self._items = defaultdict(list)
        by_length = defaultdict(list)
        for phrase, item_id in zip(
            *(column.to_pylist() for column in windows.columns), strict=True
        ):
            self._items[phrase].append(item_id)
        for phrase in self._items:
            by_length[phrase.count(b" ") + 1].append(phrase)
        self._searches = [
            WuManber(phrases, length) for length, phrases in by_length.items()
        ]

    def hits(self, texts: pa.Array) -> pa.Array:
        words = Words(texts.to_pylist())
        positions = defaultdict(set)
        phrases = defaultdict(set)
        for matcher in self._searches:
            for text_idx, word_positions, phrase in matcher.occurrences(words):
                positions[text_idx].update(word_positions)
                phrases[text_idx].add(phrase)
        item_ids = {
            text_idx: {item_id for phrase in matches for item_id in self._items[phrase]}
            - {None}
            for text_idx, matches in phrases.items()
        }

        def to_list_array(values: dict[int, set], dtype: pa.DataType) -> pa.Array:
            return pa.array(
                [list(values.get(i, ())) for i in range(len(texts))], pa.list_(dtype)
            )

        return pa.StructArray.from_arrays(
            [
                np.diff(words.first),
                to_list_array(positions, pa.int32()),
                to_list_array(item_ids, pa.string()),
            ],
            ["n_words", "hit_words", "item_ids"],
        )
