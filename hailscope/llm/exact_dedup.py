"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Each text is split at content-defined boundaries, each distinct chunk gets a short id, and the
text's recipe is its ordered list of chunk ids. Ids are checked for collisions: chunks are
deduplicated by content, and no two distinct chunks may share an id. Two texts are therefore equal
if and only if their recipes are, so recipes serve as the grouping and join key. Text is shuffled
once, as chunks that have been deduplicated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from hailscope.llm.frames import (
    identity,
    join_salted,
    checkpoint_with_row_id,
    select_one_row_per_identity,
    text,
)

# Candidate chunk boundaries follow a sentence, a line or 256 characters without either.
_SENTENCE_PATTERN = r"(?s)[^.\n]{0,255}."

# A chunk ends where the sentence hash is a multiple of MEAN_SENTENCES, or at MAX_SENTENCES.
MEAN_SENTENCES = 16
MAX_SENTENCES = 128

_DIGEST_BYTES = 32


def exact_duplicates(
    docs: DataFrame, id_bytes: int = 12, **described: Column
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the ``described`` expressions for each row.

    Each group of equal texts keeps exactly one row, the one with the largest id, even if that id is
    duplicated. Null ids sort lowest, and null text is treated as empty. ``id_bytes`` is the initial
    chunk id width to try; it does not affect the result.
    """
    id_width = find_collision_free_id_bytes(docs, id_bytes)
    details = struct(
        "doc_id", *(value.alias(name) for name, value in described.items())
    )
    chunked = _split_into_chunks(docs, details.alias("details"))
    recipes = checkpoint_with_row_id(
        chunked.select("details", _chunk_recipe(id_width).alias("recipe"))
    )
    groups = recipes.groupBy("recipe").agg(
        F.max(struct("details.doc_id", "row_id")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return join_salted(recipes, groups, "recipe").select(
        "details.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_id") == col("keeper.row_id")).alias("kept"),
        *(col("details")[name].alias(name) for name in described),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, returning the original rows that ``exact_duplicates`` keeps."""
    return select_one_row_per_identity(
        docs, exact_duplicates(docs, identity=identity()).filter("kept")
    )


def find_collision_free_id_bytes(docs: DataFrame, id_bytes: int = 12) -> int:
    """Return a chunk id width with no hash collisions, doubling from ``id_bytes`` as needed."""
    if not 1 <= id_bytes <= _DIGEST_BYTES:
        raise ValueError(
            f"Chunk identifiers have 1 to {_DIGEST_BYTES} bytes, not {id_bytes}"
        )
    while (
        build_chunk_store(docs, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .count()
    ):
        if id_bytes == _DIGEST_BYTES:
            raise RuntimeError("Two different chunks have the same SHA-256 digest.")
        id_bytes = min(2 * id_bytes, _DIGEST_BYTES)
    return id_bytes


def build_chunk_store(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Return each distinct ``chunk`` with its ``chunk_id``.

    Ids are unique at the width returned by ``find_collision_free_id_bytes``.
    """
    chunks = _split_into_chunks(docs).select(explode_outer("chunks").alias("chunk"))
    unique_chunks = chunks.filter(col("chunk").isNotNull()).distinct()
    return unique_chunks.select(
        _chunk_id(col("chunk"), id_bytes).alias("chunk_id"), "chunk"
    )


def build_chunk_recipes(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Return ``doc_id`` and ``recipe``, the ordered chunk ids that reconstruct the text."""
    return _split_into_chunks(docs, col("doc_id")).select(
        "doc_id", _chunk_recipe(id_bytes).alias("recipe")
    )


def _split_into_chunks(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols`` and a ``chunks`` array, which is empty for an empty text."""
    sentences = col("sentences")
    ends = col("ends")

    def get_boundary(sentence: Column, index: Column) -> Column:
        is_boundary = pmod(xxhash64(sentence), lit(MEAN_SENTENCES)) == 0
        return when(is_boundary | (index + 1 == size(sentences)), index + 1)

    def build_chunk(chunk_start: Column, end: Column) -> Column:
        # Inside a lambda, slice() would copy all sentences of the text for every chunk.
        indices = sequence(chunk_start, least(end, chunk_start + MAX_SENTENCES) - 1)
        return array_join(transform(indices, lambda index: sentences[index]), "")

    def split_segment(end: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        chunk_starts = sequence(start, end - 1, lit(MAX_SENTENCES))
        return transform(
            chunk_starts, lambda chunk_start: build_chunk(chunk_start, end)
        )

    return (
        docs.select(
            *passthrough_cols,
            regexp_extract_all(text(), lit(_SENTENCE_PATTERN), 0).alias("sentences"),
        )
        .withColumn("ends", array_compact(transform(sentences, get_boundary)))
        .withColumn("chunks", flatten(transform(ends, split_segment)))
        .drop("sentences", "ends")
    )


def _chunk_recipe(id_bytes: int) -> Column:
    return transform("chunks", lambda chunk: _chunk_id(chunk, id_bytes))


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return unhex(substring(sha2(chunk, 256), 1, 2 * id_bytes))
