"""Remove long duplicate substrings from a corpus using suffix arrays.

A window is any ``length`` consecutive bytes of one text. It is a duplicate if the same bytes also
start earlier, either in a document with a smaller id or in the same document. A whole corpus is too
large to suffix-sort on one machine, so Spark first groups the windows that could match:

1. Texts are split into passages whose windows share an anchor, as identical windows always do.
   Only anchors are shuffled to find those that occur more than once.
2. The text segments with such anchors are extracted. Segments, and then passages, are deduplicated
   to their earliest occurrence, so each is sorted only once however many copies exist.
3. One suffix array is built per anchor. Identical windows are adjacent in it, and the first
   occurrence of each is kept. All other windows in the segments from step 2 are duplicates.
4. If an anchor has too many distinct passages, they are split again with longer anchors, up to the
   window length. This limits task skew without missing any matches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    struct,
    xxhash64,
)

from hailscope.llm import substring_tasks as tasks
from hailscope.llm.batches import pickle_by_value
from hailscope.llm.frames import checkpoint_frame, id_type, text_bytes
from hailscope.llm.substring_tasks import TEXT_KEY
from hailscope.operators.frames import union_all
from hailscope.operators.joins import join_lookup

# Maximum total passage bytes per suffix array.
SORT_BYTES = 8192

MAX_LENGTH = 2**16

_WINDOWS_SCHEMA = "start long, windows long"
_SEGMENT_SCHEMA = "start long, content binary"
_PASSAGE_SCHEMA = "start long, anchor long, periodic boolean, content binary"
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeats(
    docs: DataFrame, length: int = 100, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Return each row's ``doc_id, n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    Duplicate windows are detected on the original input, and all their bytes are removed. ``spans``
    are the maximal ``start, end`` ranges of removed UTF-8 bytes, so a span may split a character;
    use Spark's ``make_valid_utf8`` to convert ``kept`` back to text.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null ids sort
    last. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by hash.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"Repeats are 1 to {MAX_LENGTH} bytes long, not {length}")
    texts = docs.select(
        xxhash64("doc_id", text_bytes()).alias("digest"),
        "doc_id",
        text_bytes().alias("content"),
    )
    anchor_widths = sorted({max(1, length * 2 // 5), max(1, length * 4 // 5), length})
    candidates = checkpoint_frame(
        _find_candidate_passages(texts, length, anchor_widths[0])
    )
    candidate_texts = _join_on_text_key(texts, candidates, "inner")
    segments = _keep_earliest_copies(
        _map_in_arrow(
            candidate_texts, tasks.cut_stretches, _SEGMENT_SCHEMA, length=length
        )
    )
    first_seen = _find_first_seen_windows(
        _build_sortable_passages(segments, length, anchor_widths, sort_bytes), length
    )

    annotated = _join_on_text_key(
        texts,
        checkpoint_frame(_join_on_text_key(candidates, first_seen, "left")),
        "left",
    )
    dedup_fn = pickle_by_value(partial(tasks.cut_repeats, length=length))
    return annotated.mapInArrow(dedup_fn, f"doc_id {id_type(docs)}, {_RESULT_SCHEMA}")


def _find_candidate_passages(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Collect passages with a repeated anchor into ``suspects``, one row per text key."""
    # Sort so that a retried task builds the same batches and sends rows to the same partitions.
    ordered = texts.sortWithinPartitions("digest")
    fields = f"{_WINDOWS_SCHEMA}, anchor long, copy long"
    anchors = _map_in_arrow(
        ordered, tasks.list_anchors, fields, length=length, width=width
    )
    counted = anchors.withColumn(
        "seen", count("*").over(Window.partitionBy("anchor", "copy"))
    )
    candidates = counted.filter("windows > 0 AND (copy > 0 OR seen > 1)")
    candidate_set = collect_set(struct("start", "windows")).alias("suspects")
    return candidates.groupBy(*TEXT_KEY).agg(candidate_set)


def _build_sortable_passages(
    segments: DataFrame, length: int, anchor_widths: list[int], sort_bytes: int
) -> DataFrame:
    """Build distinct passages, using the shortest anchors that keep each group small enough."""
    sortable, remaining = [], segments
    for width in anchor_widths:
        passages = _map_in_arrow(
            remaining, tasks.cut_passages, _PASSAGE_SCHEMA, length=length, width=width
        )
        distinct = _keep_earliest_copies(passages)
        within_limit, remaining = (
            _split_by_group_size(distinct, sort_bytes)
            if width < length
            else (distinct, None)
        )
        sortable.append(within_limit)
    return union_all(sortable)


def _find_first_seen_windows(passages: DataFrame, length: int) -> DataFrame:
    """Use suffix arrays to collect each text's runs of first-seen windows into ``new``."""
    sort_keys = ["anchor", asc_nulls_last("doc_id"), "digest", "start"]
    ordered = passages.repartition("anchor").sortWithinPartitions(*sort_keys)
    first_seen = _map_in_arrow(
        ordered, tasks.first_occurrences, _WINDOWS_SCHEMA, length=length
    )
    return first_seen.groupBy(*TEXT_KEY).agg(
        collect_list(struct("start", "windows")).alias("new")
    )


def _map_in_arrow(
    rows: DataFrame, map_fn: Callable, fields: str, **kwargs: int
) -> DataFrame:
    schema = f"digest long, doc_id {id_type(rows)}, {fields}"
    return rows.mapInArrow(pickle_by_value(partial(map_fn, **kwargs)), schema)


def _join_on_text_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    renamed = right.withColumnsRenamed({name: f"other_{name}" for name in TEXT_KEY})
    conditions = [col(name).eqNullSafe(col(f"other_{name}")) for name in TEXT_KEY]
    return left.join(renamed.hint("merge"), conditions, how).drop(
        "other_digest", "other_doc_id"
    )


def _keep_earliest_copies(rows: DataFrame) -> DataFrame:
    position = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "start")
    dedup_keys = [name for name in rows.columns if name not in (*TEXT_KEY, "start")]
    deduplicated = rows.groupBy(*dedup_keys).agg(F.min(position).alias("place"))
    return checkpoint_frame(deduplicated.select("place.*", *dedup_keys).drop("unnamed"))


def _split_by_group_size(
    passages: DataFrame, sort_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split passages into those whose anchor group fits one suffix array and the rest."""
    group_sizes = passages.groupBy("anchor").agg(
        F.sum(F.length("content")).alias("load")
    )
    oversized = checkpoint_frame(group_sizes.filter(col("load") > sort_bytes))
    joined = join_lookup(passages, oversized, ["anchor"], "left")
    return tuple(
        joined.filter(f"load IS {null_check}").drop("load")
        for null_check in ("NULL", "NOT NULL")
    )
