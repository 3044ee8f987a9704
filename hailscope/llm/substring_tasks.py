"""Arrow batch functions that run on executors in each step of ``substring_dedup``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailscope.llm.anchors import split_into_passages
from hailscope.llm.batches import (
    SLICE_BYTES,
    flatten_texts,
    slice_batches,
    slice_by_size,
    ranges,
    find_runs,
    rebatch_by_key,
)
from hailscope.llm.suffix_arrays import build_suffix_arrays

# Composite key that identifies a text even when ids are duplicated or null.
TEXT_KEY = ["digest", "doc_id"]


def list_anchors(
    batches: Iterable[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position and anchor of every passage, without its content.

    Passages that are already duplicate candidates within their batch get distinct positive ``copy``
    values, which act as a salt to spread them across partitions. A single marker row with zero
    windows then signals their presence to the other passages with the same anchor.
    """
    for batch in filter(len, batches):
        passages = split_into_passages(*flatten_texts(batch["content"]), length, width)
        _, first_indices, anchor_ids, counts = np.unique(
            passages.anchor, return_index=True, return_inverse=True, return_counts=True
        )
        counts[anchor_ids[passages.periodic]] += 1
        salt = np.where(counts[anchor_ids] > 1, np.arange(len(anchor_ids)) + 1, 0)
        rows = _with_keys(
            batch,
            passages.text,
            start=passages.start,
            windows=passages.windows,
            anchor=passages.anchor,
        )
        yield rows.append_column("copy", pa.array(salt))
        markers = rows.take(first_indices[counts > 1])
        zeros = pa.repeat(0, len(markers))
        yield markers.set_column(3, "windows", zeros).append_column("copy", zeros)


def cut_stretches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent candidate passages into spans and extract the bytes of each span."""
    for batch in slice_batches(batches, "content"):
        rows, starts, windows = _explode_struct_lists(batch["suspects"])
        order = np.lexsort([starts, rows])
        rows = rows[order]
        starts = starts[order]
        windows = windows[order]
        run_starts, _ = find_runs((rows << 32) + starts + windows - windows.cumsum())
        rows = rows[run_starts]
        starts = starts[run_starts]
        windows = np.add.reduceat(windows, run_starts)
        content = _extract_substrings(batch, rows, starts, windows + length - 1)
        yield _with_keys(batch, rows, start=starts, content=content)


def cut_passages(
    batches: Iterable[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Split candidate spans or coarser passages into passages, using ``width``-byte anchors."""
    for batch in slice_batches(batches, "content"):
        passages = split_into_passages(*flatten_texts(batch["content"]), length, width)
        yield _with_keys(
            batch,
            passages.text,
            start=batch["start"].to_numpy()[passages.text] + passages.start,
            anchor=passages.anchor,
            periodic=passages.periodic,
            content=_extract_substrings(
                batch, passages.text, passages.start, passages.windows + length - 1
            ),
        )


def _extract_substrings(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    data, bounds = flatten_texts(batch["content"])
    spans = zip((bounds[rows] + starts).tolist(), sizes.tolist(), strict=True)
    return pa.array([data[start : start + size] for start, size in spans], pa.binary())


def first_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-seen windows. Passages must be grouped by anchor, earliest first."""
    for table in rebatch_by_key(batches, "anchor", 8 * SLICE_BYTES):
        (batch,) = table.combine_chunks().to_batches()
        starts, counts = find_runs(batch["anchor"].to_numpy())
        sizes = pc.binary_length(batch["content"]).to_numpy().astype(np.int64)
        # As in step 1, windows whose anchor occurs only once are unique and need no comparison.
        is_candidate = (counts > 1) | np.asarray(batch["periodic"])[starts]
        unique_rows = starts[~is_candidate]
        windows = sizes[unique_rows] - length + 1
        yield _with_keys(
            batch, unique_rows, start=batch["start"].take(unique_rows), windows=windows
        )

        group_bytes = np.add.reduceat(sizes, starts)[is_candidate]
        for chunk in slice_by_size(group_bytes) if group_bytes.size else ():
            rows = ranges(starts[is_candidate][chunk], counts[is_candidate][chunk])
            yield _find_first_seen_windows(batch.take(rows), length)


def _find_first_seen_windows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, bounds = flatten_texts(batch["content"])
    anchor_starts, _ = find_runs(batch["anchor"].to_numpy())
    suffixes = build_suffix_arrays(data, np.append(bounds[anchor_starts], len(data)))

    is_window_start = np.zeros(len(data), bool)
    is_window_start[ranges(bounds[:-1], np.diff(bounds) - length + 1)] = True
    suffixes = suffixes[is_window_start[suffixes]]
    first_seen = np.sort(
        np.minimum.reduceat(suffixes, _find_prefix_group_starts(data, suffixes, length))
    )

    rows = np.searchsorted(bounds, first_seen, side="right") - 1
    run_starts, counts = find_runs(first_seen + rows - np.arange(len(first_seen)))
    rows = rows[run_starts]
    starts = batch["start"].to_numpy()[rows] + first_seen[run_starts] - bounds[rows]
    return _with_keys(batch, rows, start=starts, windows=counts)


def _find_prefix_group_starts(
    data: bytes, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of suffixes whose first ``length`` bytes differ from the previous one."""
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    chunk_size = max(1, 2**20 // length)
    boundary_masks = [[True]]
    for start in range(0, len(suffixes), chunk_size):
        chunk = windows[suffixes[start : start + chunk_size + 1]]
        boundary_masks.append(chunk[1:] != chunk[:-1])
    return np.flatnonzero(np.concatenate(boundary_masks))


def cut_repeats(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Remove duplicate windows (those in ``suspects`` but not in ``new``) from each text."""
    for batch in slice_batches(batches, "content"):
        data, bounds = flatten_texts(batch["content"])
        is_duplicate = np.zeros(len(data), bool)
        for column, flag in (("suspects", True), ("new", False)):
            rows, start, windows = _explode_struct_lists(batch[column])
            is_duplicate[ranges(bounds[rows] + start, windows)] = flag

        positions = np.flatnonzero(is_duplicate)
        rows = np.searchsorted(bounds, positions, side="right") - 1
        run_starts, counts = find_runs(
            rows + (np.diff(positions, prepend=0) > length).cumsum()
        )
        starts = positions[run_starts]
        ends = positions[run_starts + counts - 1] + length
        rows = rows[run_starts]
        spans = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
        )
        span_offsets = np.searchsorted(rows, np.arange(len(bounds))).astype(np.int32)
        deduplicated = np.delete(
            np.frombuffer(data, np.uint8), ranges(starts, ends - starts)
        )
        offsets = (
            bounds - np.append(0, (ends - starts).cumsum())[span_offsets]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(deduplicated)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )


def _explode_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Explode a list-of-structs column into parent row indices and one array per field."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    fields = (field.to_numpy() for field in lists.flatten().flatten())
    return [np.arange(len(lists)).repeat(counts), *fields]


def _with_keys(batch: pa.RecordBatch, rows: np.ndarray, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in TEXT_KEY} | columns
    )
