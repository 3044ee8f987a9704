"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

Two documents share an edge if the Hamming distance between their fingerprints is at most
``radius``, and each connected component is a duplicate group. No edge is missed: the 64 bits are
split into more than ``radius`` bands, so two such fingerprints match on some bands and share a
bucket. Only distinct fingerprints are compared, and each task returns only a spanning forest of
the edges it found.

An oversized bucket is split into partitions, which are first searched independently. This already
connects most of a large near-duplicate group. Only fingerprints outside the bucket's largest
component are then compared with the other partitions, since more edges within a component are
redundant. If there are many of them, as when several large components share a bucket, the bits
outside the bucket's mask are split into bands again. This yields smaller buckets without losing
any edges.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
shingle. A null, empty or blank text has fingerprint 0 and is matched like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hailscope.llm.batches import (
    apply_text_udf,
    find_runs,
    pickle_by_value,
    rebatch_by_key,
)
from hailscope.llm.bit_slices import find_close_pairs
from hailscope.llm.components import find_connected_components
from hailscope.llm.frames import (
    checkpoint_frame,
    identity,
    join_salted,
    checkpoint_with_row_id,
    select_one_row_per_identity,
    text_bytes,
)
from hailscope.operators.frames import union_all
from hailscope.operators.joins import join_lookup

HASH_SEED = 42

# Buckets with more fingerprints than this are split into partitions of about this size.
TILE_SIZE = 2048

_SHINGLES_PER_BATCH = 2**16 - 1
_MAX_AGREEING_PARTS = 4

# A bucket that is still oversized after this many refinements is compared as is, tile by tile.
_MAX_REFINEMENTS = 4


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a signed long: the bitwise majority of shingle XXH64s."""
    if shingle_words < 1:
        raise ValueError(f"A shingle has at least one word, not {shingle_words}")

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return apply_text_udf(hash_texts, text_bytes(), "long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each row's ``doc_id, fingerprint`` and ``component_id``, its component's smallest id.

    Rows with null ids are matched as usual, but ``component_id`` is null only if every id in the
    component is null.
    """
    rows = checkpoint_with_row_id(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    with_roots = checkpoint_frame(
        with_component_roots(checkpoint_frame(distinct), radius, tile_size)
    )
    component_ids = with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    labelled = checkpoint_frame(
        join_salted(with_roots, component_ids, "root", spread_by="fingerprint")
    )
    return join_salted(rows, labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Keep exactly one unmodified row per component, choosing the smallest id (nulls last)."""
    rows = docs.select(identity(), fingerprint(shingle_words).alias("fingerprint"))
    min_identity = F.min("identity").alias("identity")
    distinct = checkpoint_frame(rows.groupBy("fingerprint").agg(min_identity))
    return select_one_row_per_identity(
        docs,
        with_component_roots(distinct, radius, tile_size)
        .groupBy("root")
        .agg(min_identity),
    )


def with_component_roots(
    distinct: DataFrame, radius: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component.

    The input must be checkpointed and unique on ``fingerprint``.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"The radius must be from 0 to 31 bits, not {radius}")
    entries = _build_bucket_entries(
        distinct, build_bucket_masks(distinct.count(), radius, tile_size)
    )
    partition_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    oversized = checkpoint_frame(partition_counts.filter("parts > 1"))
    partitioned = join_lookup(entries, oversized, ["bucket"], "left").withColumn(
        "part", _hash_partition("parts")
    )

    local_tiles = partitioned.withColumns(
        {"tile": xxhash64("bucket", "part"), "asks": lit(True)}
    )
    roots = find_connected_components(_find_edges(local_tiles, radius))
    if not oversized.isEmpty():
        members = _join_roots(
            partitioned.filter("parts > 1").select(*entries.columns), roots
        )
        tiles = _build_minority_tiles(
            union_all(list(_refine_buckets(members, radius, tile_size)))
        )
        roots = find_connected_components(_find_edges(tiles, radius).union(roots))
    return _join_roots(distinct, roots)


def build_bucket_masks(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Build signed bitmasks such that fingerprints within ``radius`` match under at least one.

    Of ``radius + k`` bands, ``k`` must match. Uses the smallest ``k`` that keeps buckets well
    below ``tile_size``, assuming ``n_fingerprints`` uniformly distributed fingerprints.
    """
    for n_matching in range(1, _MAX_AGREEING_PARTS + 1):
        n_bands = radius + n_matching
        if n_fingerprints >> (64 * n_matching // n_bands) <= tile_size // 4:
            break
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    bucket_masks = [sum(subset) for subset in combinations(band_masks, n_matching)]
    return np.array(bucket_masks, np.uint64).view(np.int64).tolist()


def _build_bucket_entries(distinct: DataFrame, masks: list[int]) -> DataFrame:
    return _assign_buckets(
        distinct.select("fingerprint"), lit(masks).cast("array<long>")
    )


def _assign_buckets(rows: DataFrame, masks: Column) -> DataFrame:
    """Emit each row once per ``mask``, with a ``bucket`` key hashed from the masked fingerprint."""
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    return rows.withColumn("mask", explode(masks)).withColumn("bucket", bucket)


def _refine_buckets(
    members: DataFrame, radius: int, tile_size: int
) -> Iterator[DataFrame]:
    """Yield, per refinement level, members joined to their ``_find_unresolved_buckets`` row.

    Refining replicates a member ``radius + 1`` times and tiling replicates it ``stray_parts``
    times, so each bucket uses the cheaper strategy. Both find the same edges.
    """
    join_keys = ["bucket", "mask"]
    for level in range(_MAX_REFINEMENTS + 1):
        members = checkpoint_frame(members)
        buckets = checkpoint_frame(_find_unresolved_buckets(members, tile_size))
        should_refine = (col("stray_parts") > radius + 1) & lit(
            level < _MAX_REFINEMENTS
        )
        yield join_lookup(members, buckets.filter(~should_refine), join_keys)
        to_refine = buckets.filter(should_refine).select(
            *join_keys, _refine_masks(radius + 1).alias("finer")
        )
        if to_refine.isEmpty():
            return
        members = _assign_buckets(
            join_lookup(members, to_refine, join_keys), col("finer")
        ).drop("finer")


def _find_unresolved_buckets(members: DataFrame, tile_size: int) -> DataFrame:
    """Find buckets that contain more than one component.

    ``largest`` is the root of the largest component. ``parts`` and ``stray_parts`` are the
    partition counts for all members and for members outside that component, respectively.
    """
    component_sizes = members.groupBy("bucket", "mask", "root").count()
    buckets = component_sizes.groupBy("bucket", "mask").agg(
        max_by("root", struct("count", "root")).alias("largest"),
        ceil(F.sum("count") / tile_size).alias("parts"),
        ceil((F.sum("count") - F.max("count")) / tile_size).alias("stray_parts"),
    )
    return buckets.filter("stray_parts > 0")


def _refine_masks(n_bands: int) -> Column:
    """Return ``n_bands`` copies of ``mask``, with its unset bits distributed round-robin."""
    mask = col("mask")
    bits = expr("transform(sequence(0, 63), at -> shiftleft(1L, at))")
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(unset_bits, lambda _, index: index % n_bands == band)
        return aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_bands - 1)), extend_mask)


def _build_minority_tiles(members: DataFrame) -> DataFrame:
    """Build tiles comparing members outside a bucket's largest component with the whole bucket."""

    def explode_partitions(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    minority = members.filter(col("root") != col("largest"))
    probes = minority.withColumns(
        {"row": _hash_partition("stray_parts"), "asks": lit(True)}
    )
    candidates = members.withColumns(
        {
            "row": explode_partitions("stray_parts"),
            "asks": lit(False),
            "part": _hash_partition("parts"),
        }
    )
    combined = probes.withColumn("part", explode_partitions("parts")).unionByName(
        candidates
    )
    return combined.withColumn("tile", xxhash64("bucket", "part", "row"))


def _hash_partition(count_col: str) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), count_col)


def _join_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        roots.toDF("fingerprint", "root").hint("merge"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _find_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Find edges connecting each probe (``asks``) to all near duplicates in its ``tile``."""
    partitioned = tiles.select("tile", "fingerprint", "asks").repartition("tile")
    search_fn = pickle_by_value(partial(_find_spanning_edges, radius=radius))
    return partitioned.sortWithinPartitions("tile", desc("asks")).mapInArrow(
        search_fn, "a long, b long"
    )


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        fingerprints = tiles["fingerprint"].to_numpy()
        starts, lengths = find_runs(tiles["tile"].to_numpy())
        ends = np.where(tiles["asks"].to_numpy(), (starts + lengths).repeat(lengths), 0)
        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        for left, right in find_close_pairs(fingerprints.view(np.uint64), ends, radius):
            roots = _union_sets(roots, nodes[left], nodes[right])
        has_parent = roots != np.arange(len(values))
        yield pa.record_batch({"a": values[has_parent], "b": values[roots[has_parent]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")).size:
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )
