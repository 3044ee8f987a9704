"""License detection with MinHash LSH and exact containment, using only DataFrame functions.

Texts are split into lowercase three-word shingles, and MinHash bands are computed over sliding
windows of four shingles. A band collision with a template window makes that template a candidate.
The match is confirmed if one passage contains enough of the template's shingles, compared as strings.

The bands are tuned so that a passage meeting the containment threshold is retrieved with at least
the target recall, regardless of its position or the text's length. The band count covers the worst
case: a window that shares a single shingle with a three-word notice. Longer templates guarantee a
more similar window, so they use as many rows per band as recall allows, reducing false positives.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from hailscope.llm.frames import checkpoint_frame, checkpoint_with_row_id, text
from hailscope.llm.license_notices import build_license_templates
from hailscope.operators.joins import join_lookup

SHINGLE_WORDS = 3
WINDOW = 4
STRIDE = 2
MAX_ROWS_PER_BAND = 3


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    min_recall: float = 0.999,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, a ``license, containment`` array sorted by license.

    ``templates`` has ``license`` and ``text`` columns, and a license may have several templates.
    Containment is the fraction of a template's distinct shingles found in one passage of about twice
    its length. A partial match is dropped if a better match covers all its shingles, as happens
    between versions of a license. Any match subsumed by another license's match (such as BSD-2-Clause
    by BSD-3-Clause) is also dropped if the other has a higher margin: matched minus missing shingles.

    Null and empty texts match nothing, and identical texts get the same matches regardless of ID.
    Templates with a null license or fewer than three words never match.
    """
    if not (0 < min_containment <= 1 and 0 < min_recall < 1):
        raise ValueError("Containment must be in (0, 1], and recall in (0, 1).")
    raw_templates = (
        build_license_templates(docs.sparkSession) if templates is None else templates
    )
    tokenized = raw_templates.select("license", _words().alias("words")).filter(
        col("license").isNotNull()
    )
    indexed_templates = checkpoint_with_row_id(tokenized.distinct()).withColumnRenamed(
        "row_id", "template"
    )
    texts = docs.select("doc_id", "text", unhex(sha2(text(), 256)).alias("digest"))

    candidates = checkpoint_frame(
        _retrieve_candidates(texts, indexed_templates, min_containment, min_recall)
    )
    matches = checkpoint_frame(
        _verify_candidates(texts, candidates, indexed_templates, min_containment)
    )
    with_matches = join_lookup(
        texts.select("doc_id", "digest"), matches, ["digest"], "left"
    )
    return with_matches.select("doc_id", coalesce("matches", array()).alias("matches"))


def band_count(min_recall: float) -> int:
    """Return how many one-row bands (a multiple of eight) reach ``min_recall`` on one shared shingle."""
    return 8 * math.ceil(math.log(1 - min_recall) / math.log(1 - 1 / WINDOW) / 8)


def rows_per_band(
    shingle_count: Column, min_containment: float, min_recall: float
) -> Column:
    """Return the maximum rows per band that still meets ``min_recall`` for a template of this size.

    The allowed missing shingles are spread across the passage's non-overlapping windows, so the best
    window is missing at most the mean. Short passages may only partially overlap a window.
    """
    max_missing = floor(shingle_count * (1 - min_containment) + 1e-9)
    full_windows = floor((shingle_count - STRIDE + 1) / WINDOW)
    partial_overlap = least(shingle_count, lit(WINDOW - STRIDE + 1)) - max_missing
    best_overlap = when(
        full_windows > 0, WINDOW - floor(max_missing / full_windows)
    ).otherwise(partial_overlap)
    intersection = greatest(best_overlap, lit(1))
    jaccard = intersection / (WINDOW + least(shingle_count, lit(WINDOW)) - intersection)
    min_collision_prob = 1 - (1 - min_recall) ** (1 / band_count(min_recall))
    feasible_rows = (
        when(jaccard**rows >= min_collision_prob, rows)
        for rows in range(2, MAX_ROWS_PER_BAND + 1)
    )
    return greatest(lit(1), *feasible_rows)


def _retrieve_candidates(
    texts: DataFrame, templates: DataFrame, min_containment: float, min_recall: float
) -> DataFrame:
    """Return ``digest`` and candidate ``templates`` for texts with at least one band collision."""
    shingle_count = size("words") - (SHINGLE_WORDS - 1)
    tuned_templates = templates.filter(shingle_count > 0).withColumn(
        "rows", rows_per_band(shingle_count, min_containment, min_recall)
    )
    num_bands = band_count(min_recall)
    signature = (_min_hash(row).alias(f"row_{row}") for row in range(MAX_ROWS_PER_BAND))
    index = (
        _explode_bands(tuned_templates, 1, num_bands)
        .select("template", "rows", *signature)
        .distinct()
    )

    # The first MinHash row is the join key, so the rest are only hashed for the few matching bands.
    probes = _explode_bands(
        texts.select("digest", _words().alias("words")), STRIDE, num_bands
    )
    residual_conditions = (
        (col("rows") <= row) | (_min_hash(row) == col(f"row_{row}"))
        for row in range(1, MAX_ROWS_PER_BAND)
    )
    join_condition = reduce(and_, residual_conditions, _min_hash(0) == col("row_0"))
    pairs = (
        join_lookup(probes, checkpoint_frame(index), join_condition)
        .select("digest", "template")
        .distinct()
    )
    return pairs.groupBy("digest").agg(collect_list("template").alias("templates"))


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    templates: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Return ``digest`` and ``matches`` for candidates that pass the exact containment check."""
    shingles = _shingles(lambda *words: concat_ws(" ", *words))
    candidate_texts = join_lookup(
        texts.drop("doc_id"), candidates, ["digest"]
    ).dropDuplicates(["digest"])
    text_shingles = (
        candidate_texts.withColumn("words", _words())
        .select("digest", "templates", posexplode(shingles).alias("at", "shingle"))
        .select("digest", "at", "shingle", explode("templates").alias("template"))
    )
    shingled_templates = templates.withColumn(
        "shingles", array_distinct(shingles)
    ).withColumns(
        {"size": size("shingles"), "reach": ceil(size("words") / min_containment)}
    )
    template_shingles = shingled_templates.withColumn(
        "shingle", explode("shingles")
    ).drop("words", "shingles")

    # Passages overlap by half, so any span of ``reach`` words falls entirely within one passage.
    passage_idx = floor(col("at") / col("reach"))
    margin = (2 * size("found") - col("size")).alias("margin")
    match_struct = struct("license", "containment", "found", margin)
    verified = (
        join_lookup(text_shingles, template_shingles, ["template", "shingle"])
        .withColumn("passage", explode(array(passage_idx - 1, passage_idx)))
        .groupBy("digest", "template", "license", "size", "passage")
        .agg(collect_set("shingle").alias("found"))
        .withColumn("containment", size("found") / col("size"))
        .filter(col("containment") >= min_containment)
        .groupBy("digest", "template")
        .agg(max_by(match_struct, struct("containment", "passage")).alias("match"))
        .groupBy("digest")
        .agg(collect_list("match").alias("held"))
    )

    def subsumes(other: Column, match: Column) -> Column:
        is_better = (other.containment > match.containment) | (
            other.margin > match.margin
        )
        is_subset = size(array_except(match.found, other.found)) == 0
        return (other.license != match.license) & is_better & is_subset

    def outranks(other: Column, match: Column) -> Column:
        return (other.license == match.license) & (
            other.containment > match.containment
        )

    def drop_dominated(
        dominates: Callable[[Column, Column], Column], matches: Column
    ) -> Column:
        return F.filter(
            matches,
            lambda match: ~exists(matches, lambda other: dominates(other, match)),
        )

    # Filter in two passes; in one, matches of two related licenses could all eliminate each other.
    best_matches = drop_dominated(outranks, drop_dominated(subsumes, col("held")))
    license_scores = transform(
        best_matches, lambda match: match.dropFields("found", "margin")
    )
    sorted_matches = sort_array(array_distinct(license_scores))
    return verified.select("digest", sorted_matches.alias("matches"))


def _explode_bands(tokenized: DataFrame, stride: int, num_bands: int) -> DataFrame:
    """Return one row per window and ``band``, with the window's shingle hashes and the band's ``seed``."""
    hashed = tokenized.withColumn("hashes", _shingles(xxhash64)).drop("words")
    max_start = greatest(size("hashes") - WINDOW + stride - 1, lit(0))
    starts = when(size("hashes") > 0, sequence(lit(0), max_start, lit(stride)))
    hash_columns = {
        f"hash_{i}": coalesce(get("hashes", col("at") + i), get("hashes", "at"), lit(0))
        for i in range(WINDOW)
    }
    seeds = lit([_seed(f"band {band}") for band in range(num_bands)])
    windows = (
        hashed.withColumn("at", explode(starts))
        .withColumns(hash_columns)
        .drop("hashes", "at")
    )
    return windows.select("*", posexplode(seeds).alias("band", "seed"))


def _min_hash(row: int) -> Column:
    """Return the MinHash of a window's shingles for the given row of a band.

    With independent hash functions, a short template could hash high in all bands and be missed far
    more often than average. The first row is therefore stratified: each shingle gets priority in one
    of every eight bands, selected by its own hash bits. Each band is still an unbiased MinHash.
    """
    seed = col("seed").bitwiseXOR(_seed(f"row {row}"))
    band = col("band")

    def hash_shingle(shingle: Column) -> Column:
        value = shiftrightunsigned(xxhash64(shingle.bitwiseXOR(seed)), 2)
        band_selector = call_function("shiftright", shingle, shiftright(band, 3) * 3)
        penalty_bit = (band_selector.bitwiseXOR(band).bitwiseAND(7) != 0).cast("long")
        return value if row else value.bitwiseOR(shiftleft(penalty_bit, 62))

    return least(*(hash_shingle(col(f"hash_{i}")) for i in range(WINDOW)))


def _seed(name: str) -> int:
    return random.Random(name).getrandbits(63)


def _words() -> Column:
    return regexp_extract_all(lower(text()), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to every ``SHINGLE_WORDS``-word shingle of the ``words`` column."""
    words = col("words")
    max_start = size("words") - SHINGLE_WORDS
    starts = when(max_start >= 0, sequence(lit(0), max_start)).otherwise(array())
    return transform(
        starts, lambda start: combine(*(words[start + i] for i in range(SHINGLE_WORDS)))
    )
