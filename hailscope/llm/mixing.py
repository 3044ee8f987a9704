"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's sampling rate is its target word count divided by its actual word count. A document is
emitted ``floor(rate)`` times, plus once more if a hash-seeded draw is below the rate's fractional
part. Text is never shuffled as long as the source table can be broadcast, and tasks run no Python.

A source with few documents or highly skewed document sizes can miss its target widely by chance.
The whole source is then resampled with the next seed (rejective sampling). A source with many
documents is close to its target on the first attempt.

Null text counts as zero words, and a null source is treated as a separate source. A source with no
words or no positive weight has target 0 and contributes no documents. Draws depend on document ID
and text, so reruns are deterministic and identical rows get the same number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hailscope.functions.numeric import null_to_zero
from hailscope.llm.frames import checkpoint_frame, pack_documents, text, with_positions
from hailscope.operators.joins import join_lookup

# Adds a ``weight`` column to a DataFrame with one ``source, source_size`` row per source.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weights:
    """Assign weights by source name; unlisted sources default to ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        names = lit(list(weights)).cast("array<string>")
        values = lit([float(value) for value in weights.values()]).cast("array<double>")
        source_weight = try_element_at(map_from_arrays(names, values), "source")
        return sources.withColumn("weight", coalesce(source_weight, lit(float(others))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_positions(sources, "rank", [asc_nulls_last("source")])
        weight_idx = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(value) for value in weights])[weight_idx]
        )

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Configuration that allocates ``volume`` times the corpus word count to sources by ``weights``.

    Each target is capped at ``max_repeats`` times the source's size; the excess is redistributed by
    weight. Each source uses the first of its ``attempts`` within the relative ``tolerance`` of its
    target, or the closest if none is. With one attempt, all documents are sampled independently.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 4
    seed: int = 0
    tolerance: float = 0.01
    attempts: int = 16

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_repeats < 1:
            raise ValueError(
                "A mixture needs a volume of 0 or more and at least one repeat."
            )
        if self.tolerance < 0 or self.attempts < 1:
            raise ValueError(
                "A mixture needs a tolerance of 0 or more and at least one attempt."
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, rate, copies`` for each document."""
    doc_sizes = checkpoint_frame(
        docs.select("doc_id", _source(), _word_count(), _digest(mixture.seed))
    )
    plan = _with_copies(doc_sizes, _select_sampling_attempts(doc_sizes, mixture))
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to its copy count in ``plan_mix``."""
    doc_sizes = checkpoint_frame(
        docs.select(_source(), _word_count(), _digest(mixture.seed))
    )
    packed_docs = pack_documents(docs, source=_source(), digest=_digest(mixture.seed))
    plan = _with_copies(packed_docs, _select_sampling_attempts(doc_sizes, mixture))
    repeated = plan.select("document", explode(array_repeat(lit(0), col("copies"))))
    return repeated.select("document.*")


def compute_sampling_rates(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``source, source_size, target, rate`` from rows of ``source`` and ``size``."""
    totals = checkpoint_frame(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    limits = {
        "weight": greatest(nanvl("weight", lit(0.0)), lit(0.0)),
        "ceiling": col("source_size") * float(mixture.max_repeats),
    }
    sources = checkpoint_frame(mixture.weights(totals).withColumns(limits))
    target = least(
        "ceiling", col("weight") * _solve_words_per_weight(sources, mixture.volume)
    )
    rate = null_to_zero(try_divide(target, "source_size"))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for words per unit weight, redistributing the excess until no more sources are capped."""
    words_per_weight, capped_count = 0.0, -1
    while True:
        is_capped = col("ceiling") <= col("weight") * words_per_weight
        state = sources.agg(
            count_if(is_capped).alias("full"),
            (F.sum("source_size") * volume).alias("budget"),
            null_to_zero(F.sum(when(is_capped, col("ceiling")))).alias("spent"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if state.full <= capped_count or not state.open_weight:
            return words_per_weight
        words_per_weight = (state.budget - state.spent) / state.open_weight
        capped_count = state.full


def _select_sampling_attempts(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's sampling rate and selected ``attempt``, evaluating all attempts in one pass."""
    rates = compute_sampling_rates(doc_sizes, mixture)
    totals = (F.sum(col("size") * _copy_count(lit(i))) for i in range(mixture.attempts))
    attempt_totals = (
        _join_rates(doc_sizes, rates)
        .groupBy(*rates.columns)
        .agg(array(*totals).alias("totals"))
    )
    target = col("target")
    errors = transform(
        "totals",
        lambda total: greatest(F.abs(total - target), mixture.tolerance * target),
    )
    attempt = (array_position(errors, array_min(errors)) - 1).cast("int")
    return checkpoint_frame(
        attempt_totals.select(*rates.columns, attempt.alias("attempt"))
    )


def _with_copies(df: DataFrame, selected_attempts: DataFrame) -> DataFrame:
    return _join_rates(df, selected_attempts).withColumn(
        "copies", _copy_count(col("attempt"))
    )


def _join_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    rates = rates.withColumnRenamed("source", "rated_source")
    return join_lookup(df, rates, col("source").eqNullSafe(col("rated_source")))


def _copy_count(attempt: Column) -> Column:
    """Return ``floor(rate)``, plus one if a uniform draw from 53 hash bits is below the fractional part."""
    draw = shiftrightunsigned(xxhash64("digest", attempt), 11) / float(2**53)
    base_copies = floor("rate")
    return (base_copies + (draw < col("rate") - base_copies).cast("int")).cast("int")


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _word_count() -> Column:
    return regexp_count(text(), lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size")


def _digest(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text()).alias("digest")
