"""A pair of interpolated Kneser-Ney word bigram models, one per text class.

For class ``c``, with discount ``D``::

    P_c(w | v) = max(n_c(v w) - D, 0) / n_c(v)  +  backoff_c(v) * P_c(w)
    P_c(w)     = max(k_c(w) - D, 0) / K_c       +  backoff_c * P_shared(w)

``n`` is the occurrence count, ``k`` is the continuation count (distinct words preceding ``w``), and
``K`` is the sum of ``k``. Mass discounted from ``k`` in both classes forms the shared backoff counts.

Class-specific counts are kept only for n-grams whose document frequency is at least twice as high
in one class, with statistical significance. All other n-grams, including all rare ones, are fully
discounted and take their probability from the shared counts. This makes them neutral, whereas
smoothing each class separately would favour the class that happened to contain them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
)

from hailscope.functions.numeric import null_to_zero
from hailscope.llm.batches import slice_batches, mix64, pickle_by_value
from hailscope.llm.frames import checkpoint_frame
from hailscope.llm.words import Words
from hailscope.operators.joins import semi_join

DISCOUNT = 0.75
MIN_RATIO = 2.0

_CLASSES = (0, 1)


@dataclass(frozen=True)
class ModelPair:
    """Both models, stored as log-ratios of class 1 to class 0 and indexed by sorted hashes."""

    words: np.ndarray
    word_ratios: np.ndarray
    leftover_ratios: np.ndarray
    bigrams: np.ndarray
    bigram_ratios: np.ndarray
    shared_ratio: float

    def mean_log_ratios(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of class 1 to class 0.

        A text with no words gets the ratio of an out-of-vocabulary word.
        """
        words = Words(texts)
        hashes = words.hashes()
        word_counts = np.diff(words.first)
        doc_idx = np.arange(len(texts)).repeat(word_counts)
        deltas = np.zeros(len(hashes))
        positions, model_idx = _lookup_sorted(self.words, hashes)
        deltas[positions] = self.word_ratios[model_idx] - self.shared_ratio

        has_next = positions + 1 < words.first[doc_idx[positions] + 1]
        positions = positions[has_next]
        model_idx = model_idx[has_next]
        deltas[positions + 1] += self.leftover_ratios[model_idx]
        bigram_hits, model_idx = _lookup_sorted(
            self.bigrams, _bigram_keys(hashes[positions], hashes[positions + 1])
        )
        deltas[positions[bigram_hits] + 1] = (
            self.bigram_ratios[model_idx] - self.shared_ratio
        )
        return self.shared_ratio + np.bincount(
            doc_idx, deltas, len(texts)
        ) / np.maximum(word_counts, 1)


def fit_model_pair(
    examples: DataFrame, min_g_statistic: float, max_ngrams: int
) -> ModelPair:
    """Fit both models on rows of ``label`` (0 or 1) and ``content`` (UTF-8), counting in Spark.

    Class-specific counts are kept for n-grams whose G statistic on document counts is at least
    ``min_g_statistic``. Only the top ``max_ngrams`` are kept, which bounds the model size.
    """
    schema = "before long, word long, label int, n long, d long"
    partial_counts = examples.mapInArrow(pickle_by_value(_count_expressions), schema)
    sums = (
        null_to_zero(F.sum(when(col("label") == c, col(count_col)))).alias(
            f"{count_col}{c}"
        )
        for count_col in "nd"
        for c in _CLASSES
    )
    counts = checkpoint_frame(partial_counts.groupBy("before", "word").agg(*sums))
    totals = counts.agg(
        count_if(isnull("before")).alias("types"), *_word_count_aggregates()
    ).first()

    scored = counts.withColumn("evidence", _g_statistic(totals))
    significant = scored.filter(col("evidence") >= min_g_statistic)
    ranked = significant.orderBy(desc("evidence"), "before", "word")
    top_ngrams = checkpoint_frame(ranked.limit(max_ngrams))
    ngram_words = top_ngrams.select(
        explode(array_compact(array("before", "word"))).alias("word")
    )
    vocabulary = (
        semi_join(counts, ngram_words).groupBy("word").agg(*_word_count_aggregates())
    )
    return _estimate_models(
        top_ngrams.orderBy("before", "word").toArrow(), vocabulary.toArrow(), totals
    )


def _word_count_aggregates() -> list[Column]:
    """Build per-class aggregates of word occurrences ``n``, documents ``d`` and continuations ``k``."""
    is_unigram = isnull("before")
    return [
        null_to_zero(F.sum(value)).alias(f"{name}{c}")
        for c in _CLASSES
        for name, value in (
            ("n", when(is_unigram, col(f"n{c}"))),
            ("d", when(is_unigram, col(f"d{c}"))),
            ("k", when(~is_unigram & (col(f"n{c}") > 0), 1)),
        )
    ]


def _g_statistic(totals: Row) -> Column:
    """Return the G statistic for the null hypothesis that class rates differ by at most ``MIN_RATIO`` times."""
    odds = (totals.d1 + 1) / (totals.d0 + 1)
    doc_count = col("d0") + col("d1")
    low, high = (
        lit(1 - 1 / (1 + odds * ratio)) for ratio in (1 / MIN_RATIO, MIN_RATIO)
    )
    expected_prob = least(greatest(col("d1") / doc_count, low), high)
    terms = ((col("d0"), 1 - expected_prob), (col("d1"), expected_prob))
    return 2 * sum(
        null_to_zero(observed * log(observed / (prob * doc_count)))
        for observed, prob in terms
    )


def _estimate_models(ngrams: pa.Table, vocabulary: pa.Table, totals: Row) -> ModelPair:
    order = np.argsort(_hashes(vocabulary, "word"))
    words = _hashes(vocabulary, "word")[order]
    occurrences, continuations = (
        _counts_by_class(vocabulary, prefix)[order] for prefix in "nk"
    )
    unigrams = ngrams.filter(ngrams["before"].is_null())
    bigrams = ngrams.drop_null()

    is_selected = np.isin(words, _hashes(unigrams, "word"))
    discounted_counts = np.maximum(continuations - DISCOUNT, 0) * is_selected[:, None]
    total_continuations = np.maximum([totals.k0, totals.k1], 1)
    unigram_backoff = 1 - discounted_counts.sum(axis=0) / total_continuations
    # Add-one smoothing: one count per observed word, plus one for all unseen words combined.
    shared_total = totals.k0 + totals.k1 - discounted_counts.sum() + totals.types + 1
    shared_probs = ((continuations - discounted_counts).sum(axis=1) + 1) / shared_total
    unigram_probs = (
        discounted_counts / total_continuations
        + unigram_backoff * shared_probs[:, None]
    )

    context_idx, word_idx = (
        np.searchsorted(words, _hashes(bigrams, name)) for name in ("before", "word")
    )
    discounted_probs = np.maximum(
        _counts_by_class(bigrams, "n") - DISCOUNT, 0
    ) / np.maximum(occurrences[context_idx], 1)
    context_backoff = np.ones_like(unigram_probs)
    np.subtract.at(context_backoff, context_idx, discounted_probs)
    bigram_probs = (
        discounted_probs + context_backoff[context_idx] * unigram_probs[word_idx]
    )

    keys = _bigram_keys(words[context_idx], words[word_idx])
    return ModelPair(
        words=words,
        word_ratios=_log_ratio(unigram_probs),
        leftover_ratios=_log_ratio(context_backoff),
        bigrams=np.sort(keys),
        bigram_ratios=_log_ratio(bigram_probs)[np.argsort(keys)],
        shared_ratio=float(_log_ratio(unigram_backoff)),
    )


def _count_expressions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield occurrence and document counts for bigrams and unigrams (where ``before`` is null)."""
    for batch in slice_batches(batches, "content"):
        words = Words(batch["content"].to_pylist())
        hashes = words.hashes().view(np.int64)
        doc_idx = np.arange(len(batch)).repeat(np.diff(words.first))
        bigram_ends = np.flatnonzero(doc_idx[1:] == doc_idx[:-1]) + 1
        ngram_ends = np.concatenate([bigram_ends, np.arange(len(hashes))])
        context_hashes = pa.chunked_array(
            [hashes[bigram_ends - 1], pa.nulls(len(hashes), pa.int64())]
        )
        keys = {
            "before": context_hashes,
            "word": hashes[ngram_ends],
            "label": batch["label"].take(doc_idx[ngram_ends]),
        }
        grouped = pa.table({**keys, "text": doc_idx[ngram_ends]}).group_by(
            list(keys), use_threads=False
        )
        counts = grouped.aggregate([("text", "count"), ("text", "count_distinct")])
        renamed = counts.rename_columns({"text_count": "n", "text_count_distinct": "d"})
        yield from renamed.select([*keys, "n", "d"]).to_batches()


def _lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in the sorted ``keys``, and their indices in ``keys``."""
    indices = np.searchsorted(keys, queries)
    hits = np.flatnonzero(
        (indices < len(keys)) & (np.pad(keys, (0, 1))[indices] == queries)
    )
    return hits, indices[hits]


def _bigram_keys(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(context_hashes) + word_hashes


def _hashes(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().view(np.uint64)


def _counts_by_class(table: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack([table[f"{prefix}{c}"].to_numpy() for c in _CLASSES]).astype(
        float
    )


def _log_ratio(by_class: np.ndarray) -> np.ndarray:
    return np.log(by_class[..., 1] / by_class[..., 0])
