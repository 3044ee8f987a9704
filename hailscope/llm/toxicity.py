"""Toxicity scoring with class-conditional Kneser-Ney language models.

One model is trained on toxic texts and one on non-toxic texts. A document's evidence is their
per-word log-likelihood ratio over its full text. A logistic regression fitted on held-out labelled
texts calibrates the evidence to a score from 0 to 1. The classes are weighted equally, so 0.5 means
"equally typical of both classes" at any corpus size.

Null labels and labels with null or unknown ids are ignored, and an id with conflicting labels is
treated as toxic. Training texts are deduplicated. Null and empty texts score the same as a text of
out-of-vocabulary words. If either class has no examples, every text scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, exp, lit, min_by, pmod, struct, xxhash64

from hailscope.llm.batches import apply_text_udf, mix64, broadcast_with_code
from hailscope.llm.frames import checkpoint_frame, text_bytes
from hailscope.llm.kneser_ney import ModelPair, fit_model_pair
from hailscope.llm.words import Words
from hailscope.operators.joins import join_lookup, semi_join

THRESHOLD = 0.7

# Roughly one in this many examples is held out for calibration.
_CALIBRATION_SHARE = 5

# Evidence scales linearly up to about this many nats per word, and logarithmically beyond that.
_EVIDENCE_UNIT = 0.02

# Prior slope and intercept, which dominate on small samples: one unit of evidence scores 0.5.
_PRIOR_CURVE = (3.0, -3.0)
_PRIOR_PRECISION = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of language models and their logistic calibration coefficients."""

    languages: ModelPair
    slope: float = 0.0
    intercept: float = 0.0

    def evidence(self, spark: SparkSession, texts: Column) -> Column:
        """Return each text's scaled log-likelihood ratio, relative to out-of-vocabulary text."""
        models_bc = broadcast_with_code(spark, self.languages)
        log_ratio = apply_text_udf(
            lambda batch: pa.array(models_bc.value.mean_log_ratios(batch.to_pylist())),
            texts,
            "double",
        )
        return asinh((log_ratio - self.languages.shared_ratio) / _EVIDENCE_UNIT)

    def score(self, spark: SparkSession) -> Column:
        """Return the calibrated toxicity score of the ``text`` column."""
        return 1 / (
            1 + exp(-self.slope * self.evidence(spark, text_bytes()) - self.intercept)
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    min_evidence: float = 9.0,
    max_expressions: int = 500_000,
) -> ToxicityModel:
    """Train a model on ``docs``, using the ``toxic`` column of ``labels`` joined on ``doc_id``.

    Each class is sampled by taking the ``max_per_class`` ids with the lowest hashes.
    ``min_evidence`` and ``max_expressions`` are passed to ``kneser_ney.fit_model_pair``; a G
    statistic of 9 corresponds to three standard deviations. Calibration uses models trained with a
    fifth of the examples held out, unless that leaves a class empty in either split. The final
    models are trained on all examples.
    """
    examples = _sample_training_examples(docs, labels, max_per_class)
    calibration_df, training_dfs = examples, [examples]
    if examples.select("label", "aside").distinct().count() == 4:
        calibration_df, training_dfs = examples.filter("aside"), [
            examples,
            examples.filter("NOT aside"),
        ]
    model_pairs = [
        fit_model_pair(df, min_evidence, max_expressions) for df in training_dfs
    ]

    evidence = ToxicityModel(model_pairs[-1]).evidence(
        docs.sparkSession, col("content")
    )
    points = calibration_df.select(evidence.alias("evidence"), "label").toArrow()
    sorted_points = points.sort_by([("evidence", "ascending"), ("label", "ascending")])
    return ToxicityModel(
        model_pairs[0], *_fit_logistic(*map(np.asarray, sorted_points.columns))
    )


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` per row; ``predicted`` is 1 if ``score >= threshold``."""
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, leaving them unchanged."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` deduplicated texts per class as ``label, content, aside``."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    matched_ids = semi_join(
        docs.select("doc_id"), binary_labels.select("doc_id")
    ).distinct()
    resolved_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    valid_labels = checkpoint_frame(resolved_labels.join(matched_ids, "doc_id"))
    non_toxic, toxic = (
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_bytes().alias("content"))
    sampled = join_lookup(texts, checkpoint_frame(non_toxic.union(toxic)), ["doc_id"])
    unique_docs = sampled.groupBy("doc_id", "label").agg(
        F.min("content").alias("content")
    )
    with_sketches = unique_docs.withColumn(
        "sketch", apply_text_udf(_compute_minhash_sketches, col("content"), "long")
    )
    representative = min_by(struct("label", "content"), xxhash64("doc_id")).alias(
        "example"
    )
    is_holdout = pmod(xxhash64("sketch"), lit(_CALIBRATION_SHARE)) == 0
    deduplicated = with_sketches.groupBy("sketch").agg(representative)
    return checkpoint_frame(deduplicated.select("example.*", is_holdout.alias("aside")))


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    """Combine two word-trigram MinHashes into a value shared by exact and most near duplicates."""
    words = Words(texts.to_pylist())
    sketches = []
    for hashes in np.split(words.hashes(), words.first[1:-1]):
        padded = np.pad(hashes, (1, 2))
        trigram_hashes = mix64(mix64(mix64(padded[:-2]) + padded[1:-1]) + padded[2:])
        sketches.append(trigram_hashes.min() ^ trigram_hashes.max())
    return pa.array(np.array(sketches, np.uint64).view(np.int64))


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the maximum a posteriori slope and intercept, fitted with Newton's method."""
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return 0.0, 0.0
    weights = class_counts.min() / class_counts[labels]
    coefs = np.array(_PRIOR_CURVE)
    features = np.column_stack([evidence, np.ones(len(labels))])
    for _ in range(100):
        scores = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (labels - scores)) + _PRIOR_PRECISION * (
            _PRIOR_CURVE - coefs
        )
        hessian = features.T * (weights * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + _PRIOR_PRECISION * np.eye(2), gradient)
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
