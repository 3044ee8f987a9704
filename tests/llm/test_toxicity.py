from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise

import pytest

from hailscope.llm import queries, toxicity
from hailscope.llm.kneser_ney import DISCOUNT, fit_model_pair
from hailscope.runtime import literal_rows
from tests.comparing import collect_sorted_tuples
from tests.llm import made_up
from tests.llm.made_up import (
    documents,
    sort_rows,
    insulting,
    make_edge_case_rows,
    prose,
    read_rows,
)

LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
TEXTS = [
    (doc_id, (insulting if toxic else prose)(doc_id, 120), "web")
    for doc_id, toxic in LABELS
]


def create_labels_df(spark, rows):
    return made_up.add_conflicting_columns(
        literal_rows(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (4, 1),
        (9999, 1),
        (500, 0),
        (501, 1),
    ]
    docs_df = documents(
        spark, TEXTS + TEXTS[:9] + [(500, None), (501, ""), (None, "x")]
    )
    return toxicity.train(docs_df, create_labels_df(spark, LABELS + edge_case_labels))


def reference_model_probabilities(texts_by_class):
    """Return a reference probability function and vocabulary for both models, using exact n-gram counts."""
    bigram_counts = [
        Counter(bigram for text in texts for bigram in pairwise(text.split()))
        for texts in texts_by_class
    ]
    unigram_counts = [Counter(" ".join(texts).split()) for texts in texts_by_class]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    vocabulary = {*unigram_counts[0], *unigram_counts[1], "unseen"}
    base_weights = {
        word: 1 + sum(min(counts[word], DISCOUNT) for counts in continuation_counts)
        for word in vocabulary
    }

    def probability(label, prev_word, word):
        counts = continuation_counts[label]
        base_prob = base_weights[word] / sum(base_weights.values())
        unigram_prob = (
            max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * base_prob
        ) / counts.total()
        discounted_probs = {
            w: (n - DISCOUNT) / unigram_counts[label][v]
            for (v, w), n in bigram_counts[label].items()
            if v == prev_word
        }
        return (
            discounted_probs.get(word, 0)
            + (1 - sum(discounted_probs.values())) * unigram_prob
        )

    return probability, vocabulary


def test_log_ratios_match_kneser_ney_reference(spark):
    texts_by_class = [["a b c a b", "b c d", "d a", "e"], ["a x b x", "x x c", "y b c"]]
    rows = [
        (label, text.encode())
        for label, texts in enumerate(texts_by_class)
        for text in texts
    ]
    model_pair = fit_model_pair(
        literal_rows(spark, rows, "label int, content binary"), -1.0, 1000
    )
    probability, vocabulary = reference_model_probabilities(texts_by_class)
    for prev_word in vocabulary:
        assert sum(
            probability(1, prev_word, word) for word in vocabulary
        ) == pytest.approx(1)

    texts = ["a b c", "x", "x x unseen a x", "e y d b"]
    expected = [
        sum(
            math.log(probability(1, *bigram) / probability(0, *bigram))
            for bigram in pairwise([None, *words])
        )
        / len(words)
        for words in map(str.split, texts)
    ]
    assert model_pair.mean_log_ratios(
        [text.encode() for text in texts]
    ) == pytest.approx(expected)


def test_classifies_unseen_texts_of_varying_length(spark, model):
    rows = [
        (n % 2, (insulting if n % 2 else prose)(900 + n, 20 + 9 * n))
        for n in range(100)
    ]
    rows.append((1, prose(1, 20_000) + " " + insulting(2, 40_000)))
    scored_df = toxicity.score_documents(documents(spark, rows), model)
    assert set(collect_sorted_tuples(scored_df, "doc_id", "predicted")) == {
        (0, 0),
        (1, 1),
    }


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = documents(
        spark, make_edge_case_rows() + [(None, insulting(1, 80).upper(), "web")]
    )
    scores = collect_sorted_tuples(toxicity.score_documents(docs_df, model), "score")
    assert len(scores) == docs_df.count()
    assert all(0 <= score <= 1 for (score,) in scores)
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_sorted_tuples(non_toxic_df, "doc_id", "text", "source") == sort_rows(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("labels", [[], [(doc_id, 1) for doc_id in range(20)]])
def test_scores_default_to_one_half_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, TEXTS[:20])
    scored_df = toxicity.score_documents(
        docs_df, toxicity.train(docs_df, create_labels_df(spark, labels))
    )
    assert set(collect_sorted_tuples(scored_df, "score", "predicted")) == {(0.5, 0)}


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, toxic in LABELS
    ]
    data_dirs = (
        made_up.write_tables(tmp_path_factory.mktemp("tables"), TEXTS, [], labels)
        for labels in (LABELS, flipped_labels)
    )
    original_scores, flipped_scores = (
        collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))
        for data_dir in data_dirs
    )
    assert original_scores == flipped_scores
    assert [held_out for _, held_out, *_ in original_scores] == [
        a != b for a, b in zip(LABELS, flipped_labels)
    ]


def test_toxicity_scores_are_accurate_on_held_out_sample_documents(
    spark, sample_tables
):
    true_labels = dict(read_rows(sample_tables, "labels", "doc_id", "toxic"))
    scored_rows = (
        queries.toxicity_scores(spark, sample_tables).filter("held_out").collect()
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
