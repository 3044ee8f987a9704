from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from hailscope.llm import license_texts, licenses, queries
from hailscope.llm.license_notices import build_license_templates
from hailscope.llm.licenses import scan_licenses
from hailscope.runtime import literal_rows
from tests.comparing import collect_sorted_tuples
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_rows,
    add_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def reference_matches(text, templates):
    """Return the best containment score per matching license, checking every template."""
    text_shingles, best_scores = shingles(text), {}
    for name, template_shingles in templates:
        if (
            name
            and template_shingles
            and (
                containment := len(text_shingles & template_shingles)
                / len(template_shingles)
            )
            >= 0.8
        ):
            best_scores[name] = max(containment, best_scores.get(name, 0))
    return sorted(best_scores.items())


def test_query_matches_brute_force_reference(spark, sample_tables):
    templates = [
        (name, shingles(text))
        for name, text in build_license_templates(spark).collect()
    ]
    expected = [
        (doc_id, ",".join(name for name, _ in reference_matches(text, templates)))
        for doc_id, text in sorted(
            read_rows(sample_tables, "documents", "doc_id", "text")
        )
    ]
    assert (
        collect_sorted_tuples(
            queries.license_scan(spark, sample_tables), "doc_id", "licenses"
        )
        == expected
    )
    assert len({names for _, names in expected}) > 5


def test_detects_edited_passages_of_any_length_at_any_offset(spark):
    rng = random.Random(4)
    # Synthetic license texts.
    words_by_license = {
        f"L{n}": [f"w{n}x{i}" for i in range(n)]
        for n in (3, 4, 5, 6, 7, 9, 20, 60, 400)
    }
    rows = []
    for words in list(words_by_license.values()) * 24:
        edited = ["other" if rng.random() < 0.06 else word for word in words]
        padding = [prose(rng.random(), rng.choice([0, 1, 2, 3, 200])) for _ in range(2)]
        rows.append((len(rows), " ".join([padding[0], *edited, padding[1]])))
    template_rows = [
        (name, " ".join(words)) for name, words in words_by_license.items()
    ]
    template_rows += [
        template_rows[3],
        ("short", "two words"),
        ("none", None),
        (None, template_rows[0][1]),
    ]

    templates_df = add_conflicting_columns(
        literal_rows(spark, template_rows, "license string, text string")
    )
    shingled_templates = [(name, shingles(text)) for name, text in template_rows]
    expected = [
        (doc_id, reference_matches(text, shingled_templates)) for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(scan_licenses(documents(spark, rows), templates_df))
        == expected
    )
    assert 100 < sum(bool(matches) for _, matches in expected) < len(rows)


def test_recall_is_high_for_every_three_word_template(spark):
    template_rows = [(str(n), f"notice number {n}") for n in range(300)]
    rows = [
        (n, f"{text} a{n} b{k} c")
        for n, (_, text) in enumerate(template_rows)
        for k in range(100)
    ]
    templates_df = literal_rows(spark, template_rows, "license string, text string")
    unmatched_df = scan_licenses(documents(spark, rows), templates_df).filter(
        "size(matches) = 0"
    )
    miss_counts = [
        count for _, count in unmatched_df.groupBy("doc_id").count().collect()
    ]
    assert sum(miss_counts) <= 0.001 * len(rows) and max(miss_counts, default=0) <= 1


def test_each_notice_matches_only_its_own_license(spark):
    notices = build_license_templates(spark).collect()
    docs = documents(
        spark, [(n, f"See: {row.text.upper()}!") for n, row in enumerate(notices)]
    )
    expected = [(n, [(row.license, 1.0)]) for n, row in enumerate(notices)]
    assert collect_sorted_tuples(scan_licenses(docs)) == expected


def test_detects_edited_full_texts_and_distinguishes_similar_licenses(spark):
    bsd2 = license_texts.BSD_2_CLAUSE
    bsd3 = license_texts.BSD_3_CLAUSE
    # The edits to these license texts are synthetic test data.
    cases = [
        (
            license_texts.MIT.replace("charge", "cost").replace("a copy", "one copy"),
            ["MIT"],
        ),
        (bsd2, ["BSD-2-Clause"]),
        (bsd2.replace("1.", "*").replace("2.", "*"), ["BSD-2-Clause"]),
        (bsd3, ["BSD-3-Clause"]),
        (bsd3.replace("the copyright holder", "Example Works"), ["BSD-3-Clause"]),
        (f"{bsd2} {prose(1, 900)} {bsd3}", ["BSD-2-Clause", "BSD-3-Clause"]),
    ]
    result = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    matched_names = [
        [name for name, _ in matches] for _, matches in collect_sorted_tuples(result)
    ]
    assert matched_names == [names for _, names in cases]


def test_distant_shingles_do_not_match_a_notice(spark):
    rows = [
        (1, f"under the MIT {prose(1, 30)} the MIT License"),
        (2, "under the MIT License"),
    ]
    assert collect_sorted_tuples(scan_licenses(documents(spark, rows))) == [
        (1, []),
        (2, [("MIT", 1.0)]),
    ]


def test_preserves_edge_case_rows_and_scans_long_texts_in_full(spark):
    rows_with_notice = [(None, prose("long", 70_000) + " All rights\nreserved")] * 2
    expected = [(doc_id, []) for doc_id, *_ in make_edge_case_rows()]
    expected += [(None, [("LicenseRef-All-Rights-Reserved", 1.0)])] * 2
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, make_edge_case_rows() + rows_with_notice))
    ) == sort_rows(expected)


def test_empty_documents_or_templates_return_no_matches(spark):
    empty_templates_df = literal_rows(spark, [], "license string, text string")
    assert collect_sorted_tuples(scan_licenses(documents(spark, []))) == []
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, [(1, "a b c")]), empty_templates_df)
    ) == [(1, [])]


@pytest.mark.parametrize(("shingle_count", "rows"), [(1, 1), (2, 2), (500, 3)])
def test_longer_templates_use_more_rows_per_band(spark, shingle_count, rows):
    rows_per_band_col = licenses.rows_per_band(lit(shingle_count), 0.8, 0.999)
    assert spark.range(1).select(rows_per_band_col).first()[0] == rows
    assert (1 - 1 / licenses.WINDOW) ** licenses.band_count(0.999) <= 0.001
