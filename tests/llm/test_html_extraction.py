"""Tests for HTML main text extraction. All pages are synthetic."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hailscope.llm import queries
from hailscope.llm.html_extraction import extract_main_text
from hailscope.llm.site_templates import extract_main_texts
from hailscope.llm.tree_matching import Slot, match
from hailscope.runtime import literal_rows
from tests.comparing import collect_sorted_tuples
from tests.llm.made_up import sort_rows, prose, read_rows, add_conflicting_columns

LABELS = st.sampled_from("ab")
TREES = st.recursive(
    st.builds(Slot, LABELS, st.just([])),
    lambda subtrees: st.builds(Slot, LABELS, st.lists(subtrees)),
)


def paragraphs(seed):
    return [" ".join(prose(f"{seed} {n}", 60).split()) for n in range(2 + seed % 4)]


def article(seed):
    return " ".join([f"Title {seed}", *paragraphs(seed)])


def unmarked_page(seed):
    """Build a page whose boilerplate can only be detected by comparison with other pages."""
    first, *rest = (f"<p>{text}" for text in paragraphs(seed))
    return f"""<div>The Daily Example</div>
        {"<table><td>Sale ends soon</table>" * (seed % 2)}
        <div><h2>Title {seed}</h2>{first}<p>Follow us for more.{"".join(rest)}
            <div>Print this</div><ul><li><a href=/{seed}>Next: {prose(seed, 5)}</a></ul></div>
        <div><p>{prose("terms", 900)}</p></div><div><div>Visitor {seed}</div></div>"""


def marked_page(seed):
    return f"""<body class=with-sidebar><header><h1>Site</h1></header><form><div id=cookieNotice>Ok?
        </div><main><article><header><h1>Title {seed}</h1></header><aside>{prose(seed, 9)}</aside>
        <p>{"<p>".join(paragraphs(seed))}<span class=ad>Buy</span><div hidden>x</div></article>
        <div class=comment-list><article><p>{prose(seed, 900)}</article></div></main></form>"""


def make_obfuscated_page(seed, body):
    """Build a page with opaque class names, rotating ads and comments that may exceed the article."""
    comments = "".join(
        f"<div class=q><div>user{n}</div><p>{prose(f'{seed} says {n}', 30)}</div>"
        for n in range(seed % 5)
    )
    teasers = "".join(f"<li><a href=/{n}>{prose(seed + n, 6)}</a>" for n in range(4))
    return f"""<title>Title {seed}</title><div class="w has-sidebar">
        <div class=a>{prose(-seed, 12)}</div>
        <div class=t><h1>Title {seed}</h1></div><div class=b><p>{body[0]}
        <div class=z>{prose(seed % 3, 20)}</div>{"".join(f"<p>{text}" for text in body[1:])}</div>
        <div class=k>{comments}</div><div class=s><ul>{teasers}</ul></div></div>"""


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        literal_rows(spark, rows, "page_id long, url string, html string")
    )


def reference_tree_matching(a, b):
    if a.label != b.label:
        return 0
    row = [0] * (len(b.children) + 1)
    for x in a.children:
        prev_row, row = row, [0]
        for j, y in enumerate(b.children):
            row.append(
                max(
                    row[j], prev_row[j + 1], prev_row[j] + reference_tree_matching(x, y)
                )
            )
    return 1 + row[-1]


@given(TREES, TREES)
def test_tree_matching_size_equals_reference(a, b):
    pairs = match(a, b)
    assert len(pairs) == reference_tree_matching(a, b)
    assert all(x.label == y.label for x, y in pairs)


@pytest.mark.parametrize("count", [3, 4, 30])
def test_removes_nodes_repeated_across_pages(count):
    pages = [unmarked_page(seed) for seed in range(count)]
    assert extract_main_texts(pages) == [article(seed) for seed in range(count)]


@pytest.mark.parametrize("count", [1, 2, 9])
def test_removes_marked_boilerplate_even_when_its_text_varies(count):
    pages = [marked_page(seed) for seed in range(count)]
    assert extract_main_texts(pages) == [article(seed) for seed in range(count)]


def test_content_slot_is_selected_per_site_not_per_page():
    bodies = [["Short."], *map(paragraphs, range(1, 20))]
    actual = extract_main_texts(
        [make_obfuscated_page(seed + 4, body) for seed, body in enumerate(bodies)]
    )
    assert actual == [
        " ".join([f"Title {seed + 4}", *body]) for seed, body in enumerate(bodies)
    ]


def test_preserves_article_sections_and_tables():
    def make_page(seed):
        first, second, *_ = paragraphs(seed)
        return f"""<div><section><h2>A{seed}</h2><p>{first}<p>{second}</section>
            <section><ul><li>B{seed}</ul></section><table><td>C{seed}</table></div>"""

    expected = [" ".join([f"A{n}", *paragraphs(n)[:2], f"B{n} C{n}"]) for n in range(5)]
    assert extract_main_texts([make_page(seed) for seed in range(5)]) == expected


def test_learns_two_layouts_for_one_site():
    pages = [(marked_page if seed % 3 else unmarked_page)(seed) for seed in range(18)]
    assert extract_main_texts(pages) == [article(seed) for seed in range(18)]


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate():
    assert extract_main_texts([marked_page(1)] * 9 + [marked_page(2)]) == [
        article(1)
    ] * 9 + [article(2)]
    last = paragraphs(3)[-1]
    versions = [marked_page(3).replace(last, f"{last} v{n}") for n in range(5)]
    assert extract_main_texts(versions) == [f"{article(3)} v{n}" for n in range(5)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "plain  &lt;b&gt; &amp;amp; &#233;&#x1F642;\n1 < 2",
            "plain <b> &amp; é🙂 1 < 2",
        ),
        ("<p>un<B>bro</b>ken<br>line<P title='a>b'>next", "unbroken line next"),
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c -->y",
            "y",
        ),
        (
            "<article><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table>e",
            "a b c d e",
        ),
        ("</div><p>kept</span></p><svg/><p>too<!-- never closed", "kept too"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>menu</nav><footer>end</footer>", ""),
    ],
    ids=range(8),
)
def test_handles_malformed_and_edge_case_markup(html, text):
    assert extract_main_texts([html]) == [text]


@given(
    st.lists(
        st.lists(st.sampled_from([*"<>/!-=\"' &#;x", "p", "div", "li", "a", "script"]))
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_text(token_lists):
    assert all(
        text == " ".join(text.split())
        for text in extract_main_texts(list(map("".join, token_lists)))
    )


def test_handles_edge_case_rows_and_large_host(spark):
    long_text = " ".join(prose(0, 70_000).split())
    cases = [
        (n, f"https://Big.example:80/{n}", unmarked_page(n), article(n))
        for n in range(120)
    ]
    cases += [
        *(
            cases[0],
            (0, "//big.example", None, ""),
            (None, "http://u@big.example?x", "", ""),
        ),
        *(
            (500, url, marked_page(7), article(7))
            for url in (None, "no url", "http://one.example")
        ),
        (501, "http://long.example", f"<p>{long_text}" * 2, f"{long_text} {long_text}"),
    ]
    result = extract_main_text(
        create_pages_df(spark, [case[:3] for case in cases]), cohort_pages=30
    )
    assert collect_sorted_tuples(result) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_page_size_does_not_affect_extracted_text(spark):
    script = f"<script>{'x' * 3_000_000}</script>"
    rows = [(n, f"//long.example/{n}", script + unmarked_page(n)) for n in range(4)]
    result = extract_main_text(create_pages_df(spark, rows))
    assert collect_sorted_tuples(result, "page_id", "text") == [
        (n, article(n)) for n in range(4)
    ]


def test_learns_rare_layout_scattered_across_large_host(spark):
    rows = [
        (n, "//big.example", (marked_page if n % 80 else unmarked_page)(n))
        for n in range(640)
    ]
    result = extract_main_text(create_pages_df(spark, rows))
    assert collect_sorted_tuples(result, "page_id", "text") == [
        (n, article(n)) for n in range(640)
    ]


def test_aggregates_support_counts_across_cohorts_of_multi_layout_host(spark):
    rows = [
        (n, "//many.example", f"{unmarked_page(n)}<x{n}></x{n}>") for n in range(12)
    ]
    result = extract_main_text(create_pages_df(spark, rows), cohort_pages=3)
    assert collect_sorted_tuples(result, "page_id", "text") == [
        (n, article(n)) for n in range(12)
    ]


def test_distributed_extraction_matches_in_memory_extraction_per_host(spark):
    sites = {
        "//obscured.example": [
            make_obfuscated_page(n, paragraphs(n)) for n in range(150)
        ],
        "//versions.example": [
            unmarked_page(3).replace("Visitor", f"v{n}") for n in range(5)
        ],
        "//copies.example": [unmarked_page(1)] * 70 + [unmarked_page(2)],
        "//mixed.example": [
            (marked_page if n % 9 else unmarked_page)(n) for n in range(90)
        ],
    }
    rows = [
        (n, url, html) for url, pages in sites.items() for n, html in enumerate(pages)
    ]
    texts = {url: extract_main_texts(pages) for url, pages in sites.items()}
    expected = sort_rows((n, url, texts[url][n]) for n, url, _ in rows)
    assert (
        collect_sorted_tuples(extract_main_text(create_pages_df(spark, rows)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(extract_main_text(create_pages_df(spark, []))) == []


def test_query_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = []
    for page_id, url, html in sorted(
        read_rows(sample_tables, "pages", "page_id", "url", "html")
    ):
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_tuples(queries.page_main_text(spark, sample_tables)) == expected
    )
