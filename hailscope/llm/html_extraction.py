"""Main-text extraction by wrapper induction.

Pages from the same host are aligned by simple tree matching: constant text is treated as template
and variable text as content. Each page is first reduced to its layout and text hashes. The layouts
are aligned to one wrapper per host, and Spark computes the document frequency of every slot and
text across the host's pages. The resulting rules (see ``site_templates``) are joined back to
extract each page independently. No sampling is needed, a task holds one page's tree at a time, and
even the largest host is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hailscope.functions.numeric import null_to_zero
from hailscope.llm.batches import apply_text_udf, slice_batches, pickle_by_value
from hailscope.llm.dom import parse
from hailscope.llm.frames import checkpoint_frame
from hailscope.llm.site_templates import (
    CONSTANT_SHARE,
    MENU_SHARE,
    MIN_SHARING_ARTICLES,
    Page,
    SlotRule,
    extract_main_texts,
)
from hailscope.llm.tree_matching import align, extract_layout
from hailscope.operators.joins import join_lookup

COHORT_PAGES = 64

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"

_LAYOUT_FIELDS = {"host": pa.string(), "layout_id": pa.binary()}
_SLOT_VALUE_TYPE = pa.struct(
    {
        "place": pa.int32(),
        **dict.fromkeys(["text", "chars", "link_chars"], pa.int64()),
        "headline": pa.bool_(),
        "times": pa.int64(),
    }
)
_PROFILE_SCHEMA = pa.schema(
    {
        **_LAYOUT_FIELDS,
        "layout": pa.string(),
        "headings": pa.int64(),
        "page": pa.int64(),
        "fillings": pa.list_(_SLOT_VALUE_TYPE),
    }
)
_ALIGNMENT_SCHEMA = pa.schema(
    {
        **_LAYOUT_FIELDS,
        "lineages": pa.list_(pa.list_(pa.int32())),
        "wrapper_id": pa.binary(),
        "wrapper": pa.string(),
    }
)

_LAYOUT_KEY = list(_LAYOUT_FIELDS)
_PAGE_KEY = ["host", "headings", "page"]
_SLOT_KEY = ["host", "slot"]


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id, url`` and the article ``text`` for each ``page_id, url, html`` row.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. Null or empty HTML yields empty text, and malformed markup is parsed on a
    best-effort basis. A page whose URL is null or has no host is processed in isolation. Duplicate
    rows each get a result, but copies of an article count once, so they never make it template text.

    About ``cohort_pages`` distinct layouts are aligned at a time; counts cover the whole host.
    """
    host = lower(
        regexp_extract(coalesce(col("url").cast("string"), lit("")), _HOST_PATTERN, 1)
    )
    html = coalesce(col("html").cast("string"), lit("")).cast("binary")
    normalized = pages.select("page_id", "url", host.alias("host"), html.alias("html"))
    pages_with_host = normalized.where(col("host") != "").select("host", "html")
    raw_profiles = pages_with_host.mapInArrow(
        pickle_by_value(_profile_pages), from_arrow_schema(_PROFILE_SCHEMA)
    )
    profiles = checkpoint_frame(raw_profiles.dropDuplicates(_PAGE_KEY))

    layouts = _align_layouts(
        profiles.select(*_LAYOUT_KEY, "layout"), max(cohort_pages, 2)
    )
    rules = _build_layout_rules(_deduplicate_articles(profiles, layouts), layouts)

    keyed_pages = normalized.withColumn(
        "layout_id", apply_text_udf(_layout_ids, col("html"), "binary")
    )
    schema = normalized.select("page_id", "url", col("host").alias("text")).schema
    return join_lookup(keyed_pages, rules, _LAYOUT_KEY, "left").mapInArrow(
        pickle_by_value(_extract_pages), schema
    )


def _align_layouts(layouts: DataFrame, cohort_size: int) -> DataFrame:
    """Return ``host, layout_id`` and the ``lineages`` of the layout's positions in the host wrapper.

    Hosts with many layouts are split into cohorts, whose wrappers are then aligned recursively.
    """
    distinct_layouts = checkpoint_frame(layouts.distinct())
    cohort_counts = distinct_layouts.groupBy("host").agg(
        ceil(count("*") / cohort_size).alias("cohorts")
    )
    split_hosts = checkpoint_frame(cohort_counts.where("cohorts > 1"))
    cohort = pmod(xxhash64("layout_id"), "cohorts")
    with_cohort = join_lookup(
        distinct_layouts, split_hosts, ["host"], "left"
    ).withColumn("cohort", cohort)
    partitioned = with_cohort.repartition("host", "cohort").sortWithinPartitions(
        "host", "cohort"
    )
    aligned = checkpoint_frame(
        partitioned.mapInArrow(
            pickle_by_value(_align_cohorts), from_arrow_schema(_ALIGNMENT_SCHEMA)
        )
    )
    resolved = aligned.where(isnull("wrapper_id")).select(*_LAYOUT_KEY, "lineages")
    if split_hosts.isEmpty():
        return resolved

    wrappers = (
        aligned.select("host", "wrapper_id", "wrapper")
        .dropna()
        .toDF(*_LAYOUT_KEY, "layout")
    )
    merged = _align_layouts(wrappers, cohort_size).toDF("host", "wrapper_id", "merged")
    lineages = transform("lineages", lambda lineage: get("merged", _leaf_slot(lineage)))
    joined = join_lookup(aligned.drop("wrapper"), merged, ["host", "wrapper_id"])
    return checkpoint_frame(resolved.union(joined.select(*_LAYOUT_KEY, lineages)))


def _deduplicate_articles(profiles: DataFrame, layouts: DataFrame) -> DataFrame:
    """Keep pages whose text is mostly absent from earlier pages with the same host and headings."""
    slots = layouts.select(
        *_LAYOUT_KEY, transform("lineages", _leaf_slot).alias("slots")
    )
    with_slots = join_lookup(profiles.drop("layout"), slots, _LAYOUT_KEY)
    by_text = _explode_slot_values(with_slots).groupBy(
        "host", "headings", "slot", "text", "chars"
    )
    first_occurrences = by_text.agg(F.min("page").alias("page"))
    new_chars = first_occurrences.groupBy(*_PAGE_KEY).agg(F.sum("chars").alias("fresh"))
    total_chars = aggregate(
        "fillings.chars", lit(0).cast("long"), lambda acc, n: acc + n
    )
    deduplicated = with_slots.join(new_chars.hint("merge"), _PAGE_KEY).where(
        2 * col("fresh") > total_chars
    )
    return checkpoint_frame(deduplicated.select("host", "slots", "fillings"))


def _compute_slot_stats(articles: DataFrame) -> DataFrame:
    """Compute each slot's article count (``present``), ``menu`` flag, ``constants`` and ``weight``."""
    with_used_positions = articles.withColumn("used", array_distinct("fillings.place"))
    positions = with_used_positions.select(
        "host", "used", posexplode("slots").alias("place", "slot")
    )
    filled_count = count_if(array_contains("used", col("place"))).alias("filled")
    usage = checkpoint_frame(
        positions.groupBy(*_SLOT_KEY).agg(count("*").alias("present"), filled_count)
    )

    by_text = _explode_slot_values(articles).groupBy(
        *_SLOT_KEY, "text", "chars", "link_chars", "headline"
    )
    text_counts = by_text.agg(
        count("*").alias("witnesses"), F.sum("times").alias("times")
    )
    doc_freq = col("witnesses")
    chars = col("chars")
    link_chars = col("link_chars")
    is_constant = doc_freq >= greatest(
        lit(MIN_SHARING_ARTICLES), CONSTANT_SHARE * col("filled")
    )
    repeated_chars = F.sum(when(doc_freq > 1, doc_freq * chars))
    is_menu = greatest(
        F.sum(doc_freq * link_chars), repeated_chars
    ) > MENU_SHARE * F.sum(doc_freq * chars)
    variable_count = when(~is_constant, col("times"))
    weight = when(bool_or("headline"), F.sum(variable_count * chars))
    by_slot = join_lookup(text_counts, usage, _SLOT_KEY).groupBy(*_SLOT_KEY)
    slot_stats = by_slot.agg(
        is_menu.alias("menu"),
        collect_list(when(is_constant, array("text", "witnesses"))).alias("constants"),
        weight.when(~is_menu, F.sum(variable_count * (chars - link_chars))).alias(
            "weight"
        ),
    )
    return checkpoint_frame(usage.join(slot_stats, _SLOT_KEY, "left"))


def _build_layout_rules(articles: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return ``host, layout_id`` and the layout's extraction ``rules``, ordered by position."""
    slot_stats = _compute_slot_stats(articles)
    lineages = layouts.select(
        *_LAYOUT_KEY, posexplode("lineages").alias("place", "lineage")
    )
    positions = lineages.withColumn("slot", _leaf_slot(col("lineage")))
    weighted_slots = (
        positions.select(*_SLOT_KEY, "lineage").distinct().join(slot_stats, _SLOT_KEY)
    )
    ancestors = weighted_slots.select(
        "host", explode("lineage").alias("slot"), "weight"
    )
    subtree_weights = ancestors.groupBy(*_SLOT_KEY).agg(F.sum("weight").alias("total"))
    rule = struct(
        "place",
        coalesce("menu", lit(False)).alias("menu"),
        null_to_zero(col("total") / col("present")).alias("typical"),
        coalesce("constants", array()).alias("constants"),
    )
    with_stats = join_lookup(
        positions,
        checkpoint_frame(slot_stats.join(subtree_weights, _SLOT_KEY)),
        _SLOT_KEY,
        "left",
    )
    sorted_rules = sort_array(collect_list(rule)).alias("rules")
    return checkpoint_frame(with_stats.groupBy(*_LAYOUT_KEY).agg(sorted_rules))


def _explode_slot_values(df: DataFrame) -> DataFrame:
    return df.select("*", inline("fillings")).withColumn("slot", get("slots", "place"))


def _leaf_slot(lineage: Column) -> Column:
    return element_at(lineage, -1)


def _profile_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = zip(
            batch["host"].to_pylist(),
            map(Page, _decode_html(batch["html"])),
            strict=True,
        )
        rows = [
            (h, _hash_layout(p.layout), p.layout, p.headings, p.key, p.fillings())
            for h, p in pages
        ]
        yield _to_record_batch(rows, _PROFILE_SCHEMA)


def _align_cohorts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each cohort. For split hosts, all rows get ``wrapper_id`` and the first gets ``wrapper``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, cohort), cohort_rows in groupby(rows, itemgetter("host", "cohort")):
        wrapper, lineages_by_layout = align(row["layout"] for row in cohort_rows)
        wrapper_id = None if cohort is None else _hash_layout(wrapper)
        aligned = [
            (
                host,
                _hash_layout(layout),
                lineages,
                wrapper_id,
                wrapper if wrapper_id and not i else None,
            )
            for i, (layout, lineages) in enumerate(lineages_by_layout.items())
        ]
        yield _to_record_batch(aligned, _ALIGNMENT_SCHEMA)


def _layout_ids(html: pa.Array) -> pa.Array:
    layouts = (extract_layout(parse(source)[0])[0] for source in _decode_html(html))
    return pa.array([_hash_layout(layout) for layout in layouts], pa.binary())


def _extract_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        hosts = batch["host"].to_pylist()
        rules = batch["rules"].to_pylist()
        texts = list(map(_extract_page_text, _decode_html(batch["html"]), hosts, rules))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_page_text(source: str, host: str, rules: list[dict] | None) -> str:
    if not host:
        return extract_main_texts([source])[0]
    slot_rules = [
        SlotRule(rule["menu"], rule["typical"], dict(rule["constants"]))
        for rule in rules
    ]
    return Page(source).main_text(slot_rules)


def _decode_html(html: pa.Array) -> Iterator[str]:
    return (source.decode("utf-8-sig", "replace") for source in html.to_pylist())


def _hash_layout(layout: str) -> bytes:
    return blake2b(layout.encode(), digest_size=16).digest()


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(list(schema))))
