"""Check each named query against its reference SQL, if it has any."""

from __future__ import annotations

from functools import partial

import pytest

from hailscope.plans.catalog import load_expected_sql, discover_queries
from hailscope.runtime import run_concurrently
from tests.comparing import assert_same_rows, run_sql
from tests.event_log import UNSCALABLE_OPERATORS, recorded

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if load_expected_sql(query)
}


@pytest.fixture(
    scope="module", params=["sample_tables", "odd_tables", "tables_without_trips"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request, tmp_path_factory):
    """Return each selected query's rows or exception, plus the execution metrics.

    The queries run concurrently because that is faster for small jobs.
    """

    def try_run_query(name):
        try:
            return QUERIES[name](spark, data_dir).toArrow()
        except Exception as error:
            return error

    tests = (test for test in request.session.items if test.module is request.module)
    selected = {test.callspec.params.get("name") for test in tests}
    names = [name for name in QUERIES if selected & {name, None}]
    with recorded(spark, tmp_path_factory.mktemp("events")) as metrics:
        query_results = run_concurrently(
            spark, [partial(try_run_query, name) for name in names]
        )
    return dict(zip(names, query_results)), metrics


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    result = results[0][name]
    if isinstance(result, Exception):
        raise result
    assert_same_rows(result, run_sql(load_expected_sql(QUERIES[name]), data_dir))


def test_no_unscalable_operators_run_including_in_checkpoints_and_writes(results):
    operators = {node["nodeName"] for node in results[1].operators()}
    assert "WriteFiles" in operators
    assert operators.isdisjoint(UNSCALABLE_OPERATORS)
