"""Check that every query with a SQL equivalent matches the DuckDB result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from siloscope.series.segments import DEFAULT_SEGMENT_ROWS, SEGMENT_ROWS_SETTING
from tests.comparing import assert_same_rows, run_sql

AREAS = ("ingest", "quality", "alerts", "anomalies", "forecasts", "fans", "streams")
SEGMENT_ROWS = {"small_fleet": DEFAULT_SEGMENT_ROWS, "awkward_fleet": 64}


def discover_sql_queries():
    for area in AREAS:
        query_module = import_module(f"siloscope.plans.{area}")
        for name, sql in vars(import_module(f"siloscope.plans.{area}_sql")).items():
            query = getattr(query_module, name.lower(), None)
            if (
                name[0].isupper()
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield pytest.param(query, sql, id=name.lower())


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a small thread pool, since each leaves most cores idle."""

    def run_query(query, data_dir, segment_rows):
        session = spark.newSession()
        session.conf.set(SEGMENT_ROWS_SETTING, segment_rows)
        df = query(session, data_dir)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, fleet): pool.submit(
            run_query, query, request.getfixturevalue(fleet), SEGMENT_ROWS[fleet]
        )
        for query, fleet in ((case["query"], case["fleet"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
@pytest.mark.parametrize("fleet", SEGMENT_ROWS)
def test_query_matches_sql_without_cartesian_or_nested_loop_joins(
    request, results, fleet, query, sql
):
    expected = run_sql(sql, request.getfixturevalue(fleet))
    assert len(expected) > 0 or fleet == "small_fleet"
    actual, plan = results[query, fleet].result()
    assert_same_rows(actual, expected)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
