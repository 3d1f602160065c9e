"""Check that each Spark query matches its DuckDB reference SQL, where one exists."""

from __future__ import annotations

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from mailclock.operators import joins
from mailclock.plans.catalog import discover_queries
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
)

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def run_selected_queries(request, spark, data_dir):
    """Run queries for the selected tests using this fixture, concurrently since they are small."""

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_physical_plan(result)
        )
        return result.toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return run_selected_queries(request, session, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(on_sample, sample_dir, name):
    assert_tables_equal(
        on_sample[name].result(), run_sql(SQL_STATEMENTS[name], sample_dir)
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(on_awkward, awkward_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(on_awkward[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty, empty_dir, name):
    result = on_empty[name].result()
    if name == "propensity_coefficients":
        assert result["n_cases"].to_pylist() == [0, 0, 0]
    elif name in SQL_STATEMENTS:
        assert_tables_equal(result, run_sql(SQL_STATEMENTS[name], empty_dir))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "ingest_history_exports",
        "export_rejected_lines",
        "feature_density_by_x3",
        "planned_hour_distribution",
        "match_sends_to_opens",
        "prepare_logged_emails",
        "asymmetric_loss_gradients",
    ],
)
def test_matches_sql_with_hot_keys_and_summaries_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 30)
    assert_tables_equal(
        QUERIES[name](spark, awkward_dir), run_sql(SQL_STATEMENTS[name], awkward_dir)
    )
