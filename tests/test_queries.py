"""Run built-in queries on sample, edge-case and empty tables, comparing with any reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from segue.queries import (
    estimates,
    evaluation_sql,
    events_sql,
    experiments_sql,
    graph_sql,
    upkeep_sql,
)
from segue.queries.catalog import QUERY_MODULES, get_all_queries
from tests.awkward import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql

QUERIES = get_all_queries()
FULL_RESULT_SQL = {
    constant.lower(): statement
    for module in QUERY_MODULES
    if module is not estimates
    for constant, statement in vars(
        importlib.import_module(f"{module.__name__}_sql")
    ).items()
    if constant.lower() in QUERIES
}
# These statements cover only the columns with exact expected values; the rest are not compared.
SQL = FULL_RESULT_SQL | {
    "batch_run_summary": experiments_sql.BATCH_RUN_FIGURES,
    "tracked_experiment_run": experiments_sql.TRACKED_RUN_FIGURES,
    "experiment_suite_report": experiments_sql.EXPERIMENT_SUITE_FIGURES,
    "generate_clustered_events": events_sql.CLUSTERED_EVENT_DAYS,
    "metric_confidence_intervals": evaluation_sql.METRIC_ESTIMATES,
    "song_centrality": graph_sql.SONG_IN_DEGREES,
    "select_and_promote_model": experiments_sql.PROMOTION_DECISIONS,
    "pseudonymize_history": upkeep_sql.RELEASED_PLAYS,
}


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory):
    edge_case_tables = make_edge_case_tables()
    empty_tables = {name: rows.slice(0, 0) for name, rows in edge_case_tables.items()}
    return {
        "sample": f"{data_root}/sf0.001",
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), empty_tables),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected test cases concurrently, since a single query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    items = request.session.items
    selected = [item.callspec.params for item in items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, data_dirs, tables, name):
    result = results[name, tables].result()
    assert_matches_sql(
        result, SQL[name], data_dirs[tables], all_columns=name in FULL_RESULT_SQL
    )
    if tables == "awkward":
        assert len(result) > 0


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_sql_returns_rows_only_for_non_empty_input(results, tables, name):
    always_returns_rows = name == "metric_confidence_intervals"
    assert (len(results[name, tables].result()) > 0) == (
        tables == "awkward" or always_returns_rows
    )
