"""Tests that queries match their SQL specs on sample, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from careledger.catalog import get_all_queries
from careledger.sql_specs import has_sql_spec
from tests.compare import assert_same_rows, run_sql_spec
from tests.sessions import plans_for_large_inputs

QUERIES = get_all_queries()
QUERIES_WITH_SQL_SPEC = [name for name in QUERIES if has_sql_spec(name)]
# Skip trace queries other than joins, since they only project columns from a model.
JOBS = [
    name
    for name in QUERIES_WITH_SQL_SPEC
    if name.startswith("join_") or not QUERIES[name].__module__.endswith("traces")
]


def run_selected_queries(
    request, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the queries for a class's selected tests concurrently, since a single query leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, small_dir):
        return run_selected_queries(request, spark, small_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
    def test_matches_sql_spec(self, results, small_dir, name):
        assert_same_rows(results[name].result(), run_sql_spec(name, small_dir))


class TestOnOddRowsWithThePlansForLargeInputs:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, odd_dir):
        with plans_for_large_inputs(spark):
            return run_selected_queries(request, spark, odd_dir)

    @pytest.mark.parametrize("name", JOBS)
    def test_matches_sql_spec(self, results, odd_dir, name):
        expected = run_sql_spec(name, odd_dir)
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, empty_dir):
        return run_selected_queries(request, spark, empty_dir)

    @pytest.mark.parametrize("name", JOBS)
    def test_matches_sql_spec(self, results, empty_dir, name):
        assert_same_rows(results[name].result(), run_sql_spec(name, empty_dir))

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL_SPEC]
    )
    def test_query_without_sql_spec_returns_only_fixed_rows(self, results, name):
        expected_row_counts = {
            "approx_resolution_percentiles": 1,
            "stuck_outcome_probabilities": 6,
        }
        assert results[name].result().num_rows == expected_row_counts.get(name, 0)
