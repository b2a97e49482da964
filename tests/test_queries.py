"""Test each named query against its reference SQL on typical, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_matches_sql, create_duckdb_connection
from tillhouse import catalog

QUERIES = catalog.queries()

# Approximate queries and ML models have no exact result; other modules test their accuracy.
QUERIES_WITHOUT_SQL = {
    "approx_column_profile",
    "approx_distinct_customers",
    "approx_hot_keys",
    "approx_order_value_quantiles",
    "customer_fuzzy_match",
    "customer_return_model",
    "customer_segments",
    "demand_forecast",
    "order_cancellation_model",
    "product_category_fill",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checked_writes(strained):
    """Check the physical plan of every table or staging write in the session that uses the large-table code paths."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **options):
        if writer._df.sparkSession is strained:
            assert_scalable(writer._df)
        original_parquet(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


def verify(spark, folder, name):
    result = QUERIES[name](spark, folder)
    assert_scalable(result)
    if name in QUERIES_WITHOUT_SQL:
        result.collect()
    else:
        assert_matches_sql(
            result,
            create_duckdb_connection(folder),
            catalog.get_query_sql(QUERIES[name]),
        )


@pytest.fixture(scope="module")
def outcomes(request, spark, strained, data_root, awkward_data, empty_data):
    """Yield a future per selected case. Cases run concurrently because a small query leaves most cores idle."""
    datasets = {
        "ordinary": (spark, str(data_root / "sf0.001")),
        "awkward": (strained, awkward_data),
        "vacant": (spark, empty_data),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["dataset"], case["name"]): pool.submit(
            verify, *datasets[case["dataset"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_detects_cross_join_in_table_write(strained, table):
    with pytest.raises(AssertionError):
        table.replace(strained.range(2).crossJoin(strained.range(2).toDF("other")))


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
