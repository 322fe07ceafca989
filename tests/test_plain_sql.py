"""Tests that each query with a plain SQL equivalent exactly matches that SQL's result on DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from adledger.catalog import get_all_queries
from adledger.plain_sql import plain_sql
from tests.comparing import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


class Result(NamedTuple):
    data_dir: str
    frame: DataFrame
    rows: pa.Table


def assert_no_expensive_operators(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "ExistingRDD"):
        assert operator not in plan


@pytest.fixture(scope="module")
def checked_plans(spark):
    """Fail any query whose intermediate writes or actions use an expensive physical operator."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            assert_no_expensive_operators(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "text"):
            checked_write = with_plan_check(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, name, checked_write)
        for name in ("collect", "count", "toArrow"):
            patch.setattr(
                df_class, name, with_plan_check(getattr(df_class, name), lambda df: df)
            )
        yield


@pytest.fixture(scope="module")
def pending_results(spark, request, checked_plans):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> Result:
        df = QUERIES[name](spark, data_dir)
        return Result(data_dir, df, df.toArrow())

    selected_params = (
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    )
    cases = dict.fromkeys(
        (params["name"], params["folder"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(
            run_query, name, request.getfixturevalue(f"{folder}_dir")
        )
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, name, folder) -> Result:
    return pending_results[name, folder].result()


@pytest.mark.parametrize("folder", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, result):
    assert_matches_sql(result.rows, plain_sql(QUERIES[name]), result.data_dir)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_runs_on_empty_tables(name, result):
    expected_row_counts = {
        "approx_active_customers": 547 * 4,
        "export_postgres_upsert": 3,
        "forecast_revenue": 28 * 9,
        "marketing_mix_model": 11,
    }
    assert result.rows.num_rows == expected_row_counts.get(name, 0)


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_plans_have_no_cross_joins_or_python_udfs(result):
    assert_no_expensive_operators(result.frame)
