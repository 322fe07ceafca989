"""Scalability tests: task sizes stay bounded as tables grow, and writes shuffle rows only once."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from adledger import DataFolder
from adledger.customers.counts import count_customers_per_period
from adledger.customers.history import build_customer_daily_history
from adledger.feeds import GOOGLE
from adledger.jobs.corrections import correct_mart
from adledger.jobs.queries import export_dashboard_model
from adledger.jobs.refresh import backfill
from adledger.jobs.replay import replay_loads
from adledger.models.lifetime_value import estimate_lifetime_values
from adledger.operators import by_date, by_owner
from adledger.operators.merge import replace_by_key, replace_for_storing
from adledger.plans.mart import build_mart, build_mart_for_storage
from adledger.plans.sales import daily_sales
from adledger.schemas import ADS, EXPORT_LINES, MART, ORDERS, RAW_TABLES
from adledger.session import session_options
from adledger.streaming import mart
from adledger.streaming.batches import await_queries
from tests.building import (
    ad,
    export_lines,
    feed_row,
    frame,
    june,
    append_rows,
    noon,
    order,
    write_folder,
)
from tests.comparing import assert_rows, row_multiset


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the DataFrame's physical plan."""
    return re.findall(
        r"\bExchange (.*)", df._jdf.queryExecution().executedPlan().toString()
    )


def filter_ad_shuffles(shuffles: list[str]) -> list[str]:
    """Return the shuffles of ad or campaign data, excluding sales shuffles."""
    return [
        shuffle
        for shuffle in shuffles
        if re.search(r"\b(campaign|_piece)#|REBALANCE", shuffle)
    ]


@pytest.fixture
def written(monkeypatch):
    """Record the shuffles in each table's latest Parquet write, keyed by table name."""
    shuffles_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        shuffles_by_table[Path(path).stem] = get_shuffle_partitionings(writer._df)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffles_by_table


@pytest.fixture
def many_orders(spark, monkeypatch):
    """Skewed orders for 30 tasks: 400 single-customer and 100 shared-account orders daily for 3 days."""
    monkeypatch.setattr(by_owner, "ROWS_PER_TASK", 50)
    rows = [
        order(f"{day}-{n}", june(day), customer_id=str(n) if n < 400 else "shared")
        for day in (1, 2, 3)
        for n in range(500)
    ]
    return frame(spark, ORDERS, rows)


def test_customer_count_partitions_scale_with_order_volume(many_orders):
    counts = count_customers_per_period(many_orders)
    _, customer_shuffle, hot_key_shuffle = get_shuffle_partitionings(counts)
    assert ", 30)" in customer_shuffle and "order_date" in hot_key_shuffle
    daily = [("day", june(day), 401, 500) for day in (1, 2, 3)]
    weekly = [("week", date(2025, 5, 26), 401, 500), ("week", june(2), 401, 1000)]
    monthly_and_total = [("month", june(1), 401, 1500), ("all", None, 401, 1500)]
    assert_rows(counts.drop("utm_source"), daily + weekly + monthly_and_total)


def test_streaming_mart_shuffles_once_per_table(spark, warehouse, tmp_path, written):
    input_rows = {
        GOOGLE.table: [feed_row(GOOGLE, 1, june(1))],
        ORDERS: [order("1", june(1))],
    }
    for spec in RAW_TABLES:
        append_rows(tmp_path, spec, input_rows.get(spec, []))
    landing = DataFolder(spark, str(tmp_path))
    await_queries(
        [
            mart.start_mart_stream(
                landing.follow_feeds(), landing.follow(ORDERS), warehouse
            )
        ]
    )
    assert_rows(
        warehouse.table(mart.LIVE_MART).read().select("clicks", "revenue"), [(10, 100)]
    )
    assert (
        len(written[mart.LIVE_MART_ADS.name])
        == len(written[mart.LIVE_MART_SALES.name])
        == 1
    )
    assert len(filter_ad_shuffles(written[mart.LIVE_MART.name])) == 1


def test_mart_repartitioned_for_storage_matches_build_mart(spark, monkeypatch):
    monkeypatch.setattr(by_date, "ROWS_PER_TASK", 10)
    tags = ["brand_solar", "brand_heating", "promo", None]
    ad_rows = [
        ad(
            day,
            campaign=str(n % num_campaigns),
            ad_group=str(n),
            utm_campaign=tags[n % 4],
        )
        for day, num_campaigns in {june(1): 1, june(2): 25, None: 7}.items()
        for n in range(50)
    ]
    order_rows = [
        order("1", june(1)),
        order("2", june(2), product_category="Heating"),
        order("3", None),
    ]
    ads = frame(spark, ADS, ad_rows)
    sales = daily_sales(frame(spark, ORDERS, order_rows))
    assert row_multiset(build_mart_for_storage(ads, sales)) == row_multiset(
        build_mart(ads, sales)
    )


def test_dashboard_mart_shuffles_raw_ads_once(spark, tmp_path, written):
    rows = [
        feed_row(GOOGLE, n, june(1), ad_group=name, clicks=n)
        for n, name in enumerate("BAAB")
    ]
    folder = write_folder(tmp_path, {GOOGLE.table: rows, ORDERS: [order("1", june(1))]})
    campaigns = export_dashboard_model(spark, folder)
    assert_rows(
        campaigns.select("fact_rows", "clicks", "cost_rub", "revenue"),
        [(1, 5, 180, 100)],
    )
    assert len(filter_ad_shuffles(written["mart"])) == 1


def test_replayed_batch_is_merged_and_written_in_one_shuffle(spark, warehouse, written):
    rows = [feed_row(GOOGLE, n, june(1)) for n in (1, 2)]
    replay_loads(warehouse, GOOGLE.to_common(frame(spark, GOOGLE.table, rows)))
    assert warehouse.table(ADS).read().count() == len(written[ADS.name]) == 1


@pytest.mark.parametrize("rows_per_task", [5, 1000])
def test_single_shuffle_upsert_matches_join_based_upsert(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(by_date, "ROWS_PER_TASK", rows_per_task)
    target_rows = [
        ad(day, ad_group=name) for day in (june(1), None) for name in ("A", "B", None)
    ] * 2
    batch_rows = [ad(june(1), clicks=n % 7 or None) for n in range(40)]
    batch_rows += [
        ad(None, ad_group=None, clicks=None),
        ad(None, ad_group=None),
        ad(june(2)),
    ]
    target = frame(spark, ADS, target_rows)
    batch = frame(spark, ADS, batch_rows).selectExpr(
        *ADS.key, "clicks", "clicks % 2 AS row_id"
    )
    expected = row_multiset(replace_by_key(target, batch, ADS.key, order_by="row_id"))
    assert (
        row_multiset(replace_for_storing(target, batch, ADS.key, "row_id", "date"))
        == expected
    )


def test_customer_history_partitions_stay_small_with_skewed_key(spark, many_orders):
    overrides = {"customer_id": "shared", "received_at": noon(date(2025, 5, 1))}
    first_orders = [
        order("x", june(1), None, utm_source=name, **overrides)
        for name in (None, "yandex")
    ]
    first_orders.append(order("y", june(2), None, utm_source="email", **overrides))
    history = build_customer_daily_history(
        many_orders.union(frame(spark, ORDERS, first_orders))
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in history.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 401 * 3 and max(partition_sizes.values()) <= 100
    hot_key_history = history.filter("customer_id = 'shared'").drop("customer_id")
    order_counts = {june(1): 102, june(2): 101, june(3): 100}
    assert row_multiset(hot_key_history) == {
        (day, n, 10_000, "yandex", june(1)): 1 for day, n in order_counts.items()
    }


def test_lifetime_values_are_independent_of_partition_count(
    many_orders, written, monkeypatch
):
    as_of = date(2025, 7, 2)
    many_partition_result = estimate_lifetime_values(many_orders, as_of)
    customer_shuffle, hot_key_shuffle = written["active-periods"]
    assert ", 30)" in customer_shuffle and "order_date" in hot_key_shuffle
    monkeypatch.setattr(by_owner, "ROWS_PER_TASK", 10_000)
    assert_rows(
        many_partition_result,
        map(tuple, estimate_lifetime_values(many_orders, as_of).collect()),
    )


def test_customers_with_same_state_do_not_skew_partitions(spark, many_orders):
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "30",
    }
    with session_options(spark, large_input_conf):
        values = estimate_lifetime_values(many_orders, june(30))
        rows = values.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.active_periods, row.idle_periods) for row in rows) == {
        (1, 0): 401
    }
    assert max(Counter(row.task for row in rows).values()) <= 50


def test_outlier_date_adds_only_one_state_to_broadcast(spark, monkeypatch):
    broadcasts, original_broadcast = [], broadcast

    def broadcast_spy(df):
        broadcasts.append(row_multiset(df, "loyalty", "periods_ago"))
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    customer_dates = [
        ("stray", date(1970, 1, 1)),
        ("back", date(2025, 4, 1)),
        ("back", june(1)),
    ]
    orders = frame(
        spark,
        ORDERS,
        [order(str(day), day, customer_id=name) for name, day in customer_dates],
    )
    values = estimate_lifetime_values(orders, june(30))
    assert row_multiset(values, "customer_id", "idle_periods") == {
        ("stray", 675): 1,
        ("back", 0): 1,
    }
    assert broadcasts == [{(0, 675): 1, (1, 0): 1}]


def test_backfill_and_corrections_shuffle_stored_ads_once(spark, warehouse, written):
    feed_rows = GOOGLE.to_common(
        frame(spark, GOOGLE.table, [feed_row(GOOGLE, 1, june(1))])
    )
    orders = frame(spark, ORDERS, [order("1", june(1))])
    warehouse.table(ORDERS).replace_dates(orders)
    backfill(warehouse, feed_rows, orders)
    lines = frame(
        spark, EXPORT_LINES, export_lines("1,CUST_1,2025-06-01,70,Solar,google,cpc,")
    )
    correct_mart(warehouse, lines, june(30))
    assert_rows(warehouse.table(MART).read().select("revenue"), [(70,)])
    assert (
        len(filter_ad_shuffles(written[MART.name]))
        == len(filter_ad_shuffles(written["mart"]))
        == 1
    )
