"""Test that a hot key holding a third of all rows is distributed across tasks without data loss.

Spark's size thresholds are lowered so that small test tables behave like large ones.
"""

from collections import Counter
from itertools import count

import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from adledger import DataFolder
from adledger.attribution.orders import with_last_paid_channel
from adledger.models import ad_tags
from adledger.operators import by_date, hot_keys
from adledger.operators.frames import (
    conform_to_schema,
    null_safe_join,
    create_small_dataframe,
)
from adledger.operators.hot_keys import look_up
from adledger.operators.merge import replace_by_key, update_by_key
from adledger.operators.ordering import with_range_partitions
from adledger.plans.ads import newest_rows, normalize_for_storage
from adledger.plans.queries import daily_mart
from adledger.schemas import CAMPAIGN_RULES, LONG, ORDERS, STRING, schema
from adledger.session import session_options
from adledger.sketches.overlap import estimate_channel_overlap
from adledger.streaming.batches import await_queries
from adledger.streaming.orders import LIVE_ORDERS, start_latest_orders_stream
from tests.building import list_data_files, frame, june, append_rows, order
from tests.comparing import row_multiset

ROW_COUNT = 60_000

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def orders(spark):
    """Yield skewed orders: a third share one order ID, customer and date, a day after a paid-channel order."""
    n = col("id")
    is_hot = n % 3 == 0
    other_day = date_add(lit(june(2)), (n % 200).cast("int"))
    df = spark.range(0, ROW_COUNT, 1, 8).select(
        when(is_hot, "hot").otherwise(n.cast("string")).alias("order_id"),
        when(is_hot, "hot").otherwise(n.cast("string")).alias("customer_id"),
        when(n == 0, june(1))
        .when(is_hot, june(2))
        .otherwise(other_day)
        .alias("order_date"),
        when(n == 0, "google").otherwise("direct").alias("utm_source"),
        md5(n.cast("string")).alias("product_category"),
        lit(june(2)).alias("received_at"),
    )
    with session_options(spark, SKEW_JOIN_CONF):
        yield conform_to_schema(df, ORDERS.schema)


@pytest.fixture
def unaided_orders(spark, orders):
    """Yield the same orders with AQE skew join optimization disabled."""
    with session_options(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        yield orders


def collect_and_assert_no_skew(df: DataFrame) -> list[Row]:
    """Collect the rows and assert that no partition exceeds half the hot key's row count."""
    result = df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in result).values()) <= ROW_COUNT / 6
    return result


def test_large_date_partition_is_written_by_multiple_tasks(warehouse, orders):
    table = warehouse.table(ORDERS)
    table.replace_dates(orders)
    partition_dirs = [file.split("/")[0] for file in list_data_files(table.path)]
    assert partition_dirs.count("order_date=2025-06-02") >= 4
    assert table.read().count() == ROW_COUNT


def test_hot_customer_date_is_attributed_by_multiple_tasks(unaided_orders):
    rows = collect_and_assert_no_skew(with_last_paid_channel(unaided_orders))
    assert len(rows) == ROW_COUNT
    assert sum(row.credited_source == "google" for row in rows) == ROW_COUNT // 3


@pytest.mark.parametrize(
    ("combine", "kept"), [(update_by_key, ROW_COUNT // 3), (replace_by_key, 1)]
)
def test_hot_target_key_is_merged_by_multiple_tasks(
    spark, unaided_orders, combine, kept
):
    batch = spark.sql("SELECT 'hot' AS order_id, 'email' AS utm_source")
    rows = collect_and_assert_no_skew(combine(unaided_orders, batch, ORDERS.key))
    assert [row.utm_source for row in rows if row.order_id == "hot"] == ["email"] * kept
    assert len(rows) == ROW_COUNT - ROW_COUNT // 3 + kept


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("listed", [["hot", "1", "new"], [None, "2"]])
def test_look_up_matches_null_safe_join(spark, unaided_orders, how, listed):
    key = col("order_id")
    df = unaided_orders.select(when(~key.endswith("7"), key).alias("key"))
    lookup_df = create_small_dataframe(
        spark, zip(listed, count()), schema(key=STRING, value=LONG)
    )
    rows = collect_and_assert_no_skew(look_up(df, lookup_df, ["key"], how))
    assert Counter(row[:-1] for row in rows) == row_multiset(
        null_safe_join(df, lookup_df, ["key"], how)
    )


def test_aqe_handles_skew_below_hot_key_threshold(spark, orders, monkeypatch, capsys):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", 0.5)
    batch = spark.sql("SELECT 'hot' AS order_id, 'email' AS utm_source")
    merged_df = update_by_key(orders, batch, ORDERS.key)
    assert len(merged_df.collect()) == ROW_COUNT
    merged_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_identical_sort_keys_are_split_across_range_partitions(orders):
    partitioned_df = with_range_partitions(
        orders, ["customer_id", "order_date", "received_at"]
    )
    assert (
        max(size for _, size in partitioned_df.groupBy("piece").count().collect())
        <= ROW_COUNT / 6
    )


def test_channel_pairs_are_computed_by_multiple_tasks(spark):
    orders_df = frame(
        spark, ORDERS, [order("1", june(1), utm_source=f"site {n}") for n in range(40)]
    )
    pairs = (
        estimate_channel_overlap(orders_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row[:2] for row in pairs}) == len(pairs) == 40 * 39 // 2
    assert max(Counter(row.task for row in pairs).values()) < len(pairs) / 2


def test_tag_inference_avoids_join_key_shared_by_all_ad_groups(spark, monkeypatch):
    lookup_tokens = []

    def spy_look_up(df, *args):
        lookup_tokens.extend(row.word for row in df.collect())
        return look_up(df, *args)

    monkeypatch.setattr(ad_tags, "look_up", spy_look_up)
    campaign_dates = {"sun": june(1), "wind": june(2), "rain": june(2), "42": june(2)}
    rows = [
        (day, "google_ads", name, "7", "usual") for name, day in campaign_dates.items()
    ]
    schema_ddl = "date date, source string, campaign string, ad_group string, utm_campaign string"
    rules = [
        {"priority": n, "utm_campaign": tag} for n, tag in enumerate(["first", "usual"])
    ]
    input_dfs = spark.createDataFrame(rows, schema_ddl), frame(
        spark, CAMPAIGN_RULES, rules
    )
    assert row_multiset(ad_tags.infer_tags(*input_dfs, june(2)), "predicted_tag") == {
        ("usual",): 3
    }
    assert sorted(lookup_tokens) == ["campaign:rain", "campaign:wind"]


def test_upsert_of_undated_ids_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    table = warehouse.table(LIVE_ORDERS)

    def ingest_orders(*ids):
        append_rows(tmp_path, ORDERS, [order(id_, june(1)) for id_ in ids])
        await_queries(
            [
                start_latest_orders_stream(
                    DataFolder(spark, str(tmp_path)).follow(ORDERS), warehouse
                )
            ]
        )
        return list_data_files(table.path)

    files_before = ingest_orders(*map(str, range(20)))
    files_after = ingest_orders("7")
    assert len(files_before) > 15 and len(files_before - files_after) == 1
    assert row_multiset(table.read(), "deliveries") == {(1,): 19, (2,): 1}


def test_aqe_broadcasts_sales_in_mart_join(spark, small_dir, capsys):
    adaptive_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    }
    with session_options(spark, adaptive_broadcast_conf):
        mart = daily_mart(spark, small_dir)
        mart.collect()
        mart.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert "BroadcastHashJoin" in final_plan and "SortMergeJoin" not in final_plan


def test_ads_write_plan_has_single_shuffle_and_sort(spark, small_dir, capsys):
    ads = normalize_for_storage(DataFolder(spark, small_dir).feed_rows())
    ads.sortWithinPartitions("date").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_hot_key_is_pre_aggregated_before_shuffle_by_date(orders, monkeypatch):
    monkeypatch.setattr(by_date, "ROWS_PER_TASK", 1000)
    date_col = when(col("order_date") < june(9), col("order_date")).alias("date")
    df = orders.select(
        date_col, "order_id", xxhash64("product_category").alias("row_id")
    )
    reducer_inputs, keys = [], ["date", "order_id"]

    def spy_reducer(input_df, key_columns):
        reducer_inputs.append(input_df)
        return newest_rows(input_df, key_columns)

    assert row_multiset(by_date.reduce_by_date(df, keys, spy_reducer)) == row_multiset(
        newest_rows(df, keys)
    )
    assert reducer_inputs[0].count() < ROW_COUNT / 2 and collect_and_assert_no_skew(
        reducer_inputs[1]
    )
