"""Compare sketch estimates with exact results computed in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from adledger import DataFolder
from adledger.sketches import heavy_hitters, overlap, queries, reach
from tests.comparing import row_multiset, fetch_records

on_odd_and_large_tables = pytest.mark.parametrize(
    "data_dir", ["odd", "large"], indirect=True
)


def collect_as_dict(df) -> dict:
    return {row[:-1]: row[-1] for row in df.collect()}


def assert_mostly_close(estimates: dict, exact: dict, min_fraction: float):
    """Assert at least ``min_fraction`` of estimates are within max(3%, 2), and all within twice that."""
    assert estimates.keys() == exact.keys()
    errors = [
        abs(estimates[key] - exact[key]) / max(0.03 * exact[key], 2) for key in exact
    ]
    assert max(errors) <= 2
    assert sum(error <= 1 for error in errors) >= min_fraction * len(errors)


@on_odd_and_large_tables
def test_approx_customers_per_period(spark, data_dir):
    customers = defaultdict(set)
    for row in fetch_records("SELECT * FROM known_orders", data_dir):
        day = row.order_date
        periods = {
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": None,
        }
        for grain, start in periods.items():
            customers[grain, start, row.utm_source].add(row.customer_id)
    estimates = collect_as_dict(queries.approx_customers_rollup(spark, data_dir))
    assert_mostly_close(
        estimates, {key: len(ids) for key, ids in customers.items()}, 0.99
    )


def test_stored_sketches_do_not_double_count_overlapping_batches(
    spark, odd_dir, tmp_path
):
    orders = DataFolder(spark, odd_dir).orders()
    path = str(tmp_path / "sketches")
    reach.store_daily_sketches(orders.filter("order_amount_rub > 0"), path)
    merged_df = reach.customers_per_period(reach.store_daily_sketches(orders, path))
    assert row_multiset(merged_df) == row_multiset(
        queries.approx_customers_rollup(spark, odd_dir)
    )


@on_odd_and_large_tables
def test_approx_trailing_30d_active_customers(spark, data_dir):
    customers = defaultdict(set)
    for row in fetch_records("SELECT * FROM known_orders", data_dir):
        for channel in (row.utm_source, "all"):
            customers[row.order_date, channel].add(row.customer_id)
    estimates = collect_as_dict(queries.approx_active_customers(spark, data_dir))
    exact = {
        (day, channel): len(
            set().union(*(customers[day - timedelta(n), channel] for n in range(30)))
        )
        for day, channel in estimates
    }
    assert len(estimates) == 547 * 4
    assert all(estimates[key] == 0 for key in exact if exact[key] == 0)
    assert_mostly_close(estimates, exact, 0.95)


@on_odd_and_large_tables
def test_approx_channel_overlap(spark, data_dir):
    customers = defaultdict(set)
    for row in fetch_records("SELECT * FROM crm_orders_data", data_dir):
        if None not in (row.utm_source, row.customer_id):
            customers[row.utm_source].add(row.customer_id)
    rows = sorted(queries.approx_channel_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(customers), 2))
    for a, b, union_size, intersection_size in rows:
        tolerance = max(0.03 * len(customers[a] | customers[b]), 2)
        assert union_size == pytest.approx(
            len(customers[a] | customers[b]), abs=tolerance
        )
        assert intersection_size == pytest.approx(
            len(customers[a] & customers[b]), abs=tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_channel_overlap_when_cardinality_far_exceeds_sketch_size(spark):
    def make_channel_orders(channel, start, end):
        ids = spark.range(start, end).select(
            col("id").cast("string").alias("customer_id")
        )
        return ids.withColumn("utm_source", lit(channel))

    orders = make_channel_orders("a", 0, 700_000).union(
        make_channel_orders("b", 400_000, 1_000_000)
    )
    row = overlap.estimate_channel_overlap(orders).first()
    assert row[2:] == pytest.approx((1_000_000, 300_000), abs=30_000)


@on_odd_and_large_tables
def test_approx_cpc_quantiles(spark, data_dir):
    cpcs = defaultdict(list)
    sql = "SELECT * FROM ads WHERE clicks > 0 AND date IS NOT NULL AND cost IS NOT NULL"
    for ad in fetch_records(sql, data_dir):
        cpcs[ad.date.replace(day=1), ad.source].append(float(ad.cost_rub) / ad.clicks)
    rows = queries.approx_cpc_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.ad_days for row in rows} == {
        key: len(cpcs[key]) for key in cpcs
    }
    for row in rows:
        ranked = sorted(cpcs[row[:2]])
        for p in (10, 50, 90, 99):
            low, high = (
                ranked[math.ceil(len(ranked) * (p + d) / 100) - 1] for d in (-0.5, 0.5)
            )
            assert low - 1e-6 <= row[f"p{p}"] <= high + 1e-6


@on_odd_and_large_tables
def test_approx_heavy_hitters(spark, data_dir):
    sql = "SELECT customer_id FROM crm_orders_data WHERE customer_id IS NOT NULL"
    exact = Counter(row.customer_id for row in fetch_records(sql, data_dir))
    estimates = dict(queries.approx_heavy_customers(spark, data_dir).collect())
    total = exact.total()
    assert {
        customer_id for customer_id, count in exact.items() if count >= 0.002 * total
    } <= estimates.keys()
    for customer_id, estimate in estimates.items():
        assert exact[customer_id] >= 0.001 * total
        assert abs(estimate - exact[customer_id]) <= 0.001 * total


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    customer_id = (
        when(col("id") % 5 < 4, col("id") % 500).otherwise(col("id")).cast("string")
    )
    orders = spark.range(0, 1_000_000, 1, 100).select(customer_id.alias("customer_id"))
    estimates = dict(heavy_hitters.find_frequent_customers(orders).collect())
    assert estimates == pytest.approx(
        {str(n): 2000 for n in range(500) if n % 5 < 4}, abs=1000
    )
