"""Test that streaming results match batch results with out-of-order input and crash recovery."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from adledger import DataFolder
from adledger.feeds import GOOGLE
from adledger.plans.mart import build_mart
from adledger.plans.sales import daily_sales
from adledger.schemas import GOOGLE_RESPONSES, ORDER_FIELDS, ORDERS, RAW_TABLES
from adledger.sinks.table import DatePartitionedTable
from adledger.sources import reports
from adledger.streaming import google, mart, orders, revenue, sales
from adledger.streaming.batches import await_queries
from tests import odd_rows
from tests.building import feed_row, june, append_rows, order
from tests.comparing import assert_rows, row_multiset

TABLES = odd_rows.generate_tables()


@pytest.fixture
def landing(spark, tmp_path):
    return DataFolder(spark, str(tmp_path))


@pytest.fixture
def run_with_crash(tmp_path, monkeypatch):
    """Stage shuffled rows in three files, crash after a write in the second micro-batch, and restart.

    The crash occurs after the table is written but before Spark commits the micro-batch, so the
    restarted stream replays it.
    """

    def run(specs, start_queries, crash_after_write):
        for spec in specs:
            rows = Random(1).sample(TABLES[spec], len(TABLES[spec]))
            for file_index in range(3):
                append_rows(tmp_path, spec, rows[file_index::3])
        write_counter = count(1)
        original_write = DatePartitionedTable.replace_dates

        def write_then_crash(table, df):
            original_write(table, df)
            if next(write_counter) == crash_after_write:
                raise RuntimeError("power cut")

        monkeypatch.setattr(DatePartitionedTable, "replace_dates", write_then_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            await_queries(start_queries())
        await_queries(start_queries())

    return run


def test_google_stream_keeps_latest_record_per_key(warehouse, landing, run_with_crash):
    def start_queries():
        return [
            google.start_google_responses_stream(
                landing.follow(GOOGLE_RESPONSES, 1), warehouse
            )
        ]

    run_with_crash([GOOGLE_RESPONSES], start_queries, crash_after_write=2)
    responses = landing.read(GOOGLE_RESPONSES)
    spec = google.LIVE_GOOGLE_ADS
    rows = reports.parse_google_rows(responses).select(spec.columns).collect()
    latest_by_key = {
        row[:3]: row
        for row in sorted(rows, key=lambda row: (row.batch_id, row.position))
    }
    assert_rows(warehouse.table(spec).read(), latest_by_key.values())
    quarantined_df = warehouse.quarantined(spec.name).drop("run")
    assert row_multiset(quarantined_df) == row_multiset(
        reports.get_malformed_rows(GOOGLE, responses)
    )


def test_sales_stream_counts_distinct_customers_across_batches(
    warehouse, landing, run_with_crash
):
    def start_queries():
        return [sales.start_sales_stream(landing.follow(ORDERS, 1), warehouse)]

    run_with_crash([ORDERS], start_queries, crash_after_write=3)
    assert row_multiset(warehouse.table(sales.LIVE_SALES).read()) == row_multiset(
        daily_sales(landing.orders())
    )


def test_orders_stream_keeps_latest_record_per_order(
    warehouse, landing, run_with_crash
):
    def start_queries():
        return [orders.start_latest_orders_stream(landing.follow(ORDERS, 1), warehouse)]

    def sort_key(row):
        return [
            (row[name] is not None, row[name])
            for name in ("received_at", *ORDER_FIELDS)
        ]

    run_with_crash([ORDERS], start_queries, crash_after_write=2)
    delivery_counts = Counter(row["order_id"] for row in TABLES[ORDERS])
    latest_by_key = {
        row["order_id"]: row for row in sorted(TABLES[ORDERS], key=sort_key)
    }
    del latest_by_key[None]
    assert_rows(
        warehouse.table(orders.LIVE_ORDERS)
        .read()
        .select(*ORDERS.columns, "deliveries"),
        [
            (*map(row.get, ORDERS.columns), delivery_counts[key])
            for key, row in latest_by_key.items()
        ],
    )
    assert (
        warehouse.quarantined(orders.LIVE_ORDERS.name).count() == delivery_counts[None]
    )


def test_mart_stream_matches_batch_mart(warehouse, landing, run_with_crash):
    def start_queries():
        return [
            mart.start_mart_stream(
                landing.follow_feeds(1), landing.follow(ORDERS, 1), warehouse
            )
        ]

    run_with_crash(RAW_TABLES, start_queries, crash_after_write=5)
    expected_df = build_mart(landing.ads(), daily_sales(landing.orders()))
    assert row_multiset(warehouse.table(mart.LIVE_MART).read()) == row_multiset(
        expected_df
    )


def test_mart_stream_updates_when_ad_arrives_late_and_is_retagged(
    warehouse, landing, tmp_path
):
    def ingest_row(spec, row):
        append_rows(tmp_path, spec, [row])
        await_queries(
            [
                mart.start_mart_stream(
                    landing.follow_feeds(), landing.follow(ORDERS), warehouse
                )
            ]
        )
        return warehouse.table(mart.LIVE_MART).read().select("clicks", "revenue")

    for spec in RAW_TABLES:
        append_rows(tmp_path, spec, [])
    assert_rows(ingest_row(ORDERS, order("1", june(1))), [])
    assert_rows(ingest_row(GOOGLE.table, feed_row(GOOGLE, 1, june(1))), [(10, 100)])
    retagged = feed_row(GOOGLE, 2, june(1), clicks=5, utm_campaign="promo")
    assert_rows(ingest_row(GOOGLE.table, retagged), [(5, None)])


def test_each_on_time_order_is_counted_in_seven_sliding_windows(
    warehouse, landing, run_with_crash
):
    def start_queries():
        return revenue.start_trailing_revenue_stream(
            landing.follow(ORDERS, 1), warehouse
        )

    def is_on_time(row):
        return (
            row["order_date"]
            and 0 <= (row["received_at"].date() - row["order_date"]).days <= 7
        )

    def aggregate_orders(rows):
        amounts = [
            row["order_amount_rub"]
            for row in rows
            if row["order_amount_rub"] is not None
        ]
        return sum(row["order_id"] is not None for row in rows), (
            sum(amounts) if amounts else None
        )

    run_with_crash([ORDERS], start_queries, crash_after_write=2)
    on_time_orders = list(filter(is_on_time, TABLES[ORDERS]))
    windows = defaultdict(list)
    for row in on_time_orders:
        for offset in range(7):
            windows[row["order_date"] - timedelta(offset), row["utm_source"]].append(
                row
            )
    spec = revenue.LIVE_REVENUE
    assert_rows(
        warehouse.table(spec).read(),
        [(*key, *aggregate_orders(windows[key])) for key in windows],
    )
    assert warehouse.quarantined(spec.name).count() == len(TABLES[ORDERS]) - len(
        on_time_orders
    )
