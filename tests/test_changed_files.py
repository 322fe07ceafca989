"""Tests that an incremental refresh of stored tables reads exactly the dates with changed files."""

from decimal import Decimal
from pathlib import Path

import pytest

from adledger import Settings, Warehouse
from adledger.feeds import GOOGLE, YANDEX
from adledger.jobs import refresh
from adledger.jobs.changes import unsettled_ad_dates
from adledger.plans.ads import normalize
from adledger.schemas import ADS, ORDERS
from adledger.settings import DEFAULT_SETTINGS
from tests.building import ad, feed_row, frame, june
from tests.comparing import row_multiset

DATES = (june(1), june(2), None)


def write_feed_rows(warehouse, feed, *rows):
    warehouse.table(feed.table).replace_dates(frame(warehouse.spark, feed.table, rows))


@pytest.fixture
def dates_read(spark, warehouse, monkeypatch):
    """Callable that refreshes a preloaded warehouse, checks its ads and returns the raw dates read."""
    original_feed_rows = Warehouse.feed_rows
    requested_dates = []

    def feed_rows_spy(self, dates=None):
        requested_dates.append(dates)
        return original_feed_rows(self, dates)

    def run_refresh(settings=DEFAULT_SETTINGS):
        refresh.refresh_from_warehouse(
            warehouse, frame(spark, ORDERS, []), june(30), settings
        )
        expected = normalize(original_feed_rows(warehouse), settings)
        assert row_multiset(
            warehouse.table(ADS).read(), *expected.columns
        ) == row_multiset(expected)
        return requested_dates.pop()

    monkeypatch.setattr(Warehouse, "feed_rows", feed_rows_spy)
    write_feed_rows(
        warehouse, GOOGLE, *(feed_row(GOOGLE, n, day) for n, day in enumerate(DATES))
    )
    refresh.refresh_ads(warehouse, original_feed_rows(warehouse))
    assert run_refresh() == set(DATES)
    return run_refresh


def test_only_dates_with_new_files_are_read(warehouse, dates_read):
    write_feed_rows(warehouse, GOOGLE, feed_row(GOOGLE, 2, None, clicks=None))
    write_feed_rows(
        warehouse, YANDEX, feed_row(YANDEX, 1, june(1)), feed_row(YANDEX, 2, june(29))
    )
    assert dates_read() == {None, june(1), june(29)}
    assert dates_read() == set()


def test_exchange_rate_change_triggers_full_refresh(dates_read):
    assert dates_read(Settings(rub_per_usd=Decimal(80))) == set(DATES)
    assert dates_read() == set(DATES)


def test_externally_overwritten_ad_partition_is_rebuilt(spark, warehouse, dates_read):
    warehouse.table(ADS).replace_dates(frame(spark, ADS, [ad(june(2), clicks=99)]))
    assert dates_read() == {june(2)}


def test_failed_refresh_does_not_mark_dates_as_processed(warehouse, dates_read):
    write_feed_rows(warehouse, YANDEX, feed_row(YANDEX, 1, june(1)))
    with pytest.raises(OSError, match="disk full"), unsettled_ad_dates(
        warehouse, DEFAULT_SETTINGS
    ):
        raise OSError("disk full")
    assert dates_read() == {june(1)}


def test_file_written_during_refresh_is_read_by_next_refresh(warehouse, dates_read):
    write_feed_rows(warehouse, YANDEX, feed_row(YANDEX, 1, june(1)))
    with unsettled_ad_dates(warehouse, DEFAULT_SETTINGS) as dates:
        refresh.refresh_ads(warehouse, warehouse.feed_rows(dates), dates=dates)
        write_feed_rows(warehouse, YANDEX, feed_row(YANDEX, 2, june(1), clicks=3))
    assert dates_read() == {june(1)}


def test_list_files_does_not_read_file_contents(warehouse):
    table = warehouse.table(ADS)
    # Deliberately corrupt file: any attempt to read it as Parquet would fail.
    corrupt_file = Path(table.path, "date=2025-06-01", "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("cut")
    assert row_multiset(table.list_files(), "date", "length") == {(june(1), 3): 1}
