"""Tests for incremental loads. All reports, including the malformed ones, are synthetic."""

import json
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adledger import DataFolder, Settings, files
from adledger.feeds import FACEBOOK, FEEDS, GOOGLE, YANDEX
from adledger.jobs.load import load_feed, load_feeds, raise_failures, summarize_loads
from adledger.sources import reports
from tests.building import (
    arrow_table,
    list_data_files,
    feed_row,
    frame,
    google_result,
    june,
    append_rows,
    report_row,
    google_response,
)
from tests.comparing import assert_rows, run_sql


@pytest.fixture
def landing(spark, tmp_path):
    return DataFolder(spark, str(tmp_path))


def make_flaky(func, failing_calls):
    call_counter = count()

    def wrapper(*args):
        if next(call_counter) in failing_calls:
            raise OSError("storage unreachable")
        func(*args)

    return wrapper


def test_initial_load_backfills_31_days(warehouse, landing, tmp_path):
    days = [date(2025, 5, 30), date(2025, 5, 31), june(30), date(2025, 7, 1)]
    append_rows(
        tmp_path,
        YANDEX.report,
        [report_row(YANDEX, n, day) for n, day in enumerate(days)],
    )
    assert load_feed(warehouse, landing, YANDEX, june(30)).rows_loaded == 2
    assert warehouse.table(YANDEX.table).dates() == set(days[1:3])


def test_initial_load_spark_job_count_is_bounded(spark, warehouse, small_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "first load")
    try:
        raise_failures(load_feeds(warehouse, DataFolder(spark, small_dir), june(30)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        3 <= len(sc.statusTracker().getJobIdsForGroup("first load")) <= 6 * len(FEEDS)
    )


def test_incremental_load_starts_after_watermark_and_rerun_is_noop(
    warehouse, landing, tmp_path
):
    table = warehouse.table(YANDEX.table)
    append_rows(tmp_path, YANDEX.report, [report_row(YANDEX, 1, june(1))])
    load_feed(warehouse, landing, YANDEX, june(1))
    dates_by_row_id = {2: june(1), 4: june(2), 3: june(2)}
    restated_rows = [
        report_row(YANDEX, n, day, clicks=str(n)) for n, day in dates_by_row_id.items()
    ]
    append_rows(tmp_path, YANDEX.report, restated_rows)
    assert load_feed(warehouse, landing, YANDEX, june(2)).start_date == june(2)
    assert_rows(
        table.read().select("date", "clicks_count"), [(june(1), 10), (june(2), 4)]
    )
    files_before = list_data_files(table.path)
    assert load_feed(warehouse, landing, YANDEX, june(2)).rows_loaded == 0
    assert list_data_files(table.path) == files_before


def test_overlap_updates_metrics_and_preserves_placement(
    spark, warehouse, landing, tmp_path
):
    table = warehouse.table(FACEBOOK.table)
    existing_rows = [feed_row(FACEBOOK, day, june(day)) for day in (1, 2)]
    table.replace_dates(frame(spark, FACEBOOK.table, existing_rows))
    append_rows(
        tmp_path,
        FACEBOOK.report,
        [report_row(FACEBOOK, n, june(n), clicks=None) for n in (1, 2)],
    )
    load_feed(warehouse, landing, FACEBOOK, june(3), Settings(overlap_days=1))
    actual_df = table.read().select("row_id", "clk", "placement")
    assert_rows(actual_df, [(1, 10, "mobile"), (2, None, "mobile")])


def test_malformed_row_is_quarantined_intact_and_valid_row_is_loaded(
    warehouse, landing, tmp_path
):
    valid_row = google_result(june(1))
    malformed_row = google_result(june(1), clicks="--", conversions="")
    append_rows(tmp_path, GOOGLE.report, [google_response(7, valid_row, malformed_row)])
    result = load_feed(warehouse, landing, GOOGLE, june(1))
    assert (result.rows_loaded, result.rows_malformed) == (1, 1)
    quarantined_df = warehouse.quarantined(GOOGLE.report.name)
    actual_df = quarantined_df.select(
        "record_id", "position", "field", "raw_value", "campaign", "cost"
    )
    assert_rows(actual_df, [(7, 1, "clicks", "--", "Sun", "1500000")])


def test_malformed_row_is_quarantined_once_across_loads(warehouse, landing, tmp_path):
    for day in (1, 2):
        append_rows(tmp_path, YANDEX.report, [report_row(YANDEX, day, "Total")])
        assert load_feed(warehouse, landing, YANDEX, june(day)).rows_malformed == day
    assert_rows(
        warehouse.quarantined(YANDEX.report.name).select("record_id"), [(1,), (2,)]
    )


def test_valid_and_malformed_counts_sum_to_input_count(spark, odd_dir):
    for feed in FEEDS:
        raw_df = DataFolder(spark, odd_dir).read(feed.report)
        count_expr = "sum(len(results))" if feed is GOOGLE else "count(*)"
        expected = run_sql(f"SELECT {count_expr} FROM {feed.report.name}", odd_dir)[0][
            0
        ].as_py()
        valid_df = reports.parse_valid_rows(feed, raw_df)
        malformed_df = reports.get_malformed_rows(feed, raw_df)
        assert (
            valid_df.count() + malformed_df.count() == expected
            and not malformed_df.isEmpty()
        )


def test_date_filter_is_pushed_down_to_report_scan(spark, small_dir, capsys):
    raw_df = DataFolder(spark, small_dir).read(YANDEX.report)
    reports.parse_valid_rows(YANDEX, raw_df, start=june(26), end=june(30)).explain(
        "formatted"
    )
    assert "GreaterThanOrEqual(date,2025-06-26)" in capsys.readouterr().out


def test_parses_quoted_and_unquoted_json_numbers(spark, warehouse, tmp_path):
    unquoted_row = google_result(
        june(2), "Warm Floor", clicks=3, cost_micros=1234567, conversions=2.5
    )
    line = json.dumps(
        {"batch_id": 1, "results": [google_result(june(1)), unquoted_row]}
    )
    (tmp_path / "google_ads_responses.json").write_text(line)
    landing = DataFolder(spark, str(tmp_path), "json")
    load_feed(warehouse, landing, GOOGLE, june(2), Settings(google_campaign_tag=None))
    actual_df = warehouse.feed_rows().select(
        "clicks", "cost", "conversions", "utm_campaign"
    )
    assert_rows(
        actual_df, [(10, 1.5, 1, "sun"), (3, Decimal("1.234567"), 2.5, "warm_floor")]
    )


def test_deduplication_prefers_later_csv_file_without_row_id(
    spark, warehouse, tmp_path
):
    report_dir = tmp_path / "my reports" / "fb_ads_report.csv"
    report_dir.mkdir(parents=True)
    header = ",".join(FACEBOOK.report.content.names)
    for name, clicks in {"pull 1.csv": [1], "pull 2.csv": [2, 3, 4]}.items():
        lines = [f"2025-06-01,Sun,A,100,{n},1.5,1,,," for n in clicks]
        (report_dir / name).write_text("\n".join([header, *lines]))
    load_feed(
        warehouse, DataFolder(spark, str(report_dir.parent), "csv"), FACEBOOK, june(1)
    )
    assert_rows(warehouse.feed_rows().select("clicks"), [(4,)])


def test_renamed_column_fails_load_without_advancing_watermark(
    spark, warehouse, tmp_path
):
    landing = DataFolder(spark, str(tmp_path / "my reports"))

    def write_and_load(day, column_renames):
        report_df = frame(spark, YANDEX.report, [report_row(YANDEX, day, june(day))])
        writer = report_df.withColumnsRenamed(column_renames).write.partitionBy("date")
        writer.parquet(landing.path(YANDEX.report), mode="append")
        load_feed(warehouse, landing, YANDEX, june(day))

    write_and_load(1, {})
    with pytest.raises(ValueError, match="spend_rub"):
        write_and_load(2, {"spend_rub": "spend"})
    assert warehouse.table(YANDEX.table).last_date() == june(1)


def test_truncated_json_fails_load_without_advancing_watermark(
    spark, warehouse, tmp_path
):
    line = json.dumps({"batch_id": 1, "results": [google_result(june(2))]})
    (tmp_path / "google_ads_responses.json").write_text(f"{line}\n{line[:40]}")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_feed(warehouse, DataFolder(spark, str(tmp_path), "json"), GOOGLE, june(2))
    assert warehouse.table(GOOGLE.table).last_date() is None


def test_failed_feed_does_not_block_others_and_catches_up_on_next_run(
    warehouse, landing, tmp_path
):
    for feed in (YANDEX, FACEBOOK):
        append_rows(tmp_path, feed.report, [report_row(feed, 1, june(1))])

    def get_summary(results):
        return summarize_loads(warehouse, results).select(
            "source", "status", "rows_loaded", "rows_after"
        )

    first_run = load_feeds(warehouse, landing, june(1))
    other_sources = [YANDEX.source, FACEBOOK.source]
    assert_rows(
        get_summary(first_run),
        [("google_ads", "ERROR", 0, 0), *((s, "OK", 1, 1) for s in other_sources)],
    )
    with pytest.raises(ExceptionGroup, match="google_ads"):
        raise_failures(first_run)

    append_rows(tmp_path, GOOGLE.report, [google_response(1, google_result(june(1)))])
    second_run = load_feeds(warehouse, landing, june(2))
    assert_rows(
        get_summary(second_run),
        [("google_ads", "OK", 1, 1), *((s, "OK", 0, 1) for s in other_sources)],
    )


@pytest.mark.parametrize(("failing_moves", "days_left"), [({3}, 0), (range(3, 99), 3)])
def test_load_interrupted_between_partitions_leaves_no_date_gaps(
    warehouse, landing, tmp_path, monkeypatch, failing_moves, days_left
):
    """A failed move is rolled back. If all later moves fail (a crash), complete partitions remain."""
    days = [june(n) for n in range(1, 9)]
    table = warehouse.table(YANDEX.table)
    append_rows(
        tmp_path,
        YANDEX.report,
        [report_row(YANDEX, n, day) for n, day in enumerate(days)],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(files, "move", make_flaky(files.move, failing_moves))
        load_feed(warehouse, landing, YANDEX, days[-1])
    assert table.dates() == set(days[:days_left])
    assert (
        load_feed(warehouse, landing, YANDEX, days[-1]).rows_loaded
        == len(days) - days_left
    )
    assert_rows(table.read().select("date"), zip(days))


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_missing_column_in_any_file_fails_load(spark, warehouse, tmp_path, format):
    report_dir = tmp_path / "my pulls" / f"{YANDEX.report.name}.{format}"
    report_dir.mkdir(parents=True)

    def write_report(day, *dropped_columns):
        rows = arrow_table(
            YANDEX.report, [report_row(YANDEX, day, june(day), utm_medium=None)]
        )
        rows = rows.drop_columns(["fetched_at", *dropped_columns])
        path = report_dir / f"pull[{day}].{format}"
        if format == "json":
            path.write_text(json.dumps(*rows.to_pylist()))
        else:
            pq.write_table(rows, path)

    write_report(1, "spend_rub")
    write_report(2)
    landing = DataFolder(spark, str(report_dir.parent), format)
    (failed_load,) = load_feeds(warehouse, landing, june(2), feeds=[YANDEX])
    assert f"pull[1].{format} lacks the columns spend_rub" in failed_load.message
    assert not list_data_files(warehouse.root)
    write_report(1)
    assert load_feed(warehouse, landing, YANDEX, june(2)).cost_loaded == 3


def test_renamed_nested_field_fails_load(spark, warehouse, tmp_path):
    line = json.dumps({"batch_id": 1, "results": [google_result(june(1))]})
    (tmp_path / "google_ads_responses.json").write_text(
        line.replace("cost_micros", "costMicros")
    )
    with pytest.raises(ValueError, match="results.metrics.cost_micros"):
        load_feed(warehouse, DataFolder(spark, str(tmp_path), "json"), GOOGLE, june(1))


def test_loads_csv_files_with_different_column_orders(spark, warehouse, tmp_path):
    report_dir = tmp_path / "my reports" / "fb_ads_report.csv"
    report_dir.mkdir(parents=True)
    for name, step, days in (
        ("a", -1, (1, 2, 3)),
        ("b [x]", 1, (2, 3)),
        ("c", -1, (3,)),
    ):
        rows = [f"{june(day)},Sun,A,100,10,1.5,1,,,{name}".split(",") for day in days]
        lines = (
            ",".join(row[::step]) for row in (FACEBOOK.report.content.names, *rows)
        )
        (report_dir / f"{name}.csv").write_text("\n".join(lines))
    load_feed(
        warehouse, DataFolder(spark, str(report_dir.parent), "csv"), FACEBOOK, june(3)
    )
    actual_df = warehouse.feed_rows().select("date", "utm_campaign")
    assert_rows(actual_df, [(june(1), "a"), (june(2), "b [x]"), (june(3), "c")])


def test_empty_partition_does_not_advance_watermark(
    spark, warehouse, landing, tmp_path
):
    table = warehouse.table(YANDEX.table)
    table.replace_dates(
        frame(spark, YANDEX.table, [feed_row(YANDEX, n, june(n)) for n in (1, 4)])
    )
    table.rewrite({june(4)}, frame(spark, YANDEX.table, []))
    Path(table.path, "date=2025-06-05").mkdir()
    Path(table.path, "_staging-killed").mkdir()
    append_rows(
        tmp_path, YANDEX.report, [report_row(YANDEX, n, june(n)) for n in range(1, 7)]
    )
    result = load_feed(warehouse, landing, YANDEX, june(6))
    assert (result.start_date, result.leftovers) == (
        june(2),
        [f"{table.path}/_staging-killed"],
    )
    assert_rows(table.read().select("date"), zip(map(june, range(1, 7))))


@pytest.mark.parametrize("failing_moves", [{1}, {2}, {3}, range(1, 99)])
def test_failed_load_with_overlap_leaves_rows_unchanged(
    spark, warehouse, landing, tmp_path, monkeypatch, failing_moves
):
    """If the rollback also fails, as in a crash, recover() restores the original partition."""
    table = warehouse.table(YANDEX.table)
    table.replace_dates(frame(spark, YANDEX.table, [feed_row(YANDEX, 1, june(1))]))
    append_rows(
        tmp_path,
        YANDEX.report,
        [report_row(YANDEX, n, june(n), clicks="77") for n in (1, 2)],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(files, "move", make_flaky(files.move, failing_moves))
        load_feed(warehouse, landing, YANDEX, june(2), Settings(overlap_days=1))
    if len(failing_moves) > 1:
        table.recover()
    assert_rows(table.read().select("date", "clicks_count"), [(june(1), 10)])
