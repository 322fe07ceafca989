"""End-to-end CLI tests, from loading an empty warehouse to running reports."""

import pytest

from adledger import Warehouse
from adledger.catalog import get_all_queries
from adledger.cli import main
from adledger.feeds import FACEBOOK, GOOGLE, YANDEX
from adledger.schemas import MART, ORDERS
from adledger.streaming.sales import LIVE_SALES
from tests.building import (
    feed_row,
    frame,
    june,
    append_rows,
    order,
    report_row,
    write_folder,
)
from tests.comparing import assert_rows


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def mart(warehouse: Warehouse):
    return warehouse.table(MART).read().select("date", "cost_rub", "revenue")


def test_end_to_end_from_csv_import_to_mart_repair(
    spark, warehouse, run, tmp_path, capsys
):
    tables = {
        GOOGLE.table: [feed_row(GOOGLE, 1, june(1))],
        FACEBOOK.report: [report_row(FACEBOOK, 1, june(20))],
        ORDERS: [order("o1", june(1))],
    }
    data = write_folder(tmp_path / "data", tables)
    config = tmp_path / "settings.toml"
    config.write_text("rub_per_usd = 100")
    assert main(["export-csv", "--data", data, "--to", str(tmp_path / "csv")]) == 0
    assert run("import-tables", "--data", tmp_path / "csv", "--format", "csv") == 0
    assert run("backfill", "--config", config) == 0
    assert run("nightly", "--data", data, "--as-of", june(20), "--config", config) == 0
    assert "facebook_ads: OK, 1 rows" in capsys.readouterr().out
    assert_rows(mart(warehouse), [(june(1), 100, 100), (june(20), 150, None)])

    (tmp_path / "fix.csv").write_text(
        "o1,CUST_1,2025-06-01,70,Solar kits,google,cpc,\n"
    )
    assert run("correct-orders", "--files", tmp_path / "fix.csv") == 0
    assert run("refresh", "--as-of", june(20), "--config", config) == 0
    assert run("verify", "--config", config) == 1
    assert "2025-06-01: crm_sales_aggregated is out of date" in capsys.readouterr().out
    changes_path = tmp_path / "changes"
    assert (
        run("repair", "--since", june(21), "--config", config, "--output", changes_path)
        == 0
    )
    assert_rows(
        spark.read.parquet(str(changes_path)).select("old_revenue", "revenue"),
        [(100, 70)],
    )
    assert run("verify", "--config", config) == 0


def test_failed_feed_sets_exit_code_and_reports_error(spark, run, tmp_path, capsys):
    append_rows(tmp_path, YANDEX.report, [report_row(YANDEX, 1, june(1))])
    assert (
        run("load", "--data", tmp_path, "--as-of", june(1), "--feed", YANDEX.source)
        == 0
    )
    assert run("load", "--data", tmp_path, "--as-of", june(1)) == 1
    summary = capsys.readouterr().out
    assert "google_ads: ERROR" in summary and "google_ads_responses.parquet" in summary
    assert run("runs", "--output", tmp_path / "log") == 0
    log = spark.read.parquet(str(tmp_path / "log"))
    expected = [(1, True, 1), (2, True, 1), (2, False, 0), (2, False, 0)]
    assert_rows(log.selectExpr("run", "message IS NULL", "rows_after"), expected)


def test_stream_processes_available_data_and_exits(warehouse, run, tmp_path):
    append_rows(tmp_path, ORDERS, [order("o1", june(1))])
    assert run("stream", "sales", "--data", tmp_path) == 0
    assert_rows(warehouse.table(LIVE_SALES).read().select("revenue"), [(100,)])


def test_query_accepts_typed_arguments(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    args = ["query", "incremental_range", "--data", odd_dir, "--output", output]
    assert main([*args, "--set", "as_of=2025-06-28"]) == 0
    assert_rows(spark.read.parquet(output).select("end_date").distinct(), [(june(28),)])


@pytest.mark.parametrize(
    "words",
    [
        ["nothing"],
        ["daily_mart", "--set", "places=3"],
        ["daily_mart", "--set", "as_of=soon"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(words):
    with pytest.raises(SystemExit, match="2"):
        main(["query", *words, "--data", "unused"])


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in entries] == list(get_all_queries())
    assert all(len(words) > 5 for words in entries)
