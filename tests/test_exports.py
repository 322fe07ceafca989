"""Tests for CSV and sorted exports."""

import csv
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adledger import DataFolder
from adledger.jobs.queries import sort_report_by_date
from adledger.jobs.transfer import export_ad_report, export_csv
from adledger.operators.frames import create_small_dataframe
from adledger.plans.ads import drop_null_dates
from adledger.schemas import (
    METADATA_COLUMNS,
    LONG,
    RAW_TABLES,
    STRING,
    TableSpec,
    schema,
)
from adledger.session import session_options
from adledger.sinks.exports import read_with_positions, write_csv
from adledger.sources.csv_files import read_csv
from tests.comparing import assert_rows, row_multiset

NOTES_TABLE = TableSpec("notes", schema(first=STRING, n=LONG, last=STRING))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings: every short combination of characters with special meaning in CSV.
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in product('a ,"\\\r\n\t#🌿', repeat=n)
    ]
    texts += ["\0", "a\0b", "\ufeffa", "\x85", "\u2028", "\x1a", "null", "x" * 100_000]
    rows = [(text, n, text) for n, text in enumerate(texts)] + [(None, None, None)]
    path = tmp_path / "notes"
    write_csv(create_small_dataframe(spark, rows, NOTES_TABLE.schema), str(path))
    assert_rows(read_csv(spark, str(path), NOTES_TABLE), rows)

    stdlib_values = []
    for file in path.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as stream:
            stdlib_values += [record["last"] for record in csv.DictReader(stream)]
    assert sorted(stdlib_values) == sorted([*texts, ""])


def test_csv_export_is_idempotent(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    (tmp_path / "notes.txt").write_text("not part of the export")
    export_csv(data, str(tmp_path))
    export = export_csv(data, str(tmp_path))
    for spec in RAW_TABLES:
        expected = data.read(spec).drop(*METADATA_COLUMNS).replace("", None)
        assert row_multiset(export.read(spec).drop(*METADATA_COLUMNS)) == row_multiset(
            expected
        )
    assert (tmp_path / "notes.txt").exists()


def test_export_does_not_overwrite_user_files_or_its_input(spark, odd_dir, tmp_path):
    user_file = tmp_path / "fb_ads_data.csv"
    user_file.write_text("kept")
    with pytest.raises(FileExistsError):
        export_csv(DataFolder(spark, odd_dir), str(tmp_path))
    with pytest.raises(ValueError, match="reads"):
        export_csv(DataFolder(spark, str(tmp_path), "csv"), f"{tmp_path}/")
    assert user_file.read_text() == "kept"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_matched_by_name(spark, tmp_path, line_end):
    (tmp_path / "a.csv").write_bytes(
        f"last,unused,first,n{line_end}z,?,a,1{line_end}".encode()
    )
    assert_rows(read_csv(spark, str(tmp_path), NOTES_TABLE), [("a", 1, "z")])


def test_csv_with_missing_column_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("first,n\na,1\n")
    with pytest.raises(ValueError, match="last"):
        read_csv(spark, str(tmp_path), NOTES_TABLE)


def test_row_positions_follow_file_name_order(spark, small_dir, tmp_path):
    path = str(tmp_path / "report")
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_ad_report(DataFolder(spark, small_dir).ads(), path)
    files = sorted(Path(path).glob("*.parquet"))
    exported = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    dates = [row[0] for row in exported]
    assert len(files) > 1 and dates == sorted(dates)
    expected = [(position, *row) for position, row in enumerate(exported, start=1)]
    assert_rows(read_with_positions(spark, path), expected)


def test_sorted_report_contains_each_ad_with_non_null_date_once(spark, odd_dir):
    report = sort_report_by_date(spark, odd_dir)
    rows = sorted(report.select("position", "date").collect())
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [row.date for row in rows] == sorted(row.date for row in rows)
    columns = report.columns[1:]
    assert row_multiset(report, *columns) == row_multiset(
        drop_null_dates(DataFolder(spark, odd_dir).ads()), *columns
    )
