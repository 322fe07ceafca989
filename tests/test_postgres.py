"""Tests for the PostgreSQL upsert export. DuckDB supports the same syntax, so no server is needed."""

import re

import duckdb

from adledger import DataFolder
from adledger.feeds import FEEDS, YANDEX
from adledger.jobs.postgres_export import export_upserts
from adledger.schemas import LONG, STRING, schema
from tests.building import june
from tests.comparing import assert_rows, fetch_records

BATCH_SCHEMA = schema(key=STRING, value=LONG)

# Synthetic keys covering the special characters and sequences of the COPY text format.
EDGE_CASE_STRINGS = [
    "",
    r"\N",
    r"\.",
    "a\n\\.\nb",
    "tab\there\r",
    "\\\\t\\",
    '"quoted",🌿',
]


def parse_copy_line(line):
    def unescape(field):
        return re.sub(
            r"\\(.)", lambda m: {"t": "\t", "n": "\n", "r": "\r"}.get(m[1], m[1]), field
        )

    return [None if field == r"\N" else unescape(field) for field in line.split("\t")]


def run_script(connection, export_dir, table_name):
    for line in (export_dir / f"{table_name}.sql").read_text().splitlines():
        if copy_match := re.fullmatch(r"\\copy (.*) FROM '(.*)'", line):
            for row in (export_dir / copy_match[2]).read_text().split("\n")[:-1]:
                connection.execute(
                    f"INSERT INTO {copy_match[1]} VALUES (?, ?)", parse_copy_line(row)
                )
        elif not line.startswith("\\"):
            connection.execute(line)


def test_export_stages_pending_rows_with_non_null_keys(
    spark, warehouse, odd_dir, tmp_path
):
    data = DataFolder(spark, odd_dir)
    summary_df = export_upserts(
        warehouse, data.feed_rows(), data, str(tmp_path / "out"), june(30)
    )
    expected = fetch_records(
        "SELECT source, count(*) FILTER (keyed) AS staged, count(*) - staged AS keyless, "
        "coalesce(sum(cost) FILTER (keyed), 0) AS cost "
        "FROM (SELECT *, campaign || ad_group IS NOT NULL AS keyed FROM pending_rows) GROUP BY 1",
        odd_dir,
    )
    assert_rows(
        summary_df.select("source", "rows_staged", "rows_without_key", "cost"), expected
    )
    assert summary_df.collect()[FEEDS.index(YANDEX)][1:5] == (
        "yandex_direct_data",
        "temp_yandex_direct_data",
        "banner_group,campaign_title,date",
        "clicks_count,leads,shows,spend_rub,utm_campaign,utm_medium,utm_source",
    )
