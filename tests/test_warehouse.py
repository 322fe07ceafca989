"""Tests for warehouse tables: partition-level writes and recovery from failed writes."""

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, raise_error, when

from adledger import DataFolder, Settings, files
from adledger.jobs.refresh import refresh_ads
from adledger.jobs.transfer import import_tables
from adledger.plans.queries import daily_mart
from adledger.schemas import ADS, DERIVED_TABLES
from adledger.sinks.table import DatePartitionedTable
from tests.building import ad, list_data_files, frame, june
from tests.comparing import assert_rows, row_multiset


@pytest.fixture
def table(spark, warehouse):
    ads_table = warehouse.table(ADS)
    ads_table.merge(
        frame(
            spark, ADS, [ad(june(1)), ad(june(2)), ad(june(2), ad_group="B"), ad(None)]
        )
    )
    return ads_table


def list_table_paths(table: DatePartitionedTable) -> set[Path]:
    """Return all paths under a table, including hidden ones, except Spark staging directories."""
    root = Path(table.path)
    staging_dirs = {path for path in root.glob(".spark-staging-*/**") if path.is_dir()}
    return set(root.rglob("*")) - staging_dirs


def test_missing_and_empty_tables_read_as_empty_dataframes(warehouse):
    table = warehouse.table(ADS)
    for _ in range(2):
        assert table.read().schema == ADS.schema
        assert table.read().isEmpty() and table.last_date() is None
        table.create()


def test_create_preserves_existing_rows(table):
    table.create()
    assert table.read().count() == 4
    assert table.dates() == {june(1), june(2), None} and table.last_date() == june(2)


def test_merge_rewrites_only_partitions_in_batch(spark, table):
    files_before = list_data_files(table.path)
    table.merge(
        frame(spark, ADS, [ad(june(2), clicks=7), ad(None, clicks=8), ad(june(3))])
    )
    assert_rows(
        table.read().select("date", "clicks"),
        [(june(1), 10), (june(2), 7), (june(2), 10), (None, 8), (june(3), 10)],
    )
    assert {
        file.split("/")[0] for file in files_before & list_data_files(table.path)
    } == {"date=2025-06-01"}


@pytest.mark.parametrize(
    "write", [DatePartitionedTable.merge, DatePartitionedTable.advance]
)
def test_empty_batch_writes_nothing(spark, table, write):
    files_before = list_data_files(table.path)
    assert write(table, frame(spark, ADS, [])) == set()
    assert list_data_files(table.path) == files_before


def test_read_by_date_prunes_partitions(table):
    df = table.read({june(2), june(9)})
    assert df.count() == 2
    assert all("date=2025-06-02" in file for file in df.inputFiles())


@pytest.mark.parametrize(
    "write", [DatePartitionedTable.merge, DatePartitionedTable.advance]
)
@pytest.mark.parametrize("bad_day", [june(2), june(9)])
def test_failed_write_leaves_table_unchanged(spark, table, monkeypatch, write, bad_day):
    paths_before = list_table_paths(table)
    original_arrange = table.arrange
    failing_col = (
        when(col("date") == bad_day, raise_error("disk full")).otherwise(1).cast("long")
    )
    monkeypatch.setattr(
        DatePartitionedTable,
        "arrange",
        lambda _, df: original_arrange(df).withColumn("clicks", failing_col),
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, frame(spark, ADS, [ad(june(day)) for day in range(1, 10)]))
    assert list_table_paths(table) == paths_before


def stage_for_swap(table: DatePartitionedTable, rows: list[dict]) -> Path:
    """Write rows to a Spark staging directory inside the table, without a _SUCCESS marker."""
    staging_dir = Path(table.path, ".spark-staging-killed")
    DatePartitionedTable(table.spark, str(staging_dir), ADS).replace_dates(
        frame(table.spark, ADS, rows)
    )
    return staging_dir


@pytest.mark.parametrize(
    "write", [DatePartitionedTable.merge, DatePartitionedTable.advance]
)
def test_write_restores_partition_missing_after_interrupted_swap(spark, table, write):
    staging_dir = stage_for_swap(table, [ad(june(2), clicks=7), ad(june(3), clicks=7)])
    (staging_dir / "_SUCCESS").touch()
    write(table, frame(spark, ADS, [ad(june(3), ad_group="B")]))
    assert_rows(
        table.read({june(2), june(3)}).select("date", "ad_group", "clicks"),
        [(june(2), "A", 10), (june(2), "B", 10), (june(3), "A", 7), (june(3), "B", 10)],
    )


def test_interrupted_swap_is_recovered_only_once(table, tmp_path):
    (stage_for_swap(table, [ad(june(2)), ad(june(3))]) / "_SUCCESS").touch()
    assert table.leftovers() == []
    table.recover()
    Path(table.path, "date=2025-06-02").rename(tmp_path / "archive")
    table.recover()
    assert table.dates() == {june(1), june(3), None} and table.read().count() == 3
    assert table.leftovers() == [f"{table.path}/_spent"]


@pytest.mark.parametrize("spec", DERIVED_TABLES, ids=lambda spec: spec.name)
def test_merge_deduplicates_by_key(spark, warehouse, spec):
    warehouse.table(spec).merge(
        frame(spark, spec, [ad(None), ad(None, clicks=3, orders=3)])
    )
    assert warehouse.table(spec).read().count() == 1


def test_merge_latest_keeps_entire_latest_row_per_key(spark, table):
    batch_df = frame(spark, ADS, [ad(june(1), clicks=99), ad(june(1), clicks=None)])
    for _ in range(2):
        table.merge_latest(
            batch_df.withColumn("row_id", isnull("clicks").cast("int")), "row_id"
        )
    assert_rows(table.read({june(1)}).select("clicks"), [(None,)])


def test_recover_ignores_uncommitted_staged_partition(table):
    stage_for_swap(table, [ad(june(3))])
    table.recover()
    assert table.last_date() == june(2)


def test_quarantine_is_idempotent_per_run(spark, warehouse):
    for run_id in (1, 2, 2):
        warehouse.set_aside(frame(spark, ADS, [ad(june(1))]), "odd", run_id)
    assert_rows(warehouse.quarantined("odd").select("run"), [(1,), (2,)])


def test_retry_preserves_rows_quarantined_by_first_attempt(spark, warehouse):
    warehouse.set_aside(frame(spark, ADS, [ad(june(1)), ad(None)]), "odd", 1)
    warehouse.set_aside(frame(spark, ADS, [ad(june(2)), ad(None), ad(None)]), "odd", 1)
    dates_df = warehouse.quarantined("odd").select("date")
    assert_rows(dates_df, [(june(1),), (june(2),), (None,), (None,)])


def test_published_tables_can_be_queried_by_name(spark, warehouse, table):
    warehouse.publish("shop")
    table.merge(frame(spark, ADS, [ad(june(2), clicks=7), ad(june(3))]))
    warehouse.publish("shop")
    assert len(spark.catalog.listTables("shop")) == 7
    assert row_multiset(
        spark.table("shop.marketing_ads_normalized"), *ADS.columns
    ) == row_multiset(table.read())
    assert spark.table("shop.marketing_ads_crm_daily").isEmpty()


def test_named_query_results_match_for_warehouse_and_data_folder(
    spark, warehouse, odd_dir
):
    import_tables(warehouse, DataFolder(spark, odd_dir))
    assert row_multiset(daily_mart(spark, warehouse.root)) == row_multiset(
        daily_mart(spark, odd_dir)
    )


def test_reports_read_materialized_ads_from_warehouse(spark, warehouse, odd_dir):
    source = DataFolder(spark, odd_dir)
    refresh_ads(warehouse, source.feed_rows())
    stored_df = DataFolder(spark, warehouse.root).ads()
    assert all(ADS.name in file for file in stored_df.inputFiles())
    assert stored_df.dtypes == source.ads().dtypes and row_multiset(
        stored_df
    ) == row_multiset(source.ads())


def test_ads_materialized_at_different_exchange_rate_are_ignored(
    spark, warehouse, odd_dir
):
    import_tables(warehouse, DataFolder(spark, odd_dir))
    refresh_ads(warehouse, warehouse.feed_rows())
    settings = Settings(rub_per_usd=Decimal(100))
    expected = row_multiset(daily_mart(spark, odd_dir, settings=settings))
    assert (
        row_multiset(daily_mart(spark, warehouse.root, settings=settings)) == expected
    )
    assert row_multiset(daily_mart(spark, warehouse.root)) != expected


def test_reads_ignore_files_in_staging_directory(spark, table):
    with files.staging_folder(spark, table.path) as staging_dir:
        DatePartitionedTable(spark, staging_dir, ADS).replace_dates(
            frame(spark, ADS, [ad(june(9))])
        )
        assert table.read().count() == 4 and table.last_date() == june(2)
    assert not os.path.exists(staging_dir)
