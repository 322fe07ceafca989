"""Dry runs that execute a job against a scratch warehouse and return its stored output.

Use them to preview a job's results for a data folder, which is never modified.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from adledger.feeds import FACEBOOK, FEEDS, GOOGLE, YANDEX, Feed
from adledger.functions.dates import arrived_before
from adledger.jobs import dashboard, orders, refresh, transfer
from adledger.jobs.corrections import correct_mart
from adledger.jobs.load import load_feed, load_feeds, raise_failures, summarize_loads
from adledger.jobs.nightly import run_nightly
from adledger.jobs.postgres_export import export_upserts
from adledger.jobs.repair import repair
from adledger.jobs.replay import replay_loads
from adledger.operators.frames import null_safe_join, union_all
from adledger.operators.hot_keys import look_up
from adledger.plans.ads import newest_rows
from adledger.plans.mart import build_mart_from_feeds
from adledger.plans.sales import daily_sales
from adledger.schemas import (
    ADS,
    METADATA_COLUMNS,
    CAMPAIGN_KEY,
    MART,
    METRIC,
    MONEY_SUM,
    ORDER_FIELDS,
    ORDERS,
    SALES,
    TAGS,
)
from adledger.scratch import materialize, scratch_path
from adledger.settings import AS_OF, DEFAULT_SETTINGS, LAST_FULL_DAY, Settings
from adledger.sinks.exports import read_with_positions
from adledger.sources import reports
from adledger.sources.folder import DataFolder
from adledger.warehouse import Warehouse

# Incremental dry runs start from an initial build of the rows that arrived before this date.
BUILT_ON = LAST_FULL_DAY + timedelta(days=1)


def load_google_ads(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the Google table after loading its missing days from the landed responses."""
    return _load_and_read_feed(
        DataFolder(spark, data_dir), GOOGLE, as_of, settings
    ).drop(*METADATA_COLUMNS)


def load_yandex_direct(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the Yandex table after loading its missing days from the landed reports."""
    return _load_and_read_feed(
        DataFolder(spark, data_dir), YANDEX, as_of, settings
    ).drop(*METADATA_COLUMNS)


def load_facebook_ads(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the Facebook table after loading its missing days from the landed reports."""
    return _load_and_read_feed(
        DataFolder(spark, data_dir), FACEBOOK, as_of, settings
    ).drop(*METADATA_COLUMNS)


def upsert_update(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    overlap_days: int = 7,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the Facebook table after reloading recent days, updating metrics but not placements."""
    overlap_settings = replace(settings, overlap_days=overlap_days)
    return _load_and_read_feed(
        DataFolder(spark, data_dir), FACEBOOK, as_of, overlap_settings
    ).drop("loaded_at")


def upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Yandex table after a full-row upsert of the latest reports."""
    data = DataFolder(spark, data_dir)
    table = Warehouse.scratch(spark).table(YANDEX.table)
    table.replace_dates(newest_rows(data.read(YANDEX.table), YANDEX.table.key))
    report_rows = reports.parse_valid_rows(YANDEX, data.read(YANDEX.report))
    table.merge_latest(
        reports.to_raw_table_rows(YANDEX, report_rows, "record_id"), "record_id"
    )
    return table.read().drop(*METADATA_COLUMNS)


def load_all_feeds(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load all feeds and return the date range, row counts and status of each load."""
    data = DataFolder(spark, data_dir)
    warehouse = _copy_to_warehouse(data, *FEEDS)
    return summarize_loads(warehouse, load_feeds(warehouse, data, as_of, settings))


def load_feeds_first_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load all feeds into an empty warehouse and return the raw rows with common column names."""
    warehouse = Warehouse.scratch(spark)
    raise_failures(load_feeds(warehouse, DataFolder(spark, data_dir), as_of, settings))
    return warehouse.feed_rows().drop("slot", *METADATA_COLUMNS)


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed report rows and return each with its invalid field and raw value."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rejects = union_all(
        reports.get_malformed_rows(feed, data.read(feed.report)) for feed in FEEDS
    )
    warehouse.set_aside(rejects, "reports")
    output_columns = ("source", *reports.REPORT_ORDER, "field", "raw_value")
    return warehouse.quarantined("reports").select(*output_columns)


def import_crm_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Import the CRM export and return the orders table, excluding invalid lines."""
    warehouse = Warehouse.scratch(spark)
    orders.import_orders(warehouse, DataFolder(spark, data_dir).export_lines(), as_of)
    return warehouse.table(ORDERS).read().select(*ORDER_FIELDS)


def merge_order_corrections(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Merge the CRM export and return all orders, each labelled kept, replaced or inserted."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transfer.import_tables(warehouse, data, [ORDERS])
    actions = orders.apply_corrections(warehouse, data.export_lines(), as_of)
    merged_df = warehouse.table(ORDERS).read().select(*ORDER_FIELDS)
    return look_up(merged_df, actions, ORDERS.key).fillna({"action": "kept"})


def normalize_ads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalize all three ad feeds to one schema and currency, and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_ads(warehouse, DataFolder(spark, data_dir).feed_rows(), settings)
    return warehouse.table(ADS).read().drop(*METADATA_COLUMNS)


def refresh_crm_sales(
    spark: SparkSession,
    data_dir: str,
    built_on: date = BUILT_ON,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the daily sales after a full build and a later refresh of the lookback window."""
    warehouse = Warehouse.scratch(spark)
    all_orders = DataFolder(spark, data_dir).orders()
    initial_orders = all_orders.filter(arrived_before("received_at", built_on))
    refresh.refresh_sales(warehouse, initial_orders, None, settings)
    refresh.refresh_sales(
        warehouse, all_orders, settings.refresh_start(as_of), settings
    )
    return warehouse.table(SALES).read()


def backfill_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mart after backfilling the full history of all three derived tables."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh.backfill(warehouse, data.feed_rows(), data.orders(), settings)
    return warehouse.table(MART).read()


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    built_on: date = BUILT_ON,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the mart after a full build and a later refresh of the lookback window."""
    data = DataFolder(spark, data_dir)
    warehouse = _build_warehouse_as_of(data, built_on, settings)
    refresh.refresh(warehouse, data.feed_rows(), data.orders(), as_of, settings)
    return warehouse.table(MART).read()


def repair_late_dates(
    spark: SparkSession,
    data_dir: str,
    built_on: date = BUILT_ON,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the mart rows that change when late-arriving data is applied to a full build."""
    data = DataFolder(spark, data_dir)
    warehouse = _build_warehouse_as_of(data, built_on, settings)
    return repair(warehouse, data.feed_rows(), data.orders(), built_on, settings)


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the mart after one nightly run: load every feed, then refresh."""
    data = DataFolder(spark, data_dir)
    warehouse = _copy_to_warehouse(data, *FEEDS)
    raise_failures(run_nightly(warehouse, data, data.orders(), as_of, settings))
    return warehouse.table(MART).read()


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four raw tables to CSV and read back their main columns."""
    export = transfer.export_csv(
        DataFolder(spark, data_dir), scratch_path(spark, "export")
    )
    columns_by_table = {
        feed.table: (
            "date",
            *map(feed.names.get, ("campaign", "ad_group", "cost", "slot")),
        )
        for feed in FEEDS
    } | {
        ORDERS: (
            "order_date",
            "order_id",
            "customer_id",
            "order_amount_rub",
            "product_category",
        )
    }
    return union_all(
        export.read(spec)
        .select(lit(spec.name), *columns, *TAGS)
        .toDF("table_name", "date", "name", "detail", "amount", "extra", *TAGS)
        .withColumn("amount", col("amount").cast(METRIC))
        for spec, columns in columns_by_table.items()
    )


def sort_report_by_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the combined ad report sorted by date and read it back with each row's position."""
    path = scratch_path(spark, "ad-report")
    transfer.export_ad_report(DataFolder(spark, data_dir).ads(settings), path)
    return read_with_positions(spark, path)


def corrections_to_mart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the sales and mart rows inserted, updated or deleted by applying the CRM export."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transfer.import_tables(warehouse, data, [ORDERS])
    refresh.backfill(warehouse, data.feed_rows(), data.orders(), settings)
    return correct_mart(warehouse, data.export_lines(), as_of, settings)


def enforce_keys_on_write(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the raw ad loads into a table with unique keys and return row counts by outcome."""
    return replay_loads(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).feed_rows(), settings
    )


def export_postgres_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export each feed's missing days for PostgreSQL and return the manifest with upsert SQL."""
    data = DataFolder(spark, data_dir)
    root = scratch_path(spark, "postgres")
    return export_upserts(
        Warehouse.scratch(spark), data.feed_rows(), data, root, as_of, settings
    )


def export_dashboard_model(
    spark: SparkSession,
    data_dir: str,
    built_on: date = date(2025, 6, 1),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the dashboard twice and return each campaign's key from both runs and fact totals."""
    data = DataFolder(spark, data_dir)
    star_schema = dashboard.Dashboard(spark, scratch_path(spark, "dashboard"))

    def publish(feed_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
        mart = build_mart_from_feeds(
            feed_rows, daily_sales(order_rows, settings), settings
        )
        star_schema.publish(materialize(mart, "mart"))
        return materialize(star_schema.read(dashboard.CAMPAIGNS), "campaigns")

    initial_campaigns = publish(
        *_read_inputs_arrived_before(data, built_on)
    ).withColumnRenamed("campaign_key", "earlier_key")
    campaigns = publish(data.feed_rows(), data.orders())
    facts_by_campaign = star_schema.read(dashboard.FACTS).groupBy("campaign_key")
    totals = facts_by_campaign.agg(
        count("*").alias("fact_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("clicks").alias("clicks"),
        *(F.sum(name).cast(MONEY_SUM).alias(name) for name in ("cost_rub", "revenue")),
    )
    campaign_keys = null_safe_join(campaigns, initial_campaigns, CAMPAIGN_KEY, "left")
    return campaign_keys.join(totals, "campaign_key").select(
        *campaign_keys.columns, *totals.columns[1:]
    )


def _read_inputs_arrived_before(
    data: DataFolder, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the raw ad rows and orders that arrived before ``cutoff_date``."""
    feed_rows = data.feed_rows().filter(arrived_before("loaded_at", cutoff_date))
    return feed_rows, data.orders().filter(arrived_before("received_at", cutoff_date))


def _copy_to_warehouse(data: DataFolder, *feeds: Feed) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    transfer.import_tables(warehouse, data, [feed.table for feed in feeds])
    return warehouse


def _load_and_read_feed(
    data: DataFolder, feed: Feed, as_of: date, settings: Settings
) -> DataFrame:
    warehouse = _copy_to_warehouse(data, feed)
    load_feed(warehouse, data, feed, as_of, settings)
    return warehouse.table(feed.table).read()


def _build_warehouse_as_of(
    data: DataFolder, cutoff_date: date, settings: Settings
) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    refresh.backfill(
        warehouse, *_read_inputs_arrived_before(data, cutoff_date), settings
    )
    return warehouse
