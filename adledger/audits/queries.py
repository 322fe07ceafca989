"""Audit queries over a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adledger.audits import loading, raw_tables, revenue, spend
from adledger.feeds import FACEBOOK, FEEDS
from adledger.operators.frames import union_all
from adledger.schemas import RAW_TABLES
from adledger.settings import AS_OF, DEFAULT_SETTINGS, Settings
from adledger.sources.folder import DataFolder
from adledger.sources.reports import parse_valid_rows


def table_row_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report row counts, date coverage and freshness for the four raw tables."""
    data = DataFolder(spark, data_dir)
    return raw_tables.summarize_coverage(
        {spec: data.read(spec) for spec in RAW_TABLES}, as_of
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw ad tables and report whether their rows conflict."""
    return raw_tables.find_duplicate_keys(DataFolder(spark, data_dir).feed_rows())


def feed_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw ad rows that would distort the mart or never match a sale, by feed and day."""
    return raw_tables.count_daily_quality_issues(
        DataFolder(spark, data_dir).feed_rows()
    )


def utm_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a UTM slug from each campaign name and count the campaign's rows tagged with it."""
    return raw_tables.summarize_slug_usage(DataFolder(spark, data_dir).feed_rows())


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, tags and customer ids whose case or whitespace variants split their metrics."""
    data = DataFolder(spark, data_dir)
    return raw_tables.find_spelling_variants(data.feed_rows(), data.orders())


def ctr_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recomputed and exported click-through rates for each Facebook row."""
    return raw_tables.check_click_rates(
        DataFolder(spark, data_dir).read(FACEBOOK.table)
    )


def incremental_range(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each feed's latest stored date and the date range of its next incremental load."""
    return loading.get_pending_ranges(
        DataFolder(spark, data_dir).feed_rows(), as_of, settings
    )


def cursor_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or stale ad rows up to the cursor, which the next incremental load may skip."""
    data = DataFolder(spark, data_dir)
    return loading.find_gaps_behind_cursor(
        data.feed_rows(), _read_valid_report_rows(data)
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each platform restates daily metrics, to help choose the reload overlap."""
    return loading.summarize_restatements(
        _read_valid_report_rows(DataFolder(spark, data_dir))
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the difference between CRM revenue and mart revenue by cause."""
    data = DataFolder(spark, data_dir)
    return revenue.reconcile(data.ads(settings), data.orders(), settings)


def late_order_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize order arrival delays and the revenue missed by the trailing refresh window."""
    return revenue.summarize_late_arrivals(
        DataFolder(spark, data_dir).orders(), settings
    )


def repeated_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue overstated by counting duplicates and corrections as new orders."""
    return revenue.summarize_duplicate_orders(DataFolder(spark, data_dir).orders())


def spend_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down spend with no matching sale in the mart by cause."""
    data = DataFolder(spark, data_dir)
    return spend.reconcile(data.ads(settings), data.orders(), settings)


def spend_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find days with unusually high or low spend for each campaign."""
    return spend.detect_anomalies(DataFolder(spark, data_dir).ads(settings))


def _read_valid_report_rows(data: DataFolder) -> DataFrame:
    return union_all(parse_valid_rows(feed, data.read(feed.report)) for feed in FEEDS)
