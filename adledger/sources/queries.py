"""Queries for inspecting landed platform reports as typed rows."""

from pyspark.sql import DataFrame, SparkSession

from adledger.feeds import FACEBOOK, YANDEX, Feed
from adledger.sources import reports
from adledger.sources.folder import DataFolder


def source_yandex_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed rows from the landed Yandex reports, without deduplicating."""
    return _read_typed_report(DataFolder(spark, data_dir), YANDEX)


def source_facebook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed rows from the landed Facebook reports, without deduplicating."""
    return _read_typed_report(DataFolder(spark, data_dir), FACEBOOK)


def _read_typed_report(data_folder: DataFolder, feed: Feed) -> DataFrame:
    report_df = feed.to_own(
        reports.parse_valid_rows(feed, data_folder.read(feed.report))
    )
    return report_df.withColumnRenamed("record_id", "row_id").select(
        feed.report.columns
    )
