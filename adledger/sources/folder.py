"""Batch and streaming readers for a folder of input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adledger import files
from adledger.feeds import FEEDS, Feed
from adledger.operators.frames import union_all
from adledger.plans.ads import normalize
from adledger.schemas import ADS, EXPORT_LINES, ORDERS, TableSpec
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sources.csv_files import read_csv
from adledger.sources.file_columns import require_columns_in_files

FORMATS = ("parquet", "json", "csv")

# Fail on a corrupt file; skipping it would advance the cursor past unprocessed rows.
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


@dataclass(frozen=True)
class DataFolder:
    """Reader for tables stored at ``<root>/<name>.<format>``, each a file or a directory."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown format {self.format!r}; expected one of {FORMATS}"
            )

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}.{self.format}"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema, matching columns by name."""
        if self.format == "csv":
            return read_csv(self.spark, self.path(spec), spec)
        return self._scan(spec).select(spec.columns)

    def read_checked(self, spec: TableSpec) -> DataFrame:
        """Like :meth:`read`, but raise ``ValueError`` if any file is missing a column."""
        if self.format == "csv":
            return self.read(spec)
        scan_df = self._scan(spec)
        require_columns_in_files(scan_df, spec, self.format, self.root)
        return scan_df.select(spec.columns)

    def follow(self, spec: TableSpec, files_per_batch: int = 1000) -> DataFrame:
        """Stream Parquet or JSON files as they arrive in a table's directory."""
        if self.format == "csv":
            raise ValueError("CSV columns cannot be matched by name in a stream")
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **_FAILFAST_OPTIONS
        )
        return reader.load(self.path(spec), self.format, spec.schema).select(
            spec.columns
        )

    def follow_feeds(self, files_per_batch: int = 1000) -> DataFrame:
        """Stream the union of the raw ad tables, using the common column names."""
        return union_all(
            feed.to_common(self.follow(feed.table, files_per_batch)) for feed in FEEDS
        )

    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    def export_lines(self) -> DataFrame:
        return self.read(EXPORT_LINES)

    def feed_rows(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Union the raw ad tables using the common column names, without deduplicating."""
        return union_all(feed.to_common(self.read(feed.table)) for feed in feeds)

    def ads(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Return normalized ads: one row per ad group and day, with costs in roubles.

        A warehouse materializes this table on refresh, so reports can avoid shuffling the full
        history. That snapshot is used only if every row was converted at the requested exchange rate.
        """
        if files.list_names(self.spark, self.path(ADS)):
            stored = self.read(ADS)
            if stored.filter(
                ~col("fixed_rate").eqNullSafe(float(settings.rub_per_usd))
            ).isEmpty():
                return stored.select(ADS.content.names)
        return normalize(self.feed_rows(), settings)

    def _scan(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.options(**_FAILFAST_OPTIONS).load(
            self.path(spec), self.format, spec.schema
        )
