"""Date-partitioned Parquet tables."""

from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import BinaryType, StructType, TimestampType

from adledger import files
from adledger.operators.frames import conform_to_schema, create_small_dataframe
from adledger.operators.merge import replace_by_key, replace_for_storing
from adledger.schemas import DATE, LONG, STRING, TableSpec, schema
from adledger.session import awaiting_tasks, session_options

Dates = set[date | None]

# Merges the existing rows of the affected partitions with a batch, given the table's key.
Combiner = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# The directory name that Spark uses for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Prefix of the staging directory that Spark creates in a table for dynamic partition overwrite.
_STAGING_PREFIX = ".spark-staging-"

# Prefix of the table subdirectory where this library backs up partitions while replacing them.
_OUTGOING_PREFIX = "_outgoing"

# Holds obsolete staging and backup directories, which must never be restored.
_OBSOLETE = "_spent"

# The columns of Spark's binary file source.
_FILE_COLUMNS = {
    "path": STRING,
    "modificationTime": TimestampType(),
    "length": LONG,
    "content": BinaryType(),
}


def distinct_dates(df: DataFrame, date_column: str = "date") -> Dates:
    """Return a column's distinct dates. Their low cardinality makes them safe to collect."""
    return {row[0] for row in df.select(date_column).distinct().collect()}


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table that is read and overwritten in whole date partitions.

    Writes use Spark's dynamic partition overwrite: files are staged, then committed only after
    every task has succeeded. A failed write leaves the table unchanged, with no staged files.
    The commit is one rename per partition and is not atomic, so a table needs a single writer.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    arranges: bool = True

    def as_arranged(self) -> Self:
        """Return a copy that skips the pre-write shuffle, for rows already partitioned by date."""
        return replace(self, arranges=False)

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        files.make_folder(self.spark, self.path)

    def publish(self, table_name: str) -> None:
        """Create the table if needed and register it and all its partitions in the catalog."""
        self.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.spec.schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({self.spec.date_column}) LOCATION :path",
            {"name": table_name, "path": files.qualify_path(self.spark, self.path)},
        )
        self.spark.catalog.recoverPartitions(table_name)

    def dates(self) -> Dates:
        """Return the dates of all partitions, including empty ones. A missing table has none."""
        prefix = f"{self.spec.date_column}="
        names = files.list_names(self.spark, self.path)
        values = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return {
            None if value == _NULL_DATE_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def dates_since(self, start: date) -> Dates:
        return {day for day in self.dates() - {None} if day >= start}

    def last_date(self) -> date | None:
        """Return the date of the latest non-empty partition, without reading earlier ones."""
        dates_desc = sorted(self.dates() - {None}, reverse=True)
        return next((day for day in dates_desc if not self.read({day}).isEmpty()), None)

    def leftovers(self) -> list[str]:
        """List hidden directories from earlier runs that are safe to delete. Readers skip them."""
        names = sorted(files.list_names(self.spark, self.path))
        hidden = (
            name
            for name in names
            if name.startswith((_STAGING_PREFIX, _OBSOLETE, "_staging"))
        )
        return [
            f"{self.path}/{name}" for name in hidden if not self._awaits_recovery(name)
        ]

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        return self._load("parquet", self.spec.schema, dates)

    def list_files(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """List each file's date, ``path``, ``length`` and ``modificationTime`` without opening it."""
        listing_schema = schema(**_FILE_COLUMNS, **{self.spec.date_column: DATE})
        listing = self._load("binaryFile", listing_schema, dates).drop("content")
        # Coalesce, because Spark plans as many tasks as it would need to read the file contents.
        return listing.coalesce(self.spark.sparkContext.defaultParallelism)

    def recover(self) -> None:
        """Restore partitions that an interrupted write removed but did not replace.

        Writers call this before reading rows they will overwrite. The interrupted write's directory
        is then marked obsolete, so a partition that is archived later cannot be restored from it.
        """
        for name in filter(
            self._awaits_recovery, files.list_names(self.spark, self.path)
        ):
            recovery_table = replace(self, path=f"{self.path}/{name}")
            for day in _sort_dates(recovery_table.dates() - self.dates()):
                files.move(self.spark, recovery_table._folder(day), self._folder(day))
            self._mark_spent(recovery_table.path)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged."""
        self.write_arranged(self.arrange(df))

    def write_arranged(self, df: DataFrame) -> None:
        """Like :meth:`replace_dates`, for rows that match the schema and are partitioned by date."""
        # Even a small partition needs its own file, so avoid coalescing to fewer tasks than cores.
        coalesce_options = {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
        }
        # Names rarely repeat within a date, so the codec matters more than dictionary encoding.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        with session_options(df.sparkSession, coalesce_options), awaiting_tasks(
            self.spark
        ):
            df.write.option("partitionOverwriteMode", "dynamic").parquet(
                self.path,
                mode="overwrite",
                partitionBy=self.spec.date_column,
                compression=codec,
            )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform rows to the table schema and, if enabled, rebalance them by date.

        Rebalancing produces one file for a small partition and multiple files for a large one.
        """
        df = conform_to_schema(df, self.spec.schema)
        return df.hint("rebalance", self.spec.date_column) if self.arranges else df

    def rewrite(self, dates: Dates, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``dates``."""
        if dates_to_clear := dates & self.dates():
            dates_to_clear -= distinct_dates(df, self.spec.date_column)
        self.replace_dates(df)
        self.clear(dates_to_clear)

    def clear(self, dates: Dates) -> None:
        """Truncate the given date partitions."""
        empty_df = create_small_dataframe(self.spark, [], self.spec.schema).drop(
            self.spec.date_column
        )
        for day in dates:
            empty_df.write.parquet(self._folder(day), mode="overwrite")

    def merge(self, batch: DataFrame, merge_func: Combiner = replace_by_key) -> Dates:
        """Upsert a batch by key, rewriting only the affected partitions, and return their dates.

        A row's key must determine its date. An empty batch writes nothing. By default the batch
        is deduplicated to one row per key.
        """
        self.create()
        self.recover()
        dates = distinct_dates(batch, self.spec.date_column)
        if dates:
            self.replace_dates(merge_func(self.read(dates), batch, self.spec.key))
        return dates

    def merge_latest(self, batch: DataFrame, order_by: str) -> Dates:
        """Like :meth:`merge`, keeping the batch row with the greatest ``order_by`` for each key."""
        merge_func = partial(
            replace_for_storing, order_by=order_by, date_column=self.spec.date_column
        )
        return self.as_arranged().merge(batch, merge_func)

    def advance(self, batch: DataFrame, merge_func: Combiner = replace_by_key) -> Dates:
        """Like :meth:`merge`, but via :meth:`swap_in`, for tables whose latest date is a watermark."""
        self.create()
        self.recover()
        dates = distinct_dates(batch, self.spec.date_column)
        if dates:
            self.swap_in(merge_func(self.read(dates), batch, self.spec.key))
        return dates

    def swap_in(self, df: DataFrame, *metrics: Column) -> dict | None:
        """Like :meth:`replace_dates`, but commit in date order and roll back on failure.

        Spark commits partitions in arbitrary order, so an application killed mid-commit could
        leave a gap before the watermark. This method stages all partitions, then moves them in
        oldest first. If a move fails, earlier moves are rolled back. Replaced partitions are
        retained and marked obsolete.

        Returns:
            The observed ``metrics`` by name, or ``None`` if there are no metrics or no rows.
        """
        output_df = self.arrange(df)
        observation = Observation()
        with files.staging_folder(
            self.spark, self.path
        ) as staging_dir, ExitStack() as rollback:
            staging, backup = replace(self, path=staging_dir), None
            staging.write_arranged(
                output_df.observe(observation, *metrics) if metrics else output_df
            )
            staged_dates = staging.dates()
            existing_dates = self.dates()

            def move_partition(
                day: date | None, src: DatePartitionedTable, dst: DatePartitionedTable
            ) -> None:
                files.move(self.spark, src._folder(day), dst._folder(day))
                rollback.callback(
                    files.move, self.spark, dst._folder(day), src._folder(day)
                )

            if staged_dates & existing_dates:
                backup_dir = files.make_unique_folder(
                    self.spark, self.path, _OUTGOING_PREFIX
                )
                backup = replace(self, path=backup_dir)
            for day in _sort_dates(staged_dates):
                if day in existing_dates:
                    move_partition(day, self, backup)
                move_partition(day, staging, self)
            if backup:
                self._mark_spent(backup.path)
            rollback.pop_all()
        return observation.get if metrics and staged_dates else None

    def _load(
        self,
        file_format: str,
        read_schema: StructType,
        dates: Collection[date | None] | None,
    ) -> DataFrame:
        existing_dates = self.dates()
        read_dates = (
            existing_dates if dates is None else existing_dates.intersection(dates)
        )
        if not read_dates:
            return create_small_dataframe(self.spark, [], read_schema)
        paths = (
            [self.path]
            if read_dates == existing_dates
            else [self._folder(day) for day in read_dates]
        )
        reader = self.spark.read.option("basePath", self.path)
        # By default Spark starts one listing task per directory, regardless of the core count.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_options = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with session_options(self.spark, listing_options):
            return reader.load(paths, file_format, read_schema).select(
                read_schema.names
            )

    def _awaits_recovery(self, dir_name: str) -> bool:
        """Return whether a directory is a backup or a fully staged write that needs recovery.

        Spark starts moving partitions only after all are staged and ``_SUCCESS`` is written.
        """
        if dir_name.startswith(_STAGING_PREFIX):
            return "_SUCCESS" in files.list_names(self.spark, f"{self.path}/{dir_name}")
        return dir_name.startswith(_OUTGOING_PREFIX)

    def _mark_spent(self, path: str) -> None:
        files.make_folder(self.spark, f"{self.path}/{_OBSOLETE}")
        files.move(
            self.spark, path, f"{self.path}/{_OBSOLETE}/{path.rpartition('/')[2]}"
        )

    def _folder(self, day: date | None) -> str:
        return f"{self.path}/{self.spec.date_column}={day or _NULL_DATE_PARTITION}"


def _sort_dates(dates: Dates) -> list[date | None]:
    return sorted(dates, key=lambda day: day or date.min)
