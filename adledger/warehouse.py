"""Manage the warehouse directory that stores a deployment's tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from adledger import files
from adledger.feeds import FEEDS
from adledger.operators.frames import cached, union_all
from adledger.schemas import DERIVED_TABLES, RAW_TABLES, TableSpec
from adledger.scratch import scratch_path
from adledger.sinks.table import DatePartitionedTable, Dates


@dataclass(frozen=True)
class Warehouse:
    """Storage for raw and derived tables, quarantined rows, and job and stream checkpoints.

    Tables are stored at ``<root>/<name>.parquet``, so a warehouse is also a valid data folder.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty scratch warehouse for running a job without modifying real tables."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/{spec.name}.parquet", spec
        )

    def create(self, specs: Iterable[TableSpec]) -> None:
        """Create the given tables if they do not exist."""
        for spec in specs:
            self.table(spec).create()

    def feed_rows(self, dates: Dates | None = None) -> DataFrame:
        """Read raw ads with common column names, optionally by date. Missing tables are empty."""
        return union_all(
            feed.to_common(self.table(feed.table).read(dates)) for feed in FEEDS
        )

    def checkpoint(self, name: str) -> str:
        """Return a job or stream's checkpoint path, which must stay with the tables it writes."""
        return f"{self.root}/checkpoints/{name}"

    def set_aside(self, df: DataFrame, topic: str, run_id: object = None) -> int:
        """Write rejected rows to ``quarantine/<topic>``, partitioned by ``run_id`` if provided.

        Only rows not already stored are appended, so rerunning a job is idempotent.

        Returns:
            The number of input rows, including those already quarantined.
        """
        path = (
            self._quarantine(topic)
            if run_id is None
            else f"{self._quarantine(topic)}/run={run_id}"
        )
        if not files.list_names(self.spark, path):
            observation = Observation()
            df.observe(observation, count("*").alias("rows")).write.parquet(
                path, mode="append"
            )
            return observation.get["rows"]
        with cached(df):
            input_count = df.count()
            with cached(
                df.exceptAll(self.spark.read.schema(df.schema).parquet(path))
            ) as new_df:
                if input_count and not new_df.isEmpty():
                    new_df.write.parquet(path, mode="append")
        return input_count

    def quarantined(self, topic: str) -> DataFrame:
        """Read a topic's quarantined rows, including the ``run`` partition column if present."""
        return self.spark.read.parquet(self._quarantine(topic))

    def publish(self, database: str) -> None:
        """Create any missing tables and register all tables in the catalog for SQL and BI tools."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for spec in (*RAW_TABLES, *DERIVED_TABLES):
            self.table(spec).publish(f"{database}.{spec.name}")

    def _quarantine(self, topic: str) -> str:
        return f"{self.root}/quarantine/{topic}"
