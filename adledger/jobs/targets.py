"""Load targets for keyed tables: the warehouse or a relational database."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from adledger.feeds import Feed
from adledger.functions.dates import utc_now
from adledger.functions.money import sum_or_zero
from adledger.operators.frames import any_null, cached
from adledger.operators.merge import update_by_key
from adledger.schemas import METRIC_SUM, TableSpec
from adledger.sinks.database import create_table, upsert
from adledger.sources.database import Database, latest_date
from adledger.warehouse import Warehouse


def batch_totals(feed: Feed) -> list[Column]:
    """Return aggregate expressions for a batch's ``rows`` and ``cost`` in the feed's currency."""
    return [
        count("*").alias("rows"),
        sum_or_zero(feed.names["cost"], METRIC_SUM).alias("cost"),
    ]


@dataclass(frozen=True)
class WarehouseTarget:
    """Loads batches into the warehouse's raw ad tables."""

    warehouse: Warehouse

    def last_date(self, spec: TableSpec) -> date | None:
        table = self.warehouse.table(spec)
        table.recover()
        return table.last_date()

    def load(
        self, feed: Feed, batch_df: DataFrame, start_date: date
    ) -> tuple[int, Decimal]:
        """Upsert a batch with unique keys, dated ``start_date`` or later; return row count and cost.

        If the table has no data from that date on, skip the merge and write in a single pass.
        """
        table = self.warehouse.table(feed.table)
        batch_df = batch_df.withColumn("loaded_at", utc_now())
        if not table.dates_since(start_date):
            totals = table.swap_in(batch_df, *batch_totals(feed))
            return (totals["rows"], totals["cost"]) if totals else (0, Decimal(0))
        with cached(batch_df):
            totals = batch_df.agg(*batch_totals(feed)).first()
            table.advance(batch_df, update_by_key)
        return totals


@dataclass(frozen=True)
class DatabaseTarget:
    """Loads batches into database tables named after the warehouse's, creating them if needed.

    Null keys never match in an upsert, so such rows would be inserted again on every run. They
    are quarantined in the warehouse instead, labelled by ``run``.
    """

    warehouse: Warehouse
    database: Database
    run: object

    def last_date(self, spec: TableSpec) -> date | None:
        return latest_date(
            self.warehouse.spark, self.database, spec.name, spec.date_column
        )

    def load(
        self, feed: Feed, batch_df: DataFrame, start_date: date
    ) -> tuple[int, Decimal]:
        """:meth:`upsert` a feed's batch; return the count and total cost of the rows sent."""
        with cached(batch_df):
            totals = (
                batch_df.filter(~any_null(feed.table.key))
                .agg(*batch_totals(feed))
                .first()
            )
            self.upsert(feed.table, batch_df)
        return totals

    def upsert(self, spec: TableSpec, batch_df: DataFrame) -> int:
        """Atomically upsert a batch by key; return the number of rows sent."""
        has_null_key = any_null(spec.key)
        create_table(
            self.warehouse.spark, self.database, spec.name, spec.content, spec.key
        )
        self.warehouse.set_aside(
            batch_df.filter(has_null_key), f"{spec.name}_push", self.run
        )
        return upsert(
            batch_df.filter(~has_null_key), self.database, spec.name, spec.key
        )
