"""Export each feed's missing days as PostgreSQL upsert files."""

from datetime import date

from pyspark.sql import DataFrame

from adledger.feeds import FEEDS, Feed
from adledger.jobs.load import read_pending_batch
from adledger.jobs.targets import batch_totals
from adledger.operators.frames import any_null, cached, create_small_dataframe
from adledger.schemas import LONG, METRIC_SUM, STRING, schema
from adledger.session import map_concurrently
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sinks import postgres
from adledger.sources.folder import DataFolder
from adledger.warehouse import Warehouse

_MANIFEST_SCHEMA = schema(
    **dict.fromkeys(("source", "target_table", "staging_table"), STRING),
    key_columns=STRING,
    update_columns=STRING,
    rows_staged=LONG,
    rows_without_key=LONG,
    cost=METRIC_SUM,
    statement=STRING,
)


def export_upserts(
    warehouse: Warehouse,
    feed_rows: DataFrame,
    landing: DataFolder,
    root: str,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the days after the stored ``feed_rows`` to a new directory and return a manifest.

    Malformed rows are quarantined in the warehouse, as are rows with a null key column, which
    PostgreSQL would insert again on every run. Does not connect to a database.
    """
    spark = warehouse.spark
    watermarks = dict(feed_rows.groupBy("source").agg({"date": "max"}).collect())

    def export_feed(feed: Feed) -> tuple:
        table_name, keys = feed.table.name, feed.table.key
        start = settings.load_start(watermarks.get(feed.source), as_of)
        batch, _ = read_pending_batch(warehouse, landing, feed, start, as_of, settings)
        with cached(batch):
            null_key_count = warehouse.set_aside(
                batch.filter(any_null(keys)), f"{table_name}_push", as_of
            )
            postgres.write_upsert(batch.filter(~any_null(keys)), root, table_name, keys)
        staged_df = postgres.read_staged(spark, root, table_name, batch.schema)
        row_count, cost = staged_df.agg(*batch_totals(feed)).first()
        column_lists = (
            ",".join(sorted(names)) for names in (keys, set(batch.columns) - set(keys))
        )
        statement = postgres.upsert_statement(table_name, batch.columns, keys)
        staging_table = postgres.staging_table(table_name)
        return (
            feed.source,
            table_name,
            staging_table,
            *column_lists,
            row_count,
            null_key_count,
            cost,
            statement,
        )

    return create_small_dataframe(
        spark, map_concurrently(spark, export_feed, FEEDS), _MANIFEST_SCHEMA
    )
