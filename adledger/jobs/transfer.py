"""Bulk import and export of warehouse tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull

from adledger import files
from adledger.functions.dates import utc_now
from adledger.jobs.targets import DatabaseTarget
from adledger.operators.frames import conform_to_schema
from adledger.plans.ads import AD_MEASURES, drop_null_dates, newest_rows
from adledger.plans.sales import get_latest_orders
from adledger.schemas import (
    AD_GROUP_KEY,
    METADATA_COLUMNS,
    ORDERS,
    RAW_TABLES,
    TableSpec,
)
from adledger.session import map_concurrently
from adledger.sinks.exports import write_csv, write_sorted
from adledger.sources.database import Database, read_table
from adledger.sources.folder import DataFolder
from adledger.warehouse import Warehouse


def import_tables(
    warehouse: Warehouse, source: DataFolder, specs: Sequence[TableSpec] = RAW_TABLES
) -> None:
    """Import all rows of each table from a data folder, overwriting the dates they cover."""

    def import_table(spec: TableSpec) -> None:
        warehouse.table(spec).replace_dates(_with_arrival_time(source.read(spec)))

    map_concurrently(warehouse.spark, import_table, specs)


def pull_table(warehouse: Warehouse, database: Database, spec: TableSpec) -> None:
    """Import all rows of the database table of the same name, overwriting the dates they cover."""
    df = read_table(warehouse.spark, database, spec.name, spec.date_column)
    spec.require_columns(df.columns)
    warehouse.table(spec).replace_dates(
        _with_arrival_time(conform_to_schema(df, spec.schema))
    )


def push_table(
    warehouse: Warehouse, database: Database, spec: TableSpec, since: date | None = None
) -> None:
    """Upsert a table, or its dates from ``since`` on, into the database table of the same name.

    Only the latest row per key is sent; see :class:`DatabaseTarget` for null key handling.
    """
    table = warehouse.table(spec)
    df = _deduplicate_by_key(
        table.read(table.dates_since(since) if since else None), spec
    )
    DatabaseTarget(warehouse, database, since or "all").upsert(
        spec, df.drop(*METADATA_COLUMNS)
    )


def export_csv(
    source: DataFolder, root: str, specs: Sequence[TableSpec] = RAW_TABLES
) -> DataFolder:
    """Write each table, without its metadata columns, to ``<root>/<name>.csv``.

    Overwrites any previous export of the same table. Returns the output as a data folder.
    """
    target = DataFolder(source.spark, root, "csv")
    same_root = files.qualify_path(source.spark, root) == files.qualify_path(
        source.spark, source.root
    )
    if same_root and source.format == target.format:
        raise ValueError("an export cannot replace the files that it reads")

    def export_table(spec: TableSpec) -> None:
        write_csv(source.read(spec).drop(*METADATA_COLUMNS), target.path(spec))

    map_concurrently(source.spark, export_table, specs)
    return target


def export_ad_report(ads_df: DataFrame, path: str) -> None:
    """Write ads with non-null dates to a new folder, sorted so file name order is date order."""
    # Sorting by the full key lets range partitioning split a large date across several files.
    sort_key = ("date", *AD_GROUP_KEY)
    write_sorted(
        drop_null_dates(ads_df).select(*sort_key, *AD_MEASURES), path, sort_key
    )


def _with_arrival_time(df: DataFrame) -> DataFrame:
    """Fill null arrival timestamps with the current time so that a repair picks up those rows."""
    timestamp_cols = {"loaded_at", "received_at"}.intersection(df.columns)
    return df.withColumns({name: coalesce(name, utc_now()) for name in timestamp_cols})


def _deduplicate_by_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the latest row per key. Only raw tables can contain duplicate keys."""
    if spec is ORDERS:
        return df.filter(isnull("order_id")).unionByName(get_latest_orders(df))
    return newest_rows(df, spec.key) if spec in RAW_TABLES else df
