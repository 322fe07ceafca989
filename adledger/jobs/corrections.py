"""Propagate CRM corrections to the orders, sales and mart tables in one run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from adledger.jobs.orders import plan_corrections
from adledger.operators.frames import union_all
from adledger.plans.mart import SALES_MEASURES, build_mart_for_storage
from adledger.plans.sales import daily_sales
from adledger.schemas import ADS, MART, ORDERS, SALES, TAGS, TableSpec
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.warehouse import Warehouse

_DIFF_KEY = ("table_name", "date", "source", "medium", "campaign")


def correct_mart(
    warehouse: Warehouse,
    lines: DataFrame,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge a partial export and rebuild each order's old and new dates, regardless of age.

    An order's old date is only known from the uncorrected orders table. That table is written
    last, so a retry after a partial failure finds the same affected dates.

    Returns:
        Each sales and mart key that was ``inserted``, ``updated`` or ``deleted``, with its orders,
        revenue and customers before and after.
    """
    corrections = plan_corrections(warehouse, lines, as_of)
    dates = set(filter(settings.is_live, corrections.dates))
    orders = materialize(corrections.rows, "corrected-orders")
    sales = materialize(
        daily_sales(orders, settings).filter(settings.live("date")), "sales"
    )
    mart = materialize(
        build_mart_for_storage(warehouse.table(ADS).read(dates), sales), "mart"
    )

    rebuilt = {SALES: sales, MART: mart}
    snapshots = [
        _label_snapshot(spec, warehouse.table(spec).read(dates), "old")
        for spec in rebuilt
    ]
    snapshots += [_label_snapshot(spec, df, "new") for spec, df in rebuilt.items()]
    changes = materialize(_diff_snapshots(union_all(snapshots)), "changes")
    for spec, df in rebuilt.items():
        warehouse.table(spec).rewrite(dates, df)
    warehouse.table(ORDERS).rewrite(corrections.dates, orders)
    return changes


def _label_snapshot(spec: TableSpec, df: DataFrame, version: str) -> DataFrame:
    measures = struct(*SALES_MEASURES).alias(version)
    labelled_df = df.select(lit(spec.name).alias("table_name"), *spec.key, measures)
    return labelled_df.withColumnsRenamed(
        {tag: tag.removeprefix("utm_") for tag in TAGS}
    )


def _diff_snapshots(snapshots: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    measure_columns = [
        column
        for name in SALES_MEASURES
        for column in (old[name].alias(f"old_{name}"), new[name].alias(name))
    ]
    return (
        snapshots.groupBy(*_DIFF_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(*_DIFF_KEY, change_type.alias("change"), *measure_columns)
    )
