"""Ingest CRM export files into the orders table."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from adledger.functions.dates import utc_now
from adledger.operators.frames import union_all
from adledger.operators.hot_keys import look_up
from adledger.operators.merge import get_latest_per_key, replace_by_key
from adledger.schemas import EXPORT_LINES, ORDER_FIELDS, ORDERS
from adledger.scratch import materialize
from adledger.sinks.table import Dates, distinct_dates
from adledger.sources.crm_export import parse_export
from adledger.warehouse import Warehouse


class IncompleteExportError(ValueError):
    """Raised when a full export is missing orders already stored for the dates it covers."""


class CorrectionPlan(NamedTuple):
    """A planned merge that has not been written yet.

    Attributes:
        dates: The old and new dates of the corrected orders.
        rows: All orders on those dates after the merge.
        actions: Each applied ``order_id`` with its ``action``: ``replaced`` or ``inserted``.
    """

    dates: Dates
    rows: DataFrame
    actions: DataFrame


def import_orders(
    warehouse: Warehouse, lines: DataFrame, as_of: date, replace: bool = False
) -> None:
    """Overwrite the date partitions covered by a full export with its orders, keeping duplicates.

    Invalid lines are quarantined with their raw text and the rejection reason.

    Raises:
        IncompleteExportError: If a stored order would be lost and ``replace`` is false.
    """
    export = parse_export(lines)
    table = warehouse.table(ORDERS)
    if not replace and table.dates():
        # An order without an id can only be matched by comparing all its fields.
        match_key = "order_id", when(isnull("order_id"), struct(*ORDER_FIELDS))
        existing_df = table.read(distinct_dates(export.accepted, "order_date"))
        if (
            missing_count := existing_df.select(*match_key)
            .subtract(export.accepted.select(*match_key))
            .count()
        ):
            raise IncompleteExportError(
                f"the export lacks {missing_count} orders stored on its dates"
            )
    warehouse.set_aside(export.rejected, "order_import", as_of)
    table.replace_dates(export.accepted.withColumn("received_at", utc_now()))


def apply_corrections(warehouse: Warehouse, lines: DataFrame, as_of: date) -> DataFrame:
    """Write the result of :func:`plan_corrections` to the orders table and return its actions."""
    corrections = plan_corrections(warehouse, lines, as_of)
    warehouse.table(ORDERS).rewrite(corrections.dates, corrections.rows)
    return corrections.actions


def plan_corrections(
    warehouse: Warehouse, lines: DataFrame, as_of: date
) -> CorrectionPlan:
    """Plan the merge of a partial export: the last line for an order replaces all its stored rows.

    A correction may change an order's date, so both its old and new partitions are affected.
    Invalid lines and lines without an ``order_id`` are quarantined.
    """
    export = parse_export(lines)
    table = warehouse.table(ORDERS)
    has_id = col("order_id").isNotNull()
    missing_id_df = export.accepted.filter(~has_id).select(
        *EXPORT_LINES.columns, lit("order_id").alias("reason")
    )
    warehouse.set_aside(
        union_all([export.rejected, missing_id_df]), "order_corrections", as_of
    )

    latest_df = get_latest_per_key(
        export.accepted.filter(has_id), ORDERS.key, "line_id"
    )
    batch = materialize(
        latest_df.select(*ORDER_FIELDS, utc_now().alias("received_at")), "corrections"
    )
    table.recover()
    existing_df = table.read().select("order_id", "order_date")
    superseded_df = materialize(
        look_up(existing_df, batch, ORDERS.key, "left_semi").distinct(), "outdated"
    )

    affected_dates = distinct_dates(union_all([batch, superseded_df]), "order_date")
    replaced_df = superseded_df.select(
        "order_id", lit("replaced").alias("action")
    ).distinct()
    actions = batch.select("order_id").join(replaced_df, "order_id", "left")
    merged_df = replace_by_key(table.read(affected_dates), batch, ORDERS.key)
    return CorrectionPlan(
        affected_dates, merged_df, actions.fillna({"action": "inserted"})
    )
