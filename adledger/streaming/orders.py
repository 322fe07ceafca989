"""Maintain the latest row per order from a stream that contains duplicates and corrections."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.keys import parse_order_key_date
from adledger.plans.sales import ORDER_PRECEDENCE
from adledger.schemas import DATE, LONG, ORDERS, TableSpec, schema
from adledger.streaming import batches
from adledger.warehouse import Warehouse

# Partition by the date embedded in order_id. Unlike order_date it is immutable, so an order never
# changes partitions, and unlike a hash it limits a batch of recent orders to a few partitions.
LIVE_ORDERS = TableSpec(
    "live_orders",
    schema(**ORDERS.types, deliveries=LONG, last_batch=LONG, id_date=DATE),
    key=("id_date", "order_id"),
    date_column="id_date",
)

# IDs without a date are hash-partitioned across synthetic dates later than any an ID can encode.
_FIRST_SYNTHETIC_DATE = date(2100, 1, 1)
_SYNTHETIC_DATE_COUNT = 1024


def start_latest_orders_stream(
    orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest row and its ``deliveries`` count into ``live_orders``.

    Rows with a null ``order_id`` are quarantined.
    """
    table_name = LIVE_ORDERS.name
    has_id = col("order_id").isNotNull()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batches.quarantine_if_nonempty(
            warehouse, batch_df.filter(~has_id), table_name, batch_number
        )
        deliveries = batch_df.filter(has_id).withColumns(
            {"deliveries": lit(1), "id_date": _folder()}
        )
        warehouse.table(LIVE_ORDERS).merge(
            deliveries, partial(_merge_deliveries, batch_number)
        )

    return batches.start(orders, warehouse, table_name, process_batch, every)


def _folder() -> Column:
    synthetic_date = date_add(
        lit(_FIRST_SYNTHETIC_DATE), pmod(F.hash("order_id"), _SYNTHETIC_DATE_COUNT)
    )
    return coalesce(parse_order_key_date(col("order_id")), synthetic_date)


def _merge_deliveries(
    batch_number: int, stored: DataFrame, deliveries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        batches.union_with_stored(stored, deliveries, batch_number)
        .groupBy(*keys)
        .agg(
            F.max(struct(*ORDER_PRECEDENCE)).alias("latest"),
            *batches.idempotent_totals(["deliveries"], batch_number),
        )
        .select("*", "latest.*")
    )
