"""Maintain daily sales with exact distinct customer counts from a stream of orders."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from adledger.operators.by_date import reduce_by_date
from adledger.plans.sales import attribute_orders
from adledger.schemas import (
    DATE,
    LONG,
    MONEY_SUM,
    SALES,
    TAGS,
    STRING,
    TableSpec,
    schema,
)
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sinks.table import DatePartitionedTable, Dates
from adledger.streaming import batches
from adledger.warehouse import Warehouse

LIVE_SALES = replace(SALES, name="live_sales")

# Distinct counts are not additive across batches, so running totals are stored per customer.
CUSTOMER_SALES = TableSpec(
    "live_sales_by_customer",
    schema(
        date=DATE,
        **dict.fromkeys(TAGS, STRING),
        customer_id=STRING,
        orders=LONG,
        revenue=MONEY_SUM,
        last_batch=LONG,
    ),
    key=(*SALES.key, "customer_id"),
)


def start_sales_stream(
    orders: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains daily totals in ``live_sales`` for all orders received."""
    customer_sales_table = warehouse.table(CUSTOMER_SALES)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        dates = add_orders(customer_sales_table, batch_df, batch_number, settings)
        warehouse.table(LIVE_SALES).replace_dates(
            aggregate_customer_sales(customer_sales_table.read(dates))
        )

    return batches.start(orders, warehouse, LIVE_SALES.name, process_batch, every)


def add_orders(
    customer_sales_table: DatePartitionedTable,
    orders: DataFrame,
    batch_number: int,
    settings: Settings,
) -> Dates:
    """Idempotently merge a batch of orders into per-customer totals; return the affected dates."""
    amounts = attribute_orders(orders, settings).select(
        *CUSTOMER_SALES.key,
        col("order_id").isNotNull().cast(LONG).alias("orders"),
        col("order_amount_rub").alias("revenue"),
    )
    return customer_sales_table.as_arranged().merge(
        amounts, partial(_merge_amounts, batch_number)
    )


def aggregate_customer_sales(customer_sales: DataFrame) -> DataFrame:
    """Aggregate per-customer running totals into daily sales."""
    return customer_sales.groupBy(*SALES.key).agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        count("customer_id").alias("customers"),
    )


def _merge_amounts(
    batch_number: int, stored: DataFrame, amounts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    agg_exprs = batches.idempotent_totals(["orders", "revenue"], batch_number)
    combined_df = batches.union_with_stored(stored, amounts, batch_number)
    return reduce_by_date(
        combined_df,
        keys,
        lambda df, group_keys: df.groupBy(*group_keys).agg(*agg_exprs),
    )
