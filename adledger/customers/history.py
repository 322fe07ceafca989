"""Per-customer order aggregations.

A shared account can hold a large share of all orders and cause data skew. Orders are aggregated
per customer and day before windowing, and large accounts are pre-aggregated before any shuffle,
so the number of dates bounds the size of each window partition.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, first, isnull, lit, struct

from adledger.functions.money import sum_or_zero
from adledger.operators.by_owner import reduce_by_owner
from adledger.schemas import LONG, MONEY_SUM


def known_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null customer ID and order date."""
    return orders.dropna(subset=["customer_id", "order_date"])


def build_customer_daily_history(orders: DataFrame) -> DataFrame:
    """Return one row per customer and order date, with ``order_rows`` and ``revenue``.

    Every row also has the ``first_date`` and ``first_source`` of the customer's earliest order.
    Ties are broken by ``received_at``, then by channel name (ascending, nulls last).

    Downstream per-customer aggregations and windows reuse the same bounded-size partitions.
    """
    sort_key = struct(
        "received_at", isnull("utm_source").alias("unnamed"), "utm_source"
    )
    order_rows_df = known_orders(orders).select(
        "customer_id",
        "order_date",
        lit(1).cast(LONG).alias("order_rows"),
        col("order_amount_rub").alias("revenue"),
        sort_key.alias("opening_order"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        reduce_by_owner(order_rows_df, ["customer_id"], _aggregate_by_customer_day)
        .withColumns(
            {
                "first_source": first("opening_order.utm_source").over(customer_window),
                "first_date": first("order_date").over(customer_window),
            }
        )
        .drop("opening_order")
    )


def profiles(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per customer up to ``as_of``."""
    return (
        known_orders(orders)
        .filter(col("order_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_or_zero("order_amount_rub", MONEY_SUM).alias("monetary"),
        )
    )


def _aggregate_by_customer_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "order_date").agg(
        F.sum("order_rows").alias("order_rows"),
        sum_or_zero("revenue", MONEY_SUM).alias("revenue"),
        F.min("opening_order").alias("opening_order"),
    )
