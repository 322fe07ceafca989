"""Standardized business keys for orders with missing, duplicate or malformed IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from adledger.functions.keys import customer_key, order_key
from adledger.operators.ordering import with_row_number


def with_business_keys(orders: DataFrame) -> DataFrame:
    """Add an ``order_key`` that numbers each day's rows by arrival, and a ``customer_key``."""
    arrival_order = [
        asc_nulls_last(name) for name in ("received_at", "order_id", "customer_id")
    ]
    return with_row_number(orders, ["order_date"], arrival_order).select(
        *orders.columns,
        order_key(col("order_date"), col("number")).alias("order_key"),
        customer_key(col("customer_id")).alias("customer_key"),
    )
