"""Heavy-hitter customers by order count, estimated with a frequent-items sketch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adledger.operators.hot_keys import find_frequent_values


def find_frequent_customers(orders: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return customers estimated to have at least ``min_share`` of the rows with a customer ID."""
    heavy_hitters = find_frequent_values(orders, col("customer_id"), min_share)
    return heavy_hitters.toDF("customer_id", "order_rows")
