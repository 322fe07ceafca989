"""Exact distinct customer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, isnull, lag, when

from adledger.functions.dates import period_starts
from adledger.functions.money import safe_divide
from adledger.functions.tags import normalize_text
from adledger.operators.baskets import count_cooccurrences
from adledger.operators.by_owner import reduce_by_owner
from adledger.operators.hot_keys import look_up
from adledger.plans.ads import drop_null_dates
from adledger.schemas import DOUBLE, LONG
from adledger.scratch import materialize


def count_customers_per_period(orders: DataFrame) -> DataFrame:
    """Count orders and distinct customers per channel by day, week, month and ``all`` time.

    Each customer is counted on their first order date in a period, which avoids holding a set
    of customer IDs per period.
    """
    group_cols = ("utm_source", "customer_id")

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols, "order_date").agg(
            F.sum("orders").alias("orders")
        )

    order_counts_df = drop_null_dates(orders, "order_date").select(
        *group_cols,
        "order_date",
        col("order_id").isNotNull().cast(LONG).alias("orders"),
    )
    previous_date = lag("order_date").over(
        Window.partitionBy(*group_cols).orderBy("order_date")
    )
    is_first_in_period = isnull("previous") | (col("previous") < col("period_start"))
    return (
        reduce_by_owner(order_counts_df, group_cols, aggregate_by_day)
        .withColumn("previous", previous_date)
        .select(
            "*", inline(period_starts("order_date", ["day", "week", "month", "all"]))
        )
        .groupBy("grain", "period_start", "utm_source")
        .agg(
            count(when(is_first_in_period, col("customer_id"))).alias("customers"),
            F.sum("orders").alias("orders"),
        )
    )


def compute_cross_sell(orders: DataFrame) -> DataFrame:
    """Compute customer counts and lift for each pair of product categories with a shared customer.

    ``lift`` is the observed number of shared customers divided by the number expected if the
    categories were independent.
    """
    purchases_df = orders.select(
        col("customer_id").alias("owner"),
        normalize_text("product_category").alias("item"),
    )
    baskets_df = materialize(purchases_df.dropna().distinct(), "customer-categories")
    pairs_df = count_cooccurrences(baskets_df)
    for suffix in "ab":
        counts_df = (
            baskets_df.groupBy("item")
            .count()
            .toDF(f"item_{suffix}", f"customers_{suffix}")
        )
        pairs_df = look_up(
            materialize(pairs_df, "category-pairs"),
            counts_df,
            [f"item_{suffix}"],
            "inner",
        )
    total_customers = baskets_df.select(count_distinct("owner")).scalar()
    expected_count = (
        col("customers_a").cast(DOUBLE) * col("customers_b") / total_customers
    )
    return pairs_df.select(
        col("item_a").alias("category_a"),
        col("item_b").alias("category_b"),
        "customers_a",
        "customers_b",
        col("owners").alias("customers_both"),
        safe_divide("owners", expected_count).alias("lift"),
    )
