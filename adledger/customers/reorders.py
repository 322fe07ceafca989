"""Survival analysis of the time to a customer's second order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    product,
    sequence,
    when,
)

from adledger.customers.history import build_customer_daily_history
from adledger.functions.money import safe_divide
from adledger.schemas import INT


def compute_reorder_curves(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate the cumulative reorder rate per acquisition channel and week since first order.

    Uses the Kaplan-Meier estimator: a customer is at risk (``waiting``) in each week completed
    by ``as_of``, up to the week of their second order date. Recent customers are right-censored,
    so they contribute to early weeks without biasing later ones. Returns a row for every week
    with at least one customer at risk.
    """
    order_date = col("order_date")
    first_date = col("first_date")
    observed_weeks = floor(datediff(lit(as_of), first_date) / 7)
    reorder_week = ceil(datediff("second_date", first_date) / 7)
    channel_window = Window.partitionBy("first_source")
    survival_rate = product(1 - safe_divide("reordered", "waiting")).over(
        channel_window.orderBy("week")
    )
    week_range = sequence(
        lag("week", 1, 0).over(channel_window.orderBy("week")) + 1, "week"
    )
    weekly_reorders = when(col("each") == col("week"), col("reordered")).otherwise(0)
    return (
        build_customer_daily_history(orders.filter(order_date <= as_of))
        .groupBy("customer_id", "first_source", first_date)
        .agg(F.min(when(order_date > first_date, order_date)).alias("second_date"))
        .filter(observed_weeks > 0)
        .groupBy(
            "first_source", least(reorder_week, observed_weeks).cast(INT).alias("week")
        )
        .agg(
            count("*").alias("ending"),
            count_if(reorder_week <= observed_weeks).alias("reordered"),
        )
        .withColumn(
            "waiting", F.sum("ending").over(channel_window.orderBy(desc("week")))
        )
        .withColumn("weeks", week_range)
        .withColumn("each", explode("weeks"))
        .withColumns({"week": col("each"), "reordered": weekly_reorders})
        .select("first_source", "week", "waiting", "reordered")
        .withColumn("reordered_share", 1 - survival_rate)
    )
