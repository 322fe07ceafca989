"""Revenue nowcasting that adjusts recent days for late-arriving orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lit,
    product,
    when,
    zeroifnull,
)

from adledger.functions.dates import arrival_delay, arrived_before
from adledger.functions.money import safe_divide, sum_or_zero
from adledger.operators.series import date_spine, fill_calendar
from adledger.schemas import MONEY_SUM
from adledger.scratch import materialize


def nowcast_revenue(orders: DataFrame, as_of: date, days: int = 28) -> DataFrame:
    """Return each channel's observed and expected revenue for the last ``days`` dates.

    Late-arriving orders leave recent revenue understated. Following the Cape Cod method, each day,
    including days with no orders yet, is adjusted by the share of the channel's baseline daily
    revenue that is typically unreported at that age. Only rows received up to the end of ``as_of``
    are read.
    """
    is_received = arrived_before("received_at", as_of + timedelta(days=1))
    arrivals = materialize(
        orders.filter(is_received & (col("order_date") <= as_of))
        .groupBy(
            col("order_date").alias("date"),
            datediff(lit(as_of), "order_date").alias("age_days"),
            greatest(arrival_delay("received_at", "order_date"), lit(0)).alias("delay"),
            "utm_source",
        )
        .agg(count("*").alias("rows"), F.sum("order_amount_rub").alias("revenue")),
        "arrivals",
    )
    start = as_of - timedelta(days=days - 1)
    age = datediff(lit(as_of), "date")
    # Older rows add no revenue to the first day, but keep inactive channels in the output.
    observed = arrivals.groupBy(
        greatest("date", lit(start)).alias("date"), "utm_source"
    ).agg(
        sum_or_zero(when(col("age_days") < days, col("revenue")), MONEY_SUM).alias(
            "revenue"
        )
    )
    completion_factors = _estimate_completion_factors(
        arrivals, date_spine(orders.sparkSession, start, as_of).select(age)
    )
    by_channel = Window.partitionBy("utm_source")
    baseline = safe_divide(
        F.sum("revenue_so_far").over(by_channel),
        F.sum("arrived_share").over(by_channel),
    )
    unreported_revenue = (1 - col("arrived_share")) * zeroifnull(baseline)
    return (
        fill_calendar(observed, ["utm_source"], "date", start, as_of)
        .withColumns({"age_days": age, "revenue_so_far": zeroifnull("revenue")})
        .join(completion_factors, "age_days")
        .select("date", "utm_source", "age_days", "revenue_so_far", "arrived_share")
        .withColumn("expected_revenue", col("revenue_so_far") + unreported_revenue)
    )


def _estimate_completion_factors(
    arrivals: DataFrame, recent_ages: DataFrame
) -> DataFrame:
    """Estimate the share of a date's orders received by each age, using the chain-ladder method.

    Recent dates are right-censored, so each delay is estimated only from dates at least that old.
    The unpartitioned windows process only one row per age.
    """
    age = col("age_days")
    counts_by_age = (
        arrivals.select("delay", "rows", lit(0))
        .union(arrivals.select(age, lit(0), "rows"))
        .union(recent_ages.select("*", lit(0), lit(0)))
        .toDF("age_days", "arriving", "of_that_age")
        .groupBy(age)
        .agg(
            F.sum("arriving").alias("arriving"),
            F.sum("of_that_age").alias("of_that_age"),
        )
    )
    net_arrivals = F.sum(col("arriving") - col("of_that_age")).over(Window.orderBy(age))
    older_ages_window = Window.orderBy(age.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        counts_by_age.withColumn("in_by_then", net_arrivals + col("of_that_age"))
        .withColumn("in_earlier", 1 - safe_divide("arriving", "in_by_then"))
        .select(
            age, product("in_earlier").over(older_ages_window).alias("arrived_share")
        )
        .fillna({"arrived_share": 1.0})
    )
