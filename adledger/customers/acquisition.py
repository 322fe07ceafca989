"""Customer acquisition cost, cohort retention and payback period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    first,
    lag,
    months_between,
    when,
)

from adledger.customers.history import build_customer_daily_history
from adledger.functions.dates import month_start
from adledger.functions.money import safe_divide
from adledger.reports.channels import aggregate_channel_months
from adledger.schemas import INT, MONEY_SUM
from adledger.settings import DEFAULT_SETTINGS, Settings

_COHORT_KEY = ("cohort_month", "first_source")


def compute_acquisition_cost(
    ads: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute new customers, CAC and first-90-day revenue per month and paid channel."""
    age_days = datediff("order_date", "first_date")
    acquisitions_df = (
        build_customer_daily_history(orders)
        .filter(col("first_source").isin(*settings.paid_channels) & (age_days < 90))
        .groupBy(
            month_start("first_date").alias("month"),
            col("first_source").alias("channel"),
        )
        .agg(
            count_if(age_days == 0).alias("new_customers"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue_90d"),
        )
    )
    return (
        aggregate_channel_months(ads)
        .join(acquisitions_df, ["month", "channel"], "full")
        .fillna(0)
        .withColumn("cac", safe_divide("cost_rub", "new_customers"))
        .select("month", "channel", "new_customers", "cost_rub", "cac", "revenue_90d")
    )


def build_cohorts(orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative customer value by first-order month and channel."""
    month = month_start("order_date")
    previous_month = lag(month).over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    cohort_window = Window.partitionBy(*_COHORT_KEY).orderBy("age_months")
    cohort_size = first("active_customers").over(cohort_window)
    return (
        build_customer_daily_history(orders)
        .withColumn("opens_month", ~month.eqNullSafe(previous_month))
        .withColumn("cohort_month", month_start("first_date"))
        .groupBy(
            *_COHORT_KEY,
            months_between(month, "cohort_month").cast(INT).alias("age_months"),
        )
        .agg(
            count_if("opens_month").alias("active_customers"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
        .select(
            *_COHORT_KEY,
            "age_months",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "revenue",
            safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def compute_payback(
    ads: DataFrame, orders: DataFrame, margin_percent: int = 30
) -> DataFrame:
    """Compute the acquired cohort's payback period for each month and channel with ads.

    ``payback_months`` is the first cohort age at which ``margin_percent`` of cumulative
    revenue covers the ad spend, or null if the cohort has not broken even yet.
    """
    cohort_window = Window.partitionBy(*_COHORT_KEY).orderBy("age_months")
    cohort_revenue_df = (
        build_cohorts(orders)
        .withColumn("earned", F.sum("revenue").over(cohort_window))
        .withColumnsRenamed({"cohort_month": "month", "first_source": "channel"})
    )
    is_paid_back = col("earned") * margin_percent >= col("cost_rub") * 100
    return (
        aggregate_channel_months(ads)
        .fillna(0)
        .join(cohort_revenue_df, ["month", "channel"], "left")
        .groupBy("month", "channel", "cost_rub")
        .agg(
            F.max("cohort_size").alias("new_customers"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue_to_date"),
            F.min(when(is_paid_back, col("age_months"))).alias("payback_months"),
        )
        .fillna(0, ["new_customers", "revenue_to_date"])
    )
