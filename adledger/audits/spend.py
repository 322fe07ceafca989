"""Audits of ad spend. Input ads must already be normalized."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    shiftright,
    sort_array,
    when,
)

from adledger.functions.dates import month_start
from adledger.functions.tags import is_paid, null_if_empty
from adledger.operators.series import calendar_window
from adledger.plans.ads import ad_totals, aggregate_campaign_days
from adledger.plans.sales import JOIN_KEY, is_matchable, tag_revenue
from adledger.schemas import CAMPAIGN_KEY, DOUBLE, MART
from adledger.settings import DEFAULT_SETTINGS, Settings


def detect_anomalies(
    ads: DataFrame, window_days: int = 28, min_history_days: int = 7, factor: int = 3
) -> DataFrame:
    """Find days when a campaign's spend is above ``median * factor`` or below ``median / factor``.

    The rolling median is exact and covers days with non-null spend in the prior ``window_days``.
    """
    history = collect_list("cost_rub").over(
        calendar_window(CAMPAIGN_KEY, -window_days, -1)
    )
    history_days = col("history_days")
    cost = col("cost_rub")
    lower, upper = (
        get("history", shiftright(size, 1)) for size in (history_days - 1, history_days)
    )
    median = (lower + upper) * lit(Decimal("0.5"))
    direction = when(cost > median * factor, "high").when(cost * factor < median, "low")
    return (
        aggregate_campaign_days(ads.dropna(subset=["date", "cost_rub"]))
        .withColumn("history", history)
        # Wrapping the sort in explode stops Spark from repeating it for each reference in the filter.
        .withColumn("history", explode(array(sort_array("history"))))
        .withColumn("history_days", F.size("history"))
        .withColumns({"usual_cost": median.cast(DOUBLE), "direction": direction})
        .filter(
            (history_days >= min_history_days)
            & (col("usual_cost") > 0)
            & isnotnull("direction")
        )
        .select(*MART.key, "cost_rub", "history_days", "usual_cost", "direction")
    )


def reconcile(
    ads: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Total all spend by month, source and the first reason, if any, it matches no sale in the mart.

    Only ``no_sale`` means the ads generated no sales. For the other reasons, their tags or a null
    date prevent any sale from being attributed to them.
    """
    outcome = (
        when(isnull("date"), "no_date")
        .when(~is_paid(settings), "wrong_channel")
        .when(null_if_empty(col("utm_campaign")).isNull(), "untagged")
        .when(~is_matchable(settings), "no_rule")
        .when(isnull("order_rows"), "no_sale")
        .otherwise("matched")
    )
    totals = ad_totals("clicks", "cost_rub")
    return (
        ads.groupBy("source", *JOIN_KEY)
        .agg(count("*").alias("ad_days"), *totals)
        .join(tag_revenue(orders, settings), list(JOIN_KEY), "left")
        .groupBy(month_start("date").alias("month"), "source", outcome.alias("outcome"))
        .agg(F.sum("ad_days").alias("ad_days"), *totals)
    )
