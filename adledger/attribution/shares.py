"""Proportional allocation of revenue to campaigns, without double counting.

Orders are never joined to individual ads. Both sides are aggregated by date and tag pair to
compute a rate (revenue per rouble or per click), which is multiplied by each campaign's weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from adledger.functions.money import safe_divide
from adledger.operators.series import calendar_window
from adledger.plans.ads import ad_sums
from adledger.plans.sales import JOIN_KEY, TAG_PAIR, is_matchable, tag_revenue
from adledger.schemas import MART
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, Settings


def allocate_revenue_by_spend(
    ads: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each tag's daily revenue to campaigns in proportion to their spend on it that day."""
    spend = _weights(ads, "cost_rub")
    rates = (
        spend.filter(is_matchable(settings))
        .groupBy(*JOIN_KEY)
        .agg(*ad_sums("cost_rub"))
        .join(tag_revenue(orders, settings), list(JOIN_KEY))
        .select(
            *JOIN_KEY, safe_divide("revenue", "cost_rub").alias("revenue_per_rouble")
        )
    )
    allocated_revenue = col("cost_rub") * coalesce("revenue_per_rouble", lit(0.0))
    return (
        spend.join(materialize(rates, "rates"), list(JOIN_KEY), "left")
        .groupBy(*MART.key)
        .agg(*ad_sums("cost_rub"), F.sum(allocated_revenue).alias("allocated_revenue"))
        .withColumn("roas", safe_divide("allocated_revenue", "cost_rub"))
    )


def allocate_orders_by_recent_clicks(
    ads: DataFrame,
    orders: DataFrame,
    lookback_days: int = 7,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Allocate each order across its tag's clicks that day and in the prior ``lookback_days``.

    Credit is recorded on the click date. Orders with no clicks in the window are unattributed.
    """
    clicks = _weights(ads.filter(is_matchable(settings)), "clicks")
    recent_clicks = F.sum("clicks").over(calendar_window(TAG_PAIR, -lookback_days, 0))
    forward_window = calendar_window(TAG_PAIR, 0, lookback_days)
    # Divide daily totals by trailing clicks, then sum those rates over each click's forward window.
    per_click_rates = (
        clicks.groupBy(*JOIN_KEY)
        .agg(*ad_sums("clicks"))
        .join(tag_revenue(orders, settings).fillna(0), list(JOIN_KEY), "full")
        .withColumns(
            {
                name: safe_divide(name, recent_clicks)
                for name in ("order_rows", "revenue")
            }
        )
        .select(
            *JOIN_KEY,
            F.sum("order_rows").over(forward_window).alias("orders_per_click"),
            F.sum("revenue").over(forward_window).alias("revenue_per_click"),
        )
        .dropna()
    )
    return (
        clicks.join(materialize(per_click_rates, "rates"), list(JOIN_KEY))
        .groupBy(*MART.key)
        .agg(
            F.sum(col("clicks") * col("orders_per_click")).alias("credited_orders"),
            F.sum(col("clicks") * col("revenue_per_click")).alias("credited_revenue"),
        )
    )


def _weights(ads: DataFrame, measure: str) -> DataFrame:
    """Sum a measure's positive values by campaign, day and tag pair, and materialize for reuse."""
    weights = (
        ads.filter(col(measure) > 0)
        .groupBy(*MART.key, *TAG_PAIR)
        .agg(*ad_sums(measure))
    )
    return materialize(weights, f"{measure}-weights")
