"""Spend pacing and decomposition of month-over-month conversion changes."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    least,
    lit,
    log1p,
    sequence,
    struct,
    try_divide,
    when,
)

from adledger.functions.dates import month_start
from adledger.functions.money import safe_divide, sum_or_zero
from adledger.plans.ads import AD_MEASURES, ad_totals, drop_null_dates
from adledger.schemas import CAMPAIGN_KEY, DOUBLE, INT, METRIC_SUM

# Conversions are the product of these four factors, each given as (numerator, denominator).
_CONVERSION_FACTORS = {
    "from_spend": ("cost_rub", None),
    "from_price": ("impressions", "cost_rub"),
    "from_click_rate": ("clicks", "impressions"),
    "from_conversion_rate": ("conversions", "clicks"),
}


def compute_pacing(ads: DataFrame, as_of: date) -> DataFrame:
    """Return each campaign's previous-month, month-to-date and projected month-end spend.

    Each remaining day is assumed to cost the same as that weekday did in the last seven days.
    ``pace`` is the ratio of projected spend to last month's spend.
    """
    this_month = as_of.replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)
    _, days_in_month = calendar.monthrange(as_of.year, as_of.month)
    day, cost = col("date"), col("cost_rub")
    weeks_remaining = floor(
        datediff(lit(as_of.replace(day=days_in_month)), day) / 7
    ).cast(INT)
    projected_days = when(day > as_of - timedelta(days=7), weeks_remaining).otherwise(0)
    projection_weight = (day >= this_month).cast(INT) + projected_days
    return (
        ads.filter(day.between(last_month, as_of))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            sum_or_zero(when(day < this_month, cost), METRIC_SUM).alias(
                "last_month_cost"
            ),
            sum_or_zero(when(day >= this_month, cost), METRIC_SUM).alias(
                "cost_to_date"
            ),
            sum_or_zero(cost * projection_weight, METRIC_SUM).alias("projected_cost"),
        )
        .withColumn("pace", safe_divide("projected_cost", "last_month_cost"))
    )


def decompose_conversion_changes(ads: DataFrame) -> DataFrame:
    """Decompose each source's month-over-month change in conversions into additive effects.

    A campaign's change is allocated to spend, cost per impression, click-through rate and
    conversion rate in proportion to their logarithmic changes; see Ang, "The LMDI Approach to
    Decomposition Analysis" (2005). This requires positive measures in both months. All other
    campaigns, mostly those that started or stopped, are reported in ``from_turnover``.

    If a source's latest month is incomplete, it is compared with the same days of the previous
    month.
    """
    current, previous = col("now"), col("before")
    change = (current["conversions"] - previous["conversions"]).cast(DOUBLE)
    is_comparable = (
        least(*(month[name] for month in (current, previous) for name in AD_MEASURES))
        > 0
    )

    def compute_log_change(measure: str | None) -> Column:
        if measure is None:
            return lit(0.0)
        return log1p(
            safe_divide(current[measure] - previous[measure], previous[measure])
        )

    log_mean = coalesce(
        try_divide(change, compute_log_change("conversions")), current["conversions"]
    )
    effects = {
        name: when(
            is_comparable,
            log_mean
            * (compute_log_change(numerator) - compute_log_change(denominator)),
        )
        for name, (numerator, denominator) in _CONVERSION_FACTORS.items()
    } | {"from_turnover": when(~is_comparable, change)}
    return (
        _pair_consecutive_months(ads)
        .groupBy("month", "source")
        .agg(
            (bool_or(current["ran"]) & bool_or(previous["ran"])).alias("has_both"),
            F.sum(previous["conversions"]).cast(METRIC_SUM).alias("prev_conversions"),
            F.sum(current["conversions"]).cast(METRIC_SUM).alias("conversions"),
            *(
                sum_or_zero(effect, DOUBLE).alias(name)
                for name, effect in effects.items()
            ),
        )
        .filter("has_both")
        .drop("has_both")
    )


def _pair_consecutive_months(ads: DataFrame) -> DataFrame:
    """Return current (``now``) and previous (``before``) month totals for campaigns active in either."""

    def aggregate_month(months_back: int) -> Column:
        in_month = col("months_back") == months_back
        agg_exprs = (
            sum_or_zero(when(in_month, col(name)), data_type).alias(name)
            for name, data_type in AD_MEASURES.items()
        )
        return struct(bool_or(in_month).alias("ran"), *agg_exprs)

    # Safe to collect: there is only one row per feed.
    latest_dates = drop_null_dates(ads).groupBy("source").agg(F.max("date")).collect()
    source_cutoffs = (
        when(col("source") == source, max_date) for source, max_date in latest_dates
    )
    has_comparable_day = add_months("date", 1) <= coalesce(*source_cutoffs, col("date"))
    return (
        drop_null_dates(ads)
        .groupBy(
            month_start("date").alias("month"),
            *CAMPAIGN_KEY,
            has_comparable_day.alias("has_like_day"),
        )
        .agg(*ad_totals(*AD_MEASURES))
        .withColumn(
            "months_back", explode(sequence(lit(0), col("has_like_day").cast(INT)))
        )
        .groupBy(add_months("month", col("months_back")).alias("month"), *CAMPAIGN_KEY)
        .agg(aggregate_month(0).alias("now"), aggregate_month(1).alias("before"))
    )
