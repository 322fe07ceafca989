"""Reports on feed details dropped by normalization: devices, placements and the original currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from adledger.functions.dates import month_start
from adledger.functions.money import safe_divide, round_money
from adledger.functions.tags import normalize_text
from adledger.plans.ads import ad_totals, cost_in_roubles, drop_null_dates, newest_rows
from adledger.schemas import ADS, CAMPAIGN_KEY, METRIC_SUM, RATE
from adledger.settings import DEFAULT_SETTINGS, Settings


def slot_mix(feed_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return monthly spend and performance per source and ``slot`` (device or placement)."""
    slot = coalesce(normalize_text("slot"), lit("unknown"))
    slot_totals = (
        newest_rows(
            drop_null_dates(feed_rows).withColumn("slot", slot), [*ADS.key, "slot"]
        )
        .withColumn("cost_rub", cost_in_roubles(settings))
        .groupBy(month_start("date").alias("month"), "source", "slot")
        .agg(*ad_totals("clicks", "cost_rub", "conversions"))
    )
    month_total = F.sum("cost_rub").over(Window.partitionBy("month", "source"))
    return slot_totals.withColumns(
        {
            "cost_share": safe_divide("cost_rub", month_total),
            "cpa": safe_divide("cost_rub", "conversions"),
        }
    )


def spend_at_daily_rates(
    usd_feed_rows: DataFrame, rates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each campaign's daily USD spend to roubles at both the as-of and the fixed rate.

    Dates before the first published exchange rate fall back to the fixed rate.
    """
    spend = (
        newest_rows(usd_feed_rows)
        .groupBy("date", *CAMPAIGN_KEY)
        .agg(F.sum("cost").cast(METRIC_SUM).alias("cost_usd"))
    )
    published_rates = rates.dropna()
    # Dates after the last published rate use that rate.
    last_rate_date = published_rates.select(F.max("rate_date")).scalar()
    lookup_date = when(col("date") > last_rate_date, last_rate_date).otherwise(
        col("date")
    )
    fixed_rate = lit(settings.rub_per_usd)
    rate = coalesce("rub_per_usd", fixed_rate).cast(RATE)
    return (
        spend.withColumn("day", lookup_date)
        .join(_rate_calendar(published_rates), "day", "left")
        .select(
            *spend.columns,
            "rate_date",
            rate.alias("rate"),
            round_money(col("cost_usd") * rate).alias("cost_rub"),
            round_money(col("cost_usd") * fixed_rate).alias("cost_rub_fixed"),
        )
    )


def _rate_calendar(published_rates: DataFrame) -> DataFrame:
    """Forward-fill rates to one row per ``day``, which makes the as-of lookup an equi-join.

    There is at most one rate per calendar day, so an unpartitioned window is safe.
    """
    next_rate_date = lead("rate_date").over(Window.orderBy("rate_date"))
    valid_to = coalesce(date_sub(next_rate_date, 1), "rate_date")
    return published_rates.withColumn("last_day", valid_to).select(
        explode(sequence("rate_date", "last_day")).alias("day"),
        "rate_date",
        "rub_per_usd",
    )
