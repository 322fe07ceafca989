"""Distinct customer estimates for any period, from one HyperLogLog sketch per day and channel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from adledger.customers.history import known_orders
from adledger.functions.dates import period_starts
from adledger.functions.tags import is_paid
from adledger.operators.frames import union_all
from adledger.operators.series import calendar_window, date_spine
from adledger.settings import DEFAULT_SETTINGS, Settings

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
_LG_CONFIG_K = 14


def daily_sketches(orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of customer IDs per ``date`` and ``utm_source``."""
    # Hash first so that empty-string IDs are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _LG_CONFIG_K)
    return (
        known_orders(orders)
        .groupBy(col("order_date").alias("date"), "utm_source")
        .agg(sketch.alias("sketch"))
    )


def store_daily_sketches(orders: DataFrame, path: str) -> DataFrame:
    """Append daily sketches of ``orders`` to ``path`` and return all sketches stored there.

    A sketch union counts each customer once, so late-arriving orders can simply be appended, and
    reprocessing the same orders does not double count.
    """
    sketches = daily_sketches(orders)
    sketches.write.parquet(path, mode="append")
    return orders.sparkSession.read.schema(sketches.schema).parquet(path)


def customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per channel by week, month and overall (the ``all`` grain)."""
    return (
        sketches.select("*", inline(period_starts("date", ["week", "month", "all"])))
        .groupBy("grain", "period_start", "utm_source")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def trailing_customers(
    sketches: DataFrame,
    start: date,
    end: date,
    window_days: int = 30,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate distinct customers in each date's trailing window, per paid channel and ``all``."""
    spine_df = date_spine(sketches.sparkSession, start, end).withColumn(
        "channel", explode(lit([*settings.paid_channels, "all"]))
    )
    paid_channel = when(is_paid(settings), col("utm_source"))
    channels = array_compact(array(paid_channel, lit("all")))
    in_range = col("date").between(start - timedelta(days=window_days - 1), end)
    trailing_sketch = hll_union_agg("sketch").over(
        calendar_window(["channel"], 1 - window_days, 0)
    )
    return (
        union_all(
            [
                spine_df,
                sketches.filter(in_range).withColumn("channel", explode(channels)),
            ]
        )
        .groupBy("date", "channel")
        .agg(when(count("sketch") > 0, hll_union_agg("sketch")).alias("sketch"))
        .select(
            "date",
            "channel",
            hll_sketch_estimate(trailing_sketch).alias("active_customers"),
        )
        .filter(col("date") >= start)
    )
