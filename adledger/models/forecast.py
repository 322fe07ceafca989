"""Daily revenue forecasts for each paid channel and campaign tag."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    greatest,
    lit,
    weekday,
    when,
    zeroifnull,
)

from adledger.functions.money import safe_divide
from adledger.plans.sales import JOIN_KEY, TAG_PAIR, tag_calendar, tag_revenue
from adledger.schemas import DOUBLE
from adledger.settings import DEFAULT_SETTINGS, Settings


def revenue_forecast(
    orders: DataFrame,
    start: date,
    horizon_days: int = 28,
    half_life_days: float = 14.0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a ``forecast`` for ``horizon_days`` days from ``start``, based on earlier orders.

    Each forecast is the series level times a weekday seasonality factor. Seasonality is pooled
    across all series, since a single series is too noisy. The level is the series' recent revenue
    relative to that seasonality, exponentially weighted with a half-life of ``half_life_days``.
    """
    history = orders.filter(col("order_date") < start)
    first_day = history.agg(F.min("order_date")).first()[0] or start
    last_day = start + timedelta(days=horizon_days - 1)
    is_past = col("date") < start
    weight = when(is_past, F.pow(0.5, datediff(lit(start), "date") / half_life_days))
    series_window = Window.partitionBy(*TAG_PAIR)
    level = safe_divide(
        *(
            F.sum(weight * col(name)).over(series_window)
            for name in ("revenue", "pattern")
        )
    )
    return (
        tag_calendar(orders.sparkSession, first_day, last_day, settings)
        .join(tag_revenue(history, settings), list(JOIN_KEY), "left")
        .withColumn("revenue", when(is_past, zeroifnull("revenue").cast(DOUBLE)))
        .withColumn("pattern", avg("revenue").over(Window.partitionBy(weekday("date"))))
        .select(*JOIN_KEY, greatest(level * col("pattern"), lit(0.0)).alias("forecast"))
        .filter(~is_past)
    )
