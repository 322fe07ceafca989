"""Adstock (advertising carryover) and media mix modeling of its effect on revenue."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, when, zeroifnull

from adledger.feeds import FEEDS
from adledger.operators.frames import create_small_dataframe, union_all
from adledger.operators.series import compute_adstock
from adledger.plans.ads import ad_totals, drop_null_dates
from adledger.schemas import CAMPAIGN_KEY, DOUBLE, STRING, schema

_WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Costs have six decimal places, so smaller adstock values are reported as zero.
_MIN_ADSTOCK = 0.000001


def campaign_adstock(ads: DataFrame, decay: float = 0.5) -> DataFrame:
    """Return positive spend and decayed ``adstock`` for every day in each campaign's date range."""
    daily_spend = (
        drop_null_dates(ads)
        .withColumn("cost_rub", greatest("cost_rub", lit(0)))
        .groupBy(*CAMPAIGN_KEY, "date")
        .agg(*ad_totals("cost_rub"))
    )
    raw_adstock = col("stock")
    adstock = when(raw_adstock < _MIN_ADSTOCK, 0.0).otherwise(raw_adstock)
    return (
        compute_adstock(daily_spend, CAMPAIGN_KEY, "cost_rub", decay)
        .withColumn("adstock", adstock)
        .drop(raw_adstock)
    )


def fit_media_mix(
    ads: DataFrame, orders: DataFrame, start: date, end: date, decay: float = 0.5
) -> DataFrame:
    """Regress daily revenue on each source's adstock, a linear trend and the day of the week.

    A source's coefficient is the revenue associated with one more rouble of adstock. The model
    does not use tags, so it is an independent check on the mart's attribution.
    """
    sources = [feed.source for feed in FEEDS]
    amounts = union_all(
        [
            ads.select(
                "date", col("source").alias("series"), col("cost_rub").alias("amount")
            ),
            orders.select("order_date", lit("revenue"), "order_amount_rub").toDF(
                "date", "series", "amount"
            ),
        ]
    )
    totals = _daily_totals(amounts, [*sources, "revenue"], start, end)
    adstock, revenue = totals[:, :-1], totals[:, -1]
    for day in range(1, len(adstock)):
        adstock[day] += decay * adstock[day - 1]
    trend = np.arange(len(totals))
    design_matrix = np.column_stack(
        [adstock, trend, np.eye(7)[(start.weekday() + trend) % 7]]
    )
    # Normalize columns so the solver does not treat the much smaller weekday indicators as noise.
    scale = np.linalg.norm(design_matrix, axis=0).clip(min=1)
    coefficients = (
        np.linalg.lstsq(design_matrix / scale, revenue, rcond=None)[0] / scale
    )
    return create_small_dataframe(
        ads.sparkSession,
        zip([*sources, "trend", *_WEEKDAYS], coefficients.tolist()),
        schema(term=STRING, coefficient=DOUBLE),
    )


def _daily_totals(
    amounts: DataFrame, series: list[str], start: date, end: date
) -> np.ndarray:
    """Return totals with one row per day from ``start`` to ``end`` and one column per series."""
    sums = (
        amounts.filter(col("date").between(start, end))
        .groupBy(datediff("date", lit(start)), "series")
        .agg(zeroifnull(F.sum("amount")).cast(DOUBLE))
    )
    totals = np.zeros(((end - start).days + 1, len(series)))
    for day, name, total in sums.collect():
        totals[day, series.index(name)] = total
    return totals
