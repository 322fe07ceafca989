"""Estimate incremental revenue per campaign, as opposed to revenue attributed by UTM tags.

Demand is a confounder: spend follows it, so revenue would rise with spend even if ads had no
effect. Each paid channel and product line is therefore modeled as a daily series with
month-by-weekday fixed effects, using the product line's unpaid revenue as a proxy for daily
demand. Residual revenue is regressed on the adstock of the series' campaigns, each with its own
slope, shrunk towards the series-level slope (see :mod:`adledger.models.random_slopes`).

This is an observational estimate. It does not control for channel-specific demand that affects
both spend and sales.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from adledger.feeds import feed_channel
from adledger.functions.dates import is_in_date_range
from adledger.functions.money import safe_divide
from adledger.functions.tags import is_paid, product_line
from adledger.models import random_slopes
from adledger.models.random_slopes import Fit, fit_series
from adledger.operators.groups import with_group_sums
from adledger.plans.ads import ad_sums
from adledger.schemas import CAMPAIGN_KEY, DOUBLE, METRIC_SUM, STRING, schema
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sinks.table import distinct_dates

# Pickle these modules by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(random_slopes)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAMPAIGNS_PER_TASK = 5000

_SERIES_KEY = ["channel", "line"]

# Fallback product line for ads and orders that match no rule.
_OTHER_LINE = "other"

# Z-scores for the point estimate and its 95% confidence bounds.
_ESTIMATE_Z_SCORES = {
    "incremental_revenue": 0,
    "incremental_low": -1.96,
    "incremental_high": 1.96,
}

_SUMS_SCHEMA = "channel string, line string, sums array<double>"
_FITS_SCHEMA = "channel string, line string, fit binary"
_ATTRIBUTION_SCHEMA = schema(
    **dict.fromkeys((*_SERIES_KEY, *CAMPAIGN_KEY), STRING),
    cost_rub=METRIC_SUM,
    **dict.fromkeys((*_ESTIMATE_Z_SCORES, "sold"), DOUBLE),
)


def incremental_revenue(
    ads: DataFrame,
    orders: DataFrame,
    start: date = date.min,
    end: date = date.max,
    decay: float = 0.5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each campaign's spend and estimated incremental revenue from ``start`` to ``end``.

    ``incremental_low`` and ``incremental_high`` are 95% confidence bounds. Campaign estimates are
    non-negative, and each series' total is capped at its actual revenue. If spend varies too
    little to identify an effect, the estimate is 0 and the bounds span that whole range. Days
    before a channel's first spend or after its last are excluded from the fit, because their
    spend is unknown rather than zero.
    """
    tag = col("utm_campaign")
    line = when(tag.isin(*settings.tags), tag).otherwise(_OTHER_LINE)
    spend = materialize(
        ads.filter(is_in_date_range("date", start, end) & (col("cost_rub") > 0))
        .groupBy(
            *CAMPAIGN_KEY, feed_channel().alias("channel"), line.alias("line"), "date"
        )
        .agg(*ad_sums("cost_rub"))
        .groupBy(*CAMPAIGN_KEY, *_SERIES_KEY)
        .agg(*ad_sums("cost_rub"), _collect_daily_amounts("cost_rub").alias("costs")),
        "line-spend",
    )
    orders = orders.filter(is_in_date_range("order_date", start, end))
    sales = materialize(_daily_revenue(orders, settings), "line-revenue")
    spend_dates = spend.select("channel", explode("costs.date").alias("date"))
    days = distinct_dates(
        spend_dates.select("date").union(sales.select(explode("revenue.date")))
    )
    calendar = _Calendar(np.array(sorted(days), "datetime64[D]"), decay)

    num_shards = math.ceil(spend.count() / CAMPAIGNS_PER_TASK) or 1
    sharded_spend = spend.withColumn("shard", pmod(F.hash(*CAMPAIGN_KEY), num_shards))
    spans = spend_dates.groupBy("channel").agg(
        array(F.min("date"), F.max("date")).alias("span")
    )
    unpaid_sales = sales.filter(isnull("channel")).select(
        "line", col("revenue").alias("demand")
    )
    fits = (
        sharded_spend.groupBy(*_SERIES_KEY, "shard")
        .applyInArrow(lambda campaigns: calendar.sum_products(campaigns), _SUMS_SCHEMA)
        .groupBy(*_SERIES_KEY)
        .applyInArrow(_sum_batches, _SUMS_SCHEMA)
        .join(spans, "channel")
        .join(sales, _SERIES_KEY, "left")
        .join(unpaid_sales, "line", "left")
        .groupBy(*_SERIES_KEY)
        .applyInArrow(lambda series: calendar.fit(series), _FITS_SCHEMA)
    )
    fits = materialize(fits, "fits").withColumn(
        "shard", explode(lit(list(range(num_shards))))
    )
    attribution = (
        sharded_spend.groupBy(*_SERIES_KEY, "shard")
        .cogroup(fits.groupBy(*_SERIES_KEY, "shard"))
        .applyInArrow(
            lambda campaigns, fit: calendar.credit(campaigns, fit), _ATTRIBUTION_SCHEMA
        )
    )
    return _aggregate_by_campaign(materialize(attribution, "credits"))


def _collect_daily_amounts(amount: str) -> Column:
    """Collect a group's daily amounts into an array, bounded in size by the number of days."""
    return collect_list(struct("date", zeroifnull(amount).cast(DOUBLE).alias("amount")))


def _daily_revenue(orders: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate daily ``revenue`` by product line and channel; unpaid orders get a null channel."""
    return (
        orders.groupBy(
            when(is_paid(settings), col("utm_source")).alias("channel"),
            coalesce(product_line(settings), lit(_OTHER_LINE)).alias("line"),
            col("order_date").alias("date"),
        )
        .agg(F.sum("order_amount_rub").alias("revenue"))
        .groupBy(*_SERIES_KEY)
        .agg(_collect_daily_amounts("revenue").alias("revenue"))
    )


def _aggregate_by_campaign(attribution: DataFrame) -> DataFrame:
    """Sum estimates by campaign, scaling down series whose total exceeds their actual revenue."""
    scale = least(safe_divide("sold", "claimed"), lit(1.0))
    return (
        with_group_sums(
            attribution, _SERIES_KEY, "campaign", {"claimed": "incremental_revenue"}
        )
        .withColumns(
            {c: col(c) * scale for c in ("incremental_revenue", "incremental_low")}
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            *ad_sums("cost_rub"),
            *(F.sum(name).alias(name) for name in _ESTIMATE_Z_SCORES),
        )
        .withColumn("incremental_roas", safe_divide("incremental_revenue", "cost_rub"))
    )


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
    yield batch.select(_SERIES_KEY)[:1].append_column("sums", pa.array([total]))


@dataclass(frozen=True)
class _Calendar:
    """An index of days with spend or orders, and the executor-side matrix operations over it."""

    days: np.ndarray
    decay: float

    def sum_products(self, campaigns: pa.Table) -> pa.Table:
        """Return a shard's daily cost totals followed by the flattened Gram matrix of its costs."""
        costs = self._matrix(campaigns["costs"])
        sums = np.vstack([costs.sum(axis=0), costs.T @ costs]).ravel()
        return campaigns.select(_SERIES_KEY)[:1].append_column("sums", pa.array([sums]))

    def fit(self, series: pa.Table) -> pa.Table:
        """Fit the model for one series, given as a single-row table."""
        first_day, last_day = np.array(series["span"][0].as_py(), self.days.dtype)
        in_span = (first_day <= self.days) & (self.days <= last_day)
        revenue, demand = (
            self._matrix(series[name])[0, in_span] for name in ("revenue", "demand")
        )
        months = self.days.astype("datetime64[M]").astype(int)
        weekdays = self.days.astype(int) % 7
        strata = (7 * months + weekdays)[in_span]
        controls = np.column_stack([strata[:, None] == np.unique(strata), demand])
        sums = series["sums"][0].values.to_numpy().reshape(-1, len(self.days))
        fit = fit_series(
            sums[1:], sums[0], self._carry()[:, in_span], revenue, controls
        )
        return series.select(_SERIES_KEY).append_column(
            "fit", pa.array([fit.to_bytes()])
        )

    def credit(self, campaigns: pa.Table, fits: pa.Table) -> pa.Table:
        """Estimate incremental revenue and confidence bounds per campaign in a series shard."""
        fit = Fit.from_bytes(fits["fit"][0].as_py())
        costs = self._matrix(campaigns["costs"])
        slopes, std_errors = fit.returns(costs)
        adstock = costs @ self._carry().sum(axis=1)
        revenue_cap = max(float(fit.revenue), 0.0)
        attribution = campaigns.select([*_SERIES_KEY, *CAMPAIGN_KEY, "cost_rub"])
        for name, z_score in _ESTIMATE_Z_SCORES.items():
            estimates = adstock * (slopes + z_score * std_errors if z_score else slopes)
            attribution = attribution.append_column(
                name, pa.array(estimates.clip(0, revenue_cap))
            )
        return attribution.append_column(
            "sold", pa.array(np.full(len(costs), revenue_cap))
        )

    def _carry(self) -> np.ndarray:
        lag_days = (self.days - self.days[:, None]).astype(int)
        return (lag_days >= 0) * self.decay ** lag_days.clip(min=0)

    def _matrix(self, lists: pa.ChunkedArray) -> np.ndarray:
        lists = lists.combine_chunks()
        dates, amounts = (
            part.to_numpy(zero_copy_only=False) for part in lists.flatten().flatten()
        )
        matrix = np.zeros((len(lists), len(self.days)))
        matrix[
            pc.list_parent_indices(lists).to_numpy(), self.days.searchsorted(dates)
        ] = amounts
        return matrix
