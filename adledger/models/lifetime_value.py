"""Customer lifetime value from a recency-frequency migration model.

Time is divided into 30-day periods. A customer's state is the number of periods with an order
(frequency) and the number of periods since the last one (recency). The probability of ordering in
the next period is estimated per state, and the resulting Markov chain is solved exactly; see
Pfeifer and Carraway, "Modeling Customer Relationships as Markov Chains" (2000).

One model covers all customers. The purchase hazard scales with a fitted power of orders per period,
and customer spend is shrunk towards a global prior whose weight falls as their order count grows.
Shared accounts and dealers therefore need no special handling.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    floor,
    get,
    greatest,
    isnull,
    lead,
    lit,
    log,
    log2,
    percentile_approx,
    row_number,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from adledger.customers.history import build_customer_daily_history
from adledger.functions.money import safe_divide
from adledger.operators.frames import create_small_dataframe
from adledger.schemas import DOUBLE, INT, MONEY_SUM, schema
from adledger.scratch import materialize

PERIOD_DAYS = 30

# Weight of the prior on spend per period, as an equivalent number of a customer's own orders.
_PRIOR_ORDERS = 2


def estimate_lifetime_values(
    orders: DataFrame, as_of: date, annual_discount: float = 0.1
) -> DataFrame:
    """Summarize each customer's history up to ``as_of`` and estimate their future revenue.

    ``expected_revenue_90d`` is not discounted, so it can be backtested against actual revenue.
    ``lifetime_value`` is all future revenue, discounted to ``as_of``.
    """
    if annual_discount <= 0:
        raise ValueError(
            "without a discount, revenue that never ends has no finite value"
        )
    periods = materialize(_active_periods(orders, as_of), "active-periods")
    intervals = _count_purchase_intervals(periods)
    probs = _estimate_repurchase_probabilities(intervals)
    discount = (1 + annual_discount) ** (-PERIOD_DAYS / 365)
    expected_90d = np.dstack(
        [_expected_active_periods(chain, 90 // PERIOD_DAYS) for chain in probs]
    )
    expected_lifetime = np.dstack(
        [_discounted_active_periods(chain, discount) for chain in probs]
    )
    # Most customers are in a few states, so a shuffle by state would be heavily skewed.
    # Broadcast the states instead, excluding the many empty ones that an old outlier date adds.
    occupied_states = {
        (loyalty, duration)
        for _, loyalty, duration, started, completed in intervals
        if started > completed
    }
    states = create_small_dataframe(
        orders.sparkSession,
        (
            (*state, expected_90d[state], expected_lifetime[state])
            for state in occupied_states
        ),
        schema(
            loyalty=INT, periods_ago=INT, soon=ArrayType(DOUBLE), ever=ArrayType(DOUBLE)
        ),
    )
    # The geometric mean of orders per period is robust to a few high-volume accounts.
    avg_order_value = safe_divide(F.sum("revenue"), F.sum("order_rows"))
    (prior_spend,) = periods.agg(
        zeroifnull(avg_order_value * exp(avg(log("order_rows"))))
    ).first()
    weight = col("past_orders") / (col("past_orders") + _PRIOR_ORDERS)
    spend = (
        weight * safe_divide("past_revenue", "active_periods")
        + (1 - weight) * prior_spend
    )
    spend = greatest(spend, lit(0.0))
    return (
        periods.filter(isnull("returned_after"))
        .join(broadcast(states), ["loyalty", "periods_ago"])
        .select(
            "customer_id",
            "first_source",
            safe_divide("past_orders", "active_periods").alias("orders_per_period"),
            "active_periods",
            col("periods_ago").alias("idle_periods"),
            "past_revenue",
            (spend * _interpolate_by_pace("soon")).alias("expected_revenue_90d"),
            (spend * _interpolate_by_pace("ever")).alias("lifetime_value"),
        )
    )


def compute_max_acquisition_costs(
    lifetime_values: DataFrame, margin_percent: int = 30
) -> DataFrame:
    """Compute mean past and future customer revenue, and their margin, per acquisition channel.

    That margin is the channel's break-even customer acquisition cost. All customers are included,
    so a single dealer can inflate the mean; compare with ``median_value`` to detect this.
    """
    past_revenue = col("past_revenue").cast(DOUBLE)
    channels = lifetime_values.groupBy("first_source").agg(
        count("*").alias("customers"),
        avg(past_revenue).alias("past_value"),
        avg("lifetime_value").alias("future_value"),
        percentile_approx(past_revenue + col("lifetime_value"), 0.5).alias(
            "median_value"
        ),
    )
    total_value = col("past_value") + col("future_value")
    return channels.withColumn(
        "max_acquisition_cost", total_value * margin_percent / 100
    )


def _active_periods(orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per customer and active period, with running totals and the gap to the next.

    ``pace`` is the base-2 logarithm of the orders per active period.
    """
    periods_ago = floor(datediff(lit(as_of), "order_date") / PERIOD_DAYS).cast(INT)
    customer_window = Window.partitionBy("customer_id").orderBy(desc("periods_ago"))
    return (
        build_customer_daily_history(orders.filter(col("order_date") <= as_of))
        .groupBy("customer_id", "first_source", periods_ago.alias("periods_ago"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("order_rows").alias("order_rows"))
        .withColumns(
            {
                "active_periods": row_number().over(customer_window),
                "past_orders": F.sum("order_rows").over(customer_window),
                "past_revenue": F.sum("revenue").over(customer_window).cast(MONEY_SUM),
                "returned_after": col("periods_ago")
                - lead("periods_ago").over(customer_window),
            }
        )
        .withColumn("loyalty", col("active_periods") - 1)
        .withColumn("pace", log2(safe_divide("past_orders", "active_periods")))
    )


def _interpolate_by_pace(array_col: str) -> Column:
    """Linearly interpolate ``array_col`` at ``pace``; the chain is only solved at integer paces."""
    lower_index = floor("pace").cast(INT)
    lower = get(array_col, lower_index)
    upper = get(array_col, lower_index + 1)
    return lower + (col("pace") - lower_index) * (upper - lower)


def _count_purchase_intervals(periods: DataFrame) -> list[Row]:
    """Count started and completed purchase intervals by rounded pace, loyalty and duration.

    Each customer has one open interval, whose loyalty and duration are their current state.
    """
    duration = coalesce("returned_after", "periods_ago")
    counts = (count("*"), count("returned_after"))
    return (
        periods.groupBy(F.round("pace").cast(INT), "loyalty", duration)
        .agg(*counts)
        .collect()
    )


def _estimate_repurchase_probabilities(intervals: list[Row]) -> np.ndarray:
    """Estimate the probability of ordering in the next period by pace, loyalty and idle periods.

    Uses a life table, with open intervals right-censored at their observed duration. The last row
    and column lie beyond the observed data and represent all further states.
    """
    shape = [
        max((interval[axis] for interval in intervals), default=0) + 2
        for axis in range(3)
    ]
    at_risk, events = np.zeros(shape), np.zeros(shape)
    for pace, loyalty, duration, started, completed in intervals:
        at_risk[pace, loyalty, :duration] += started
        events[pace, loyalty, duration - 1] += completed
    baseline = _smooth_hazard_rates(events.sum(axis=0), at_risk.sum(axis=0))
    paces = np.arange(shape[0]).reshape(-1, 1, 1)
    mean_pace = (paces * at_risk).sum() / max(at_risk.sum(), 1)

    def log_likelihood(probs: np.ndarray) -> float:
        probs = probs.clip(1e-12, 1 - 1e-12)
        return (events * np.log(probs) + (at_risk - events) * np.log1p(-probs)).sum()

    hazard_ratios = (
        2 ** (exponent * (paces - mean_pace)) for exponent in np.linspace(0, 1, 101)
    )
    return max(
        (1 - (1 - baseline) ** ratio for ratio in hazard_ratios), key=log_likelihood
    )


def _smooth_hazard_rates(events: np.ndarray, at_risk: np.ndarray) -> np.ndarray:
    """Shrink sparse hazard estimates towards the previous idle period and loyalty level."""
    hazards = np.zeros_like(at_risk)
    prior = np.zeros_like(at_risk[0])
    previous_rate = 0.0
    for recency, (n_events, n_at_risk) in enumerate(
        zip(events.sum(axis=0), at_risk.sum(axis=0))
    ):
        prior[recency] = previous_rate = (n_events + previous_rate) / (n_at_risk + 1)
    for loyalty in range(len(hazards)):
        hazards[loyalty] = prior = (events[loyalty] + prior) / (at_risk[loyalty] + 1)
    return hazards


def _expected_active_periods(probs: np.ndarray, horizon: int) -> np.ndarray:
    """Return each state's expected number of active periods over the next ``horizon`` periods."""
    expected = np.zeros_like(probs)
    for _ in range(horizon):
        next_values = np.pad(expected, (0, 1), mode="edge")
        expected = (
            probs * (1 + next_values[1:, :1]) + (1 - probs) * next_values[:-1, 1:]
        )
    return expected


def _discounted_active_periods(probs: np.ndarray, discount: float) -> np.ndarray:
    """Return each state's expected discounted number of active periods over an infinite horizon.

    This is the expected discount factor at the next order, times the value of that period and all
    later ones. The last idle period and loyalty level repeat forever, so each is a geometric series.
    """
    next_order_discount = discount * probs
    next_order_discount[:, -1] /= 1 - discount * (1 - probs[:, -1])
    for recency in reversed(range(probs.shape[1] - 1)):
        next_order_discount[:, recency] += (
            discount * (1 - probs[:, recency]) * next_order_discount[:, recency + 1]
        )
    expected = np.zeros_like(probs)
    continuation_value = 1 / (1 - next_order_discount[-1, 0])
    for loyalty in reversed(range(len(probs))):
        expected[loyalty] = next_order_discount[loyalty] * continuation_value
        continuation_value = 1 + expected[loyalty, 0]
    return expected
