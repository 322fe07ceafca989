"""Campaign response curves (clicks versus daily spend) and budget optimization."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from adledger.plans.ads import aggregate_campaign_days, drop_null_dates
from adledger.schemas import CAMPAIGN_KEY, DOUBLE
from adledger.scratch import materialize

# Curves with elasticity outside these bounds are too flat or too linear to optimize reliably.
_ELASTICITY_BOUNDS = (0.05, 0.95)

# Each search pass evaluates this many marginal returns and narrows the range to one grid interval.
_GRID_POINTS_PER_PASS = 129
_SEARCH_PASSES = 4


def response_curves(ads: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit ``ln(clicks) = intercept + elasticity * ln(cost)`` to each campaign's daily totals.

    Uses only days with positive cost and clicks, and only campaigns whose cost varies. The fits
    use built-in aggregates, so a campaign's rows are never collected in one place.
    """
    y, x = ln("clicks"), ln("cost_rub")
    return (
        aggregate_campaign_days(drop_null_dates(ads))
        .filter((col("cost_rub") > 0) & (col("clicks") > 0))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            count("*").alias("days"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("elasticity"),
            when(F.min("clicks") < F.max("clicks"), regr_r2(y, x)).alias("r_squared"),
            avg(col("cost_rub").cast(DOUBLE)).alias("current_cost"),
            (F.min("cost_rub") < F.max("cost_rub")).alias("cost_varies"),
        )
        .filter((col("days") >= min_days) & col("cost_varies"))
        .drop("cost_varies")
    )


def reallocate_budget(curves: DataFrame, max_factor: float = 2.0) -> DataFrame:
    """Reallocate the current total daily spend across campaigns to maximize clicks.

    No campaign's cost is multiplied or divided by more than ``max_factor``. The curves are
    concave, so at the optimum all campaigns inside their bounds have the same marginal return.
    A grid search finds that value, and each campaign's cost is derived from it.
    """
    valid_curves = curves.filter(col("elasticity").between(*_ELASTICITY_BOUNDS))
    campaigns = materialize(valid_curves, "response-curves")
    cost = _cost_at_log_return(
        lit(_solve_equilibrium_log_return(campaigns, max_factor)), max_factor
    )
    clicks = exp("intercept") * F.pow(cost, col("elasticity"))
    return campaigns.select(
        *CAMPAIGN_KEY,
        "current_cost",
        cost.alias("proposed_cost"),
        clicks.alias("expected_clicks")
    )


def _log_marginal_return(cost: Column) -> Column:
    """Return the log of marginal clicks per rouble at the given daily cost."""
    return col("intercept") + ln("elasticity") + (col("elasticity") - 1) * ln(cost)


def _cost_at_log_return(log_return: Column, max_factor: float) -> Column:
    """Invert :func:`_log_marginal_return` and clamp the cost to the campaign's bounds."""
    unclamped = exp(
        (col("intercept") + ln("elasticity") - log_return) / (1 - col("elasticity"))
    )
    current_cost = col("current_cost")
    return least(
        greatest(unclamped, current_cost / max_factor), current_cost * max_factor
    )


def _solve_equilibrium_log_return(campaigns: DataFrame, max_factor: float) -> float:
    current_cost = col("current_cost")
    budget, high, low = campaigns.agg(
        F.sum(current_cost),
        F.max(_log_marginal_return(current_cost / max_factor)),
        F.min(_log_marginal_return(current_cost * max_factor)),
    ).first()
    if budget is None:
        return 0.0
    trial_indices = sequence(lit(0), lit(_GRID_POINTS_PER_PASS - 1))
    trials = campaigns.withColumn("trial", explode(trial_indices))
    for _ in range(_SEARCH_PASSES):
        # Descending marginal returns give ascending total costs, as searchsorted requires.
        log_returns, step = np.linspace(high, low, _GRID_POINTS_PER_PASS, retstep=True)
        cost = _cost_at_log_return(col("trial") * float(step) + float(high), max_factor)
        totals = [
            total
            for _, total in sorted(trials.groupBy("trial").agg(F.sum(cost)).collect())
        ]
        upper_idx = int(
            np.clip(np.searchsorted(totals, budget), 1, _GRID_POINTS_PER_PASS - 1)
        )
        high = log_returns[upper_idx - 1]
        low = log_returns[upper_idx]
    return float(np.interp(budget, totals, log_returns))
