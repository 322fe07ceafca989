"""Recency, frequency and monetary (RFM) scores."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit

from adledger.customers.history import profiles
from adledger.operators.ordering import with_running_total
from adledger.schemas import INT, MONEY_SUM
from adledger.scratch import materialize

# Values have two decimal places, so a bucket this wide holds at most 100,000 distinct values.
_RANGE_WIDTH = 1000


def compute_rfm_scores(orders: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to ``levels`` by the share of customers ranking strictly lower.

    To avoid ranking every customer, exact quantile thresholds are computed from a histogram
    and compared with each customer's metrics.
    """
    profiles_df = materialize(profiles(orders, as_of), "customer-profiles")
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    thresholds = _compute_score_thresholds(profiles_df, metrics, levels)
    return profiles_df.withColumns(
        {
            name: sum(
                ((metric > lit(threshold)).cast(INT) for threshold in thresholds[name]),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def _compute_score_thresholds(
    profiles_df: DataFrame, metrics: dict[str, Column], levels: int
) -> dict[str, list[Decimal]]:
    """Return the ``levels - 1`` quantile thresholds per score. Each one exceeded adds a point."""
    histogram_df = (
        profiles_df.select(
            *(metric.cast(MONEY_SUM).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    bucket = floor(col("value") / _RANGE_WIDTH)
    scaled_rank = col("level") * col("total")
    running_total = col("running")
    is_threshold = (running_total * levels >= scaled_rank) & (
        (running_total - col("count")) * levels < scaled_rank
    )
    threshold_rows = (
        with_running_total(histogram_df, ["score"], "value", bucket, "count")
        .withColumn("level", explode(lit(list(range(1, levels)))))
        .filter(is_threshold)
        .collect()
    )
    return {
        name: [row.value for row in threshold_rows if row.score == name]
        for name in metrics
    }
