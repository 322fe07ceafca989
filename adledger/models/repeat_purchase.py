"""Repeat purchase propensity model."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    ln,
    log1p,
    when,
)

from adledger.customers.history import known_orders
from adledger.schemas import DOUBLE
from adledger.scratch import materialize

_FEATURE_COLUMNS = ("past_orders", "recent_orders", "idle_days", "span_days")


def predict_repeat_purchases(
    orders: DataFrame, start: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each existing customer's order probability in the ``horizon_days`` from ``start``.

    Trains a logistic regression on the last complete horizon, with features as of its beginning
    and a label for whether the customer ordered during it. Orders from ``start`` on are excluded.
    """
    history = known_orders(orders).filter(col("order_date") < start)
    # Collapse customers with identical features and label into one weighted training example.
    examples = (
        _build_customer_snapshot(
            history, start - timedelta(days=horizon_days), horizon_days
        )
        .groupBy(*_FEATURE_COLUMNS, col("ordered_later").cast(DOUBLE).alias("label"))
        .agg(count("*").alias("weight"))
    )
    log_odds = _fit_log_odds(materialize(examples, "repeat-examples"))
    score = (1 / (1 + exp(-log_odds))).alias("score")
    return _build_customer_snapshot(history, start, horizon_days).select(
        "customer_id", "past_orders", score
    )


def _build_customer_snapshot(
    orders: DataFrame, cutoff: date, recent_days: int
) -> DataFrame:
    """Build customer features from orders before ``cutoff``, plus the ``ordered_later`` label."""
    age = when(col("order_date") < cutoff, datediff(lit(cutoff), "order_date"))
    customers = orders.groupBy("customer_id").agg(
        count(age).alias("past_orders"),
        count_if(age <= recent_days).alias("recent_orders"),
        F.min(age).alias("idle_days"),
        (F.max(age) - F.min(age)).alias("span_days"),
        bool_or(age.isNull()).alias("ordered_later"),
    )
    return customers.filter(col("past_orders") > 0)


def _features() -> list[Column]:
    is_repeat_customer = (col("span_days") > 0).cast(DOUBLE)
    return [*map(log1p, _FEATURE_COLUMNS), col("idle_days") / 365, is_repeat_customer]


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression, so scoring needs no vectors."""
    label_counts = dict(examples.groupBy("label").sum("weight").collect())
    if len(label_counts) < 2:
        # Fitting requires both classes; fall back to Laplace-smoothed odds.
        return ln(lit((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)))
    training_data = examples.withColumn("features", array_to_vector(array(_features())))
    # With so few features, this estimator's IRLS solver needs far fewer passes than gradient methods.
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-4
    )
    model = estimator.fit(training_data)
    terms = (
        feature * float(weight)
        for feature, weight in zip(_features(), model.coefficients)
    )
    return sum(terms, lit(model.intercept))
