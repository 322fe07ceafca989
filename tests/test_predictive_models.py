"""Predictive model tests: holdout accuracy, data leakage, and valid output on edge-case rows."""

import math
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adledger import DataFolder
from adledger.models import (
    ad_tags,
    conversions,
    forecast,
    incrementality,
    lifetime_value,
    queries,
    repeat_purchase,
    segments,
)
from adledger.schemas import ADS, CAMPAIGN_RULES, ORDERS
from adledger.settings import AS_OF, HISTORY_START
from tests.building import ad, frame, june, order
from tests.comparing import assert_rows, fetch_records

on_larger_tables = pytest.mark.parametrize(
    "data_dir", ["medium", "large"], indirect=True
)


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank()[labels]
    n_pos = sum(labels)
    return (ranks.sum() - n_pos * (n_pos + 1) / 2) / n_pos / (len(labels) - n_pos)


@on_larger_tables
def test_conversion_model_beats_global_rate_baseline(spark, data_dir):
    (overall,) = fetch_records(
        "SELECT sum(conversions) / sum(clicks) AS rate FROM ads "
        "WHERE clicks > 0 AND conversions IS NOT NULL AND date < DATE '2025-06-11'",
        data_dir,
    )
    rows = (
        queries.predict_conversions(spark, data_dir)
        .dropna(subset="conversions")
        .collect()
    )
    error = sum(abs(row.predicted - float(row.conversions)) for row in rows)
    baseline_error = sum(
        abs(row.clicks * overall.rate - float(row.conversions)) for row in rows
    )
    assert len(rows) >= 500 and error <= 0.75 * baseline_error


@on_larger_tables
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    sql = "SELECT date, utm_source, utm_campaign, sum(revenue) AS total FROM sales GROUP BY ALL"
    actual = defaultdict(
        float, {row[:3]: float(row.total or 0) for row in fetch_records(sql, data_dir)}
    )
    rows = queries.forecast_revenue(spark, data_dir).collect()
    error = 0.0
    baseline_error = 0.0
    for day, *series, predicted in rows:
        baseline_date = day - timedelta(weeks=(day.day + 6) // 7)
        error += abs(predicted - actual[day, *series])
        baseline_error += abs(actual[baseline_date, *series] - actual[day, *series])
    assert len(rows) == 28 * 9 and error < 0.9 * baseline_error


def test_nowcast_corrects_for_late_arriving_orders(spark, large_dir):
    (actual,) = fetch_records(
        "SELECT sum(order_amount_rub) AS revenue FROM crm_orders_data "
        "WHERE order_date BETWEEN DATE '2025-03-04' AND DATE '2025-03-31'",
        large_dir,
    )
    nowcast_df = queries.revenue_nowcast(spark, large_dir, date(2025, 3, 31))
    observed, predicted = nowcast_df.agg(
        F.sum("revenue_so_far"), F.sum("expected_revenue")
    ).first()
    assert predicted - float(observed) == pytest.approx(
        float(actual.revenue - observed), rel=0.2
    )


@on_larger_tables
def test_repeat_purchase_scores_are_calibrated_and_beat_recency_baseline(
    spark, data_dir
):
    customers = fetch_records(
        "SELECT customer_id, max(order_date) FILTER (order_date < DATE '2025-04-01') AS latest, "
        "bool_or(order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-29') AS returned "
        "FROM known_orders GROUP BY customer_id HAVING latest IS NOT NULL",
        data_dir,
    )
    scores_by_id = dict(
        queries.repeat_purchase_score(spark, data_dir).drop("past_orders").collect()
    )
    assert len(scores_by_id) == len(customers)
    labels = [c.returned for c in customers]
    scores = [scores_by_id[c.customer_id] for c in customers]
    recency = [customer.latest.toordinal() for customer in customers]
    assert compute_roc_auc(scores, labels) > compute_roc_auc(recency, labels)
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.02)


@on_larger_tables
def test_segments_converge_to_compact_clusters(spark, data_dir):
    customers = queries.customer_segments(spark, data_dir).toPandas()
    features = customers[["recency_days", "frequency", "monetary"]].to_numpy(float)
    points, labels = np.log1p(features.clip(min=0)), customers.segment.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


@on_larger_tables
def test_inferred_tags_are_correct_for_most_new_ad_groups(spark, data_dir):
    new_ad_groups = fetch_records(
        "SELECT source, campaign, ad_group, list(utm_campaign) "
        "FILTER (utm_campaign IN (SELECT utm_campaign FROM campaign_rules)) AS tags FROM feed_rows "
        "WHERE date IS NOT NULL AND campaign IS NOT NULL AND ad_group IS NOT NULL "
        "GROUP BY source, campaign, ad_group HAVING min(date) >= DATE '2025-03-01'",
        data_dir,
    )
    predicted = {
        row[:3]: row[3] for row in queries.infer_ad_tags(spark, data_dir).collect()
    }
    assert predicted.keys() == {row[:3] for row in new_ad_groups}
    is_correct = [predicted[row[:3]] in row.tags for row in new_ad_groups if row.tags]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.8


@on_larger_tables
def test_expected_90d_revenue_approximates_actual_revenue(spark, data_dir):
    holdout_sql = (
        "SELECT customer_id, sum(order_amount_rub) AS revenue FROM known_orders "
        "WHERE order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-29' GROUP BY ALL"
    )
    actual = {
        row.customer_id: float(row.revenue or 0)
        for row in fetch_records(holdout_sql, data_dir)
    }
    rows = queries.customer_lifetime_value(spark, data_dir, date(2025, 3, 31)).collect()
    predicted = [row.expected_revenue_90d for row in rows]
    actual_total = sum(actual.get(row.customer_id, 0) for row in rows)
    assert sum(predicted) == pytest.approx(actual_total, rel=0.2)
    assert compute_roc_auc(predicted, [row.customer_id in actual for row in rows]) > 0.8


def test_lifetime_value_of_steady_and_lapsed_customers(spark):
    steady_orders = [
        order("1", AS_OF - timedelta(30 * period), customer_id=f"steady {n}")
        for n in range(100)
        for period in range(20)
    ]
    orders = frame(
        spark, ORDERS, [*steady_orders, order("2", HISTORY_START, customer_id="lapsed")]
    )
    ltv_df = lifetime_value.estimate_lifetime_values(orders, AS_OF)
    by_id = {row.customer_id: row for row in ltv_df.collect()}
    perpetuity = 100 / (1.1 ** (30 / 365) - 1)
    assert by_id["steady 0"].expected_revenue_90d == pytest.approx(300, rel=0.01)
    assert by_id["steady 0"].lifetime_value == pytest.approx(perpetuity, rel=0.02)
    assert 0 < by_id["lapsed"].lifetime_value < 0.001 * perpetuity
    (channel,) = lifetime_value.compute_max_acquisition_costs(
        ltv_df, margin_percent=50
    ).collect()
    total_values = [
        float(row.past_revenue) + row.lifetime_value for row in by_id.values()
    ]
    assert (channel.first_source, channel.customers) == ("google", 101)
    assert channel.max_acquisition_cost == pytest.approx(np.mean(total_values) / 2)


def test_lifetime_value_grows_linearly_with_order_rate_and_includes_outliers(spark):
    regular_orders = [
        order("1", AS_OF - timedelta(n % 90), customer_id=str(n % 70))
        for n in range(200)
    ]
    dealer_orders = [
        order("2", AS_OF - timedelta(30 * period), customer_id=f"dealer {rate}")
        for rate in (28, 29, 30, 31)
        for period in range(3)
        for _ in range(rate)
    ]
    ltv_df = lifetime_value.estimate_lifetime_values(
        frame(spark, ORDERS, regular_orders + dealer_orders), AS_OF
    )
    by_rate = sorted(ltv_df.where("orders_per_period > 20").collect())
    increments = np.diff([row.lifetime_value for row in by_rate])
    assert increments[0] > 0 and increments == pytest.approx(
        [increments[0]] * 3, rel=0.01
    )
    (channel,) = lifetime_value.compute_max_acquisition_costs(ltv_df).collect()
    assert channel.customers == 74 and channel.past_value * 74 == pytest.approx(
        100 * (200 + 354)
    )
    assert channel.median_value < channel.past_value + channel.future_value


def test_lifetime_value_uses_infinite_horizon(spark):
    orders = [
        order("1", AS_OF - timedelta(30 * period), customer_id=str(n))
        for n in range(100)
        for period in range(12)
    ]
    ltv_df = lifetime_value.estimate_lifetime_values(
        frame(spark, ORDERS, orders), AS_OF, 0.001
    )
    assert ltv_df.first().lifetime_value == pytest.approx(
        100 / (1.001 ** (30 / 365) - 1)
    )


def test_exact_markov_state_values_match_value_iteration():
    order_probs = np.random.default_rng(0).uniform(0, 0.6, (4, 5))
    value = np.zeros((4, 5))
    for _ in range(500):
        for level, idle in np.ndindex(order_probs.shape):
            active_value = 1 + value[min(level + 1, 3), 0]
            idle_value = value[level, min(idle + 1, 4)]
            value[level, idle] = 0.9 * (
                idle_value + order_probs[level, idle] * (active_value - idle_value)
            )
    assert lifetime_value._discounted_active_periods(order_probs, 0.9) == pytest.approx(
        value
    )


def test_incremental_revenue_separates_campaigns_in_one_series_for_any_date_range(
    spark, monkeypatch
):
    monkeypatch.setattr(incrementality, "CAMPAIGNS_PER_TASK", 1)
    rng, ads, orders = Random(1), [], []
    returns = {"useless": 0, "good": 2, "tiny": 2}
    budgets = {"useless": 999, "good": 999, "tiny": 2}
    adstocks = dict.fromkeys(returns, 0.0)
    true_lift = dict.fromkeys(returns, 0.0)
    for day in (date(2025, 7, 1) + timedelta(n) for n in range(300)):
        for name, budget in budgets.items():
            cost = rng.randint(1, budget)
            adstocks[name] = cost + adstocks[name] / 2
            true_lift[name] += returns[name] * adstocks[name]
            ads.append(ad(day, campaign=name, cost_rub=Decimal(cost)))
        effect = sum(returns[name] * adstocks[name] for name in returns)
        orders.append(order("1", day, round(rng.gauss(5000 + effect, 300))))
    result_df = incrementality.incremental_revenue(
        frame(spark, ADS, ads), frame(spark, ORDERS, orders)
    )
    good, tiny, useless = rows = sorted(result_df.collect())
    assert useless.incremental_roas < 0.4 and good.incremental_roas == pytest.approx(
        4, abs=0.4
    )
    assert all(
        row.incremental_low <= true_lift[row.campaign] <= row.incremental_high
        for row in rows
    )
    assert tiny.incremental_high - tiny.incremental_low > true_lift["tiny"]


@pytest.mark.parametrize("true_return", [0, 2])
def test_incremental_revenue_controls_for_demand_confounding(spark, true_return):
    rng = Random(1)
    ads = []
    orders = []
    adstock = 0.0
    true_lift = 0.0
    days = [HISTORY_START + timedelta(n) for n in range(500)]
    for day in days:
        demand = rng.randrange(5000, 15000)
        cost = demand // 10 + rng.randrange(500)
        adstock = cost + adstock / 2
        true_lift += true_return * adstock
        ads.append(ad(day, cost_rub=Decimal(cost)))
        orders.append(order("1", day, demand, utm_source="organic"))
        orders.append(
            order("2", day, round(demand + true_return * adstock + rng.gauss(0, 100)))
        )
    input_dfs = frame(spark, ADS, ads), frame(spark, ORDERS, orders)
    (row,) = incrementality.incremental_revenue(*input_dfs, days[0], days[-1]).collect()
    assert row.incremental_low <= true_lift <= row.incremental_high
    assert row.incremental_roas == pytest.approx(
        true_lift / float(row.cost_rub), abs=0.15
    )


def test_incremental_revenue_returns_wide_interval_with_insufficient_data(spark):
    input_dfs = frame(spark, ADS, [ad(june(1))]), frame(
        spark, ORDERS, [order("1", june(1))]
    )
    result_df = incrementality.incremental_revenue(*input_dfs, june(1), june(3))
    assert_rows(result_df, [("google_ads", "Sun", 90, 0.0, 0.0, 100.0, 0.0)])


def test_holdout_data_does_not_leak_into_predictions(spark, small_dir):
    data = DataFolder(spark, small_dir)
    rules = data.read(CAMPAIGN_RULES)
    cutoff = date(2025, 4, 1)

    def assert_same_predictions(predict, original_df, modified_df):
        assert_rows(predict(modified_df), predict(original_df).collect())

    def overwrite_holdout(df, column, value):
        return df.withColumn(
            column, when(col("date") >= cutoff, value).otherwise(col(column))
        )

    ads = data.ads()
    feed_rows = data.feed_rows()
    orders = data.orders()
    train_orders = orders.where(col("order_date") < cutoff)
    assert_same_predictions(
        lambda df: forecast.revenue_forecast(df, cutoff), orders, train_orders
    )
    assert_same_predictions(
        lambda df: repeat_purchase.predict_repeat_purchases(df, cutoff),
        orders,
        train_orders,
    )
    inflated_df = overwrite_holdout(ads, "conversions", 999)
    assert_same_predictions(
        lambda df: conversions.predict(df, cutoff).drop("conversions"), ads, inflated_df
    )
    retagged_df = overwrite_holdout(feed_rows, "utm_campaign", "brand_air")
    assert_same_predictions(
        lambda df: ad_tags.infer_tags(df, rules, cutoff), feed_rows, retagged_df
    )


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (queries.predict_conversions, "predicted", math.inf),
        (queries.forecast_revenue, "forecast", math.inf),
        (queries.repeat_purchase_score, "score", 1),
        (queries.customer_segments, "segment", 4),
        (queries.customer_lifetime_value, "lifetime_value", math.inf),
        (queries.channel_acquisition_ceiling, "future_value", math.inf),
        (queries.campaign_incremental_revenue, "incremental_high", math.inf),
    ],
)
def test_edge_case_rows_produce_finite_values_in_range(
    spark, odd_dir, query, column, highest
):
    values = [row[column] for row in query(spark, odd_dir).collect()]
    assert values and all(
        math.isfinite(value) and 0 <= value <= highest for value in values
    )


def test_models_handle_cold_start(spark, odd_dir):
    identical_orders = frame(
        spark, ORDERS, [order("1", june(1), -5, customer_id=name) for name in "ab"]
    )
    assert_rows(
        segments.segment_customers(identical_orders, AS_OF).select("segment"),
        [(0,), (0,)],
    )
    assert_rows(
        repeat_purchase.predict_repeat_purchases(identical_orders, june(2)),
        [("a", 1, 0.5), ("b", 1, 0.5)],
    )
    predictions_df = conversions.predict(
        frame(spark, ADS, [ad(june(1), campaign=None)]), june(1)
    )
    assert_rows(predictions_df.select("predicted"), [(0.0,)])
    data = DataFolder(spark, odd_dir)
    rules = data.read(CAMPAIGN_RULES).where("priority > 10")
    tags = ad_tags.infer_tags(data.feed_rows(), rules, date(2000, 1, 1))
    assert_rows(tags.select("predicted_tag").distinct(), [("brand_solar",)])
