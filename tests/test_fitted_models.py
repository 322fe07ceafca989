"""Tests for models with unique solutions, using brute-force references and optimality conditions."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from adledger.feeds import FEEDS
from adledger.models import media_mix, queries, response
from adledger.operators.frames import create_small_dataframe
from adledger.schemas import ADS, DOUBLE, ORDERS, STRING, schema
from adledger.settings import HISTORY_START, LAST_FULL_DAY
from tests.building import ad, frame, june, order
from tests.comparing import assert_rows, fetch_records

on_odd_and_medium_tables = pytest.mark.parametrize(
    "data_dir", ["odd", "medium"], indirect=True
)


@on_odd_and_medium_tables
def test_markov_chain_values_match_value_iteration(spark, data_dir):
    histories = defaultdict(list)
    amounts = defaultdict(list)
    for row in fetch_records("SELECT * FROM known_orders", data_dir):
        is_known_channel = row.utm_source in (
            "google",
            "yandex",
            "facebook",
            "direct",
            "organic",
        )
        channel = row.utm_source if is_known_channel else "other"
        histories[row.customer_id].append((row.order_date, row.received_at, channel))
        amounts[channel].append(float(row.order_amount_rub or 0))
    transitions = Counter(
        (a[2], b[2]) for rows in histories.values() for a, b in pairwise(sorted(rows))
    )
    probs = {
        a: {b: transitions[a, b] / len(amounts[a]) for b in amounts} for a in amounts
    }
    means = values = {channel: float(np.mean(amounts[channel])) for channel in amounts}
    for _ in range(2000):
        values = {
            a: means[a] + sum(probs[a][b] * values[b] for b in means) for a in means
        }
    expected = [
        (a, len(amounts[a]), means[a], sum(probs[a].values()), values[a]) for a in means
    ]
    assert_rows(queries.channel_chain_value(spark, data_dir), expected)


@on_odd_and_medium_tables
def test_media_mix_residuals_are_orthogonal_to_features(spark, data_dir):
    sql = "SELECT date, source, sum(cost_rub)::DOUBLE AS total FROM ads GROUP BY ALL UNION ALL "
    sql += "SELECT date, 'revenue', sum(revenue)::DOUBLE FROM sales GROUP BY ALL"
    totals = defaultdict(
        float, {r[:2]: float(r.total or 0) for r in fetch_records(sql, data_dir)}
    )
    coefficients = dict(queries.marketing_mix_model(spark, data_dir).collect())
    adstocks, features, revenue = {feed.source: 0.0 for feed in FEEDS}, [], []
    for trend in range((LAST_FULL_DAY - HISTORY_START).days + 1):
        day = HISTORY_START + timedelta(trend)
        adstocks = {
            source: totals[day, source] + adstock / 2
            for source, adstock in adstocks.items()
        }
        values = adstocks | {"trend": trend, day.strftime("%a").lower(): 1}
        features.append([values.get(term, 0) for term in coefficients])
        revenue.append(totals[day, "revenue"])
    features = np.array(features)
    residuals = revenue - features @ list(coefficients.values())
    scale = np.linalg.norm(features, axis=0) * np.linalg.norm(revenue)
    assert len(coefficients) == 11 and np.all(
        np.abs(residuals @ features) <= 1e-10 * scale
    )


def test_media_mix_recovers_known_coefficients_with_zero_spend_sources(spark):
    rng, ads, orders = Random(1), [], []
    for n in range(28):
        cost = rng.randrange(1000)
        ads.append(ad(june(1 + n), cost_rub=Decimal(cost)))
        orders.append(
            order("1", june(1 + n), 3 * cost + 2 * n + (50 if n % 7 == 0 else 0))
        )
    inputs = frame(spark, ADS, ads), frame(spark, ORDERS, orders)
    coefficients = dict(
        media_mix.fit_media_mix(*inputs, june(1), june(28), decay=0).collect()
    )
    expected = dict.fromkeys(coefficients, 0) | {"google_ads": 3, "trend": 2, "sun": 50}
    assert coefficients == pytest.approx(expected, abs=1e-6)


def test_response_curves_require_minimum_days_and_varying_cost(spark):
    def make_daily_ads(campaign, num_days, cost_fn, clicks_fn):
        return [
            ad(
                june(n),
                campaign=campaign,
                cost_rub=Decimal(cost_fn(n)),
                clicks=clicks_fn(n),
            )
            for n in range(1, num_days + 1)
        ]

    ads = [
        *make_daily_ads(None, 20, lambda n: n * n, lambda n: 3 * n),
        *make_daily_ads("flat clicks", 20, lambda n: n, lambda _: 7),
        *make_daily_ads("flat cost", 20, lambda _: 5, lambda n: n),
        *make_daily_ads("one idle day", 20, lambda n: n, lambda n: n - 1),
    ]
    curves = response.response_curves(frame(spark, ADS, ads)).drop(
        "source", "current_cost"
    )
    expected = [
        (None, 20, math.log(3), 0.5, 1.0),
        ("flat clicks", 20, math.log(7), 0.0, None),
    ]
    assert_rows(curves, expected)


def assert_optimal(allocation, elasticities):
    """Assert that total spend is preserved, bounds hold and no reallocation increases clicks."""
    total = sum(row.current_cost for row in allocation)
    assert sum(row.proposed_cost for row in allocation) == pytest.approx(
        total, rel=1e-12
    )
    marginals_above_floor = []
    marginals_below_cap = []
    for row in allocation:
        factor = row.proposed_cost / row.current_cost
        assert 0.5 <= factor <= 2
        marginal = elasticities[row[:2]] * row.expected_clicks / row.proposed_cost
        marginals_above_floor += [marginal] * (factor > 0.5 + 1e-9)
        marginals_below_cap += [marginal] * (factor < 2 - 1e-9)
    assert max(marginals_below_cap) <= min(marginals_above_floor) * (1 + 1e-9)


def test_budget_is_optimal_on_medium_dataset(spark, medium_dir):
    curves = queries.spend_elasticity(spark, medium_dir).collect()
    valid_elasticities = {
        row[:2]: row.elasticity for row in curves if 0.05 <= row.elasticity <= 0.95
    }
    allocation = queries.budget_reallocation(spark, medium_dir).collect()
    assert {row[:2] for row in allocation} == valid_elasticities.keys()
    assert_optimal(allocation, valid_elasticities)


@pytest.mark.parametrize("size", [1, 2, 50])
def test_budget_is_optimal_for_campaigns_of_very_different_size(spark, size):
    uniform = Random(size).uniform
    rows = [
        ("s", str(n), uniform(-9, 9), uniform(0.05, 0.95), 10 ** uniform(-3, 9))
        for n in range(size)
    ]
    numeric_fields = dict.fromkeys(["intercept", "elasticity", "current_cost"], DOUBLE)
    out_of_range_row = ("s", None, 0.0, 0.96, 1.0)
    curves = create_small_dataframe(
        spark,
        [*rows, out_of_range_row],
        schema(source=STRING, campaign=STRING, **numeric_fields),
    )
    allocation = response.reallocate_budget(curves).collect()
    assert len(allocation) == size
    assert_optimal(allocation, {row[:2]: row[3] for row in rows})
