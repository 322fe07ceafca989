"""Test ad group comparisons against a brute-force reference and simulations with known rates."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from adledger.models.queries import ad_group_comparison
from adledger.models.significance import compare_ad_groups
from adledger.schemas import ADS
from tests.building import ad, frame, june
from tests.comparing import assert_rows, fetch_records


def verdicts(spark, ads) -> dict[tuple[str, str], str]:
    rows = compare_ad_groups(frame(spark, ADS, ads), june(1), june(30)).collect()
    return {(row.campaign, row.ad_group): row.verdict for row in rows}


def compute_brute_force_scores(ads):
    rows_by_campaign_day = defaultdict(list)
    stats_by_ad_group = defaultdict(list)
    for row in ads:
        rows_by_campaign_day[row.date, row.source, row.campaign].append(row)
    for rows in rows_by_campaign_day.values():
        clicks, conversions = sum(r.clicks for r in rows), float(
            sum(r.conversions for r in rows)
        )
        for row in rows if len(rows) > 1 else ():
            share = row.clicks / clicks
            stats = (
                row.clicks,
                row.conversions,
                conversions * share,
                1 - share,
                conversions,
            )
            stats_by_ad_group[row.source, row.campaign, row.ad_group].append(stats)
    for key, daily_stats in stats_by_ad_group.items():
        clicks, conversions, expected, other_shares, trials = zip(*daily_stats)
        residuals = [float(obs) - exp for obs, exp in zip(conversions, expected)]
        binomial_var = float(np.dot(expected, other_shares))
        empirical_var = (
            statistics.variance(residuals) * len(daily_stats)
            if len(daily_stats) > 1
            else 0
        )
        n_expected = sum(expected)
        n_trials = sum(trials)
        z_score = 0.0
        if abs(sum(residuals)) > 0.5:
            n_corrected = (
                n_expected + sum(residuals) - math.copysign(0.5, sum(residuals))
            )
            cells = (n_corrected, n_expected), (
                n_trials - n_corrected,
                n_trials - n_expected,
            )
            deviance = 2 * sum(obs * math.log(obs / exp) for obs, exp in cells)
            inverse_dispersion = (
                n_expected
                * (1 - n_expected / n_trials)
                / max(binomial_var, empirical_var)
            )
            z_score = math.copysign(
                math.sqrt(max(deviance, 0) * inverse_dispersion), sum(residuals)
            )
        yield *key, len(daily_stats), sum(clicks), sum(conversions), sum(
            expected
        ), z_score


@pytest.mark.parametrize("data_dir", ["medium", "odd"], indirect=True)
def test_scores_match_brute_force(spark, data_dir):
    valid_filter = "clicks > 0 AND conversions >= 0 AND date IS NOT NULL"
    ads = fetch_records(f"SELECT * FROM ads WHERE {valid_filter}", data_dir)
    result_df = ad_group_comparison(spark, data_dir)
    assert_rows(result_df.drop("verdict"), compute_brute_force_scores(ads))
    p_values = sorted(
        math.erfc(abs(row.z_score) / math.sqrt(2)) for row in result_df.collect()
    )
    significant_ranks = (
        n
        for n, p_value in enumerate(p_values, 1)
        if p_value <= 0.05 * n / len(p_values)
    )
    assert result_df.filter("verdict <> 'unclear'").count() == max(
        significant_ranks, default=0
    )


@pytest.mark.parametrize(
    ("won", "others", "share"), [(4, 0, 0.1), (3, 3, 0.1), (7, 1, 0.5)]
)
def test_small_sample_scores_approximate_exact_binomial_test(spark, won, others, share):
    groups = {"A": (won, share), "B": (others, 1 - share)}
    ads = [
        ad(
            june(28),
            ad_group=name,
            conversions=Decimal(conversions),
            clicks=round(100 * click_share),
        )
        for name, (conversions, click_share) in groups.items()
    ]
    n = won + others
    p_value = sum(
        math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(won, n + 1)
    )
    result = compare_ad_groups(frame(spark, ADS, ads)).filter("ad_group = 'A'").first()
    assert result.z_score == pytest.approx(
        -statistics.NormalDist().inv_cdf(p_value), abs=0.25
    )
    assert result.verdict == ("better" if p_value < 0.025 else "unclear")


def test_detects_true_differences_with_few_false_positives(spark):
    rng, ads = np.random.default_rng(1), []
    for campaign in range(200):
        for day in map(june, range(1, 31)):
            for group, rate in {
                "A": 0.08 if campaign < 20 else 0.04,
                "B": 0.04,
            }.items():
                conversions = Decimal(int(rng.poisson(100 * rate)))
                key_fields = {"campaign": str(campaign), "ad_group": group}
                ads.append(ad(day, clicks=100, conversions=conversions, **key_fields))
    significant = {
        key: verdict
        for key, verdict in verdicts(spark, ads).items()
        if verdict != "unclear"
    }
    group_verdicts = {"A": "better", "B": "worse"}
    expected = {
        (str(campaign), group): group_verdicts[group]
        for campaign in range(20)
        for group in group_verdicts
    }
    assert expected.items() <= significant.items() and len(significant) <= 1.1 * len(
        expected
    )


def test_comparison_controls_for_seasonality(spark):
    ads = []
    for offset in range(20):
        rate, split = (
            (Decimal("0.1"), (900, 100))
            if offset < 10
            else (Decimal("0.01"), (100, 900))
        )
        for group, clicks in zip(("summer", None), split):
            day = june(1) + timedelta(offset)
            ads.append(
                ad(day, ad_group=group, clicks=clicks, conversions=clicks * rate)
            )
    assert verdicts(spark, ads) == {
        ("Sun", "summer"): "unclear",
        ("Sun", None): "unclear",
    }
