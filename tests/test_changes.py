"""Tests for pacing and conversion change decomposition against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from adledger.reports.changes import decompose_conversion_changes, compute_pacing
from adledger.schemas import ADS
from tests.building import ad, frame, june
from tests.comparing import assert_rows

MAY = date(2025, 5, 1)


@pytest.mark.parametrize(
    ("today", "spent"), [(1, 0), (2, 90), (18, 13 * 90), (30, 21 * 90)]
)
def test_weekday_campaign_projection_is_constant_through_month(spark, today, spent):
    days = [MAY + timedelta(offset) for offset in range(-5, 70)]
    ads = frame(spark, ADS, [ad(day) for day in days if day.weekday() < 5])
    assert_rows(
        compute_pacing(ads, june(today)),
        [("google_ads", "Sun", 22 * 90, spent, 21 * 90, 21 / 22)],
    )


@pytest.mark.parametrize(
    ("changes", "cause"),
    [
        ({"cost_rub": Decimal(180), "impressions": 2000, "clicks": 20}, "from_spend"),
        ({"impressions": 2000, "clicks": 20}, "from_price"),
        ({"clicks": 20}, "from_click_rate"),
        ({}, "from_conversion_rate"),
        ({"campaign": None}, "from_turnover"),
    ],
)
def test_single_factor_accounts_for_entire_change(spark, changes, cause):
    ads = frame(spark, ADS, [ad(MAY), ad(june(9), conversions=Decimal(2), **changes)])
    decomposition = decompose_conversion_changes(ads)
    effects = [
        float(name == cause)
        for name in decomposition.columns
        if name.startswith("from_")
    ]
    assert_rows(decomposition, [(june(1), "google_ads", 1, 2, *effects)])


def test_constant_spend_in_partial_month_shows_no_change(spark):
    ads = frame(spark, ADS, [ad(MAY + timedelta(offset)) for offset in range(31 + 25)])
    assert_rows(
        decompose_conversion_changes(ads), [(june(1), "google_ads", 25, 25, *[0.0] * 5)]
    )
