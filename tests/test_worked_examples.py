"""Edge-case tests for each report, using small synthetic inputs and hand-calculated results.

Ads are Yandex rows unless stated otherwise, so their costs are in roubles. 2 June is a Monday.
"""

from datetime import date
from decimal import Decimal

import pytest

from adledger.catalog import get_all_queries
from adledger.feeds import GOOGLE, YANDEX
from adledger.schemas import CAMPAIGN_RULES, ORDERS, USD_RATES
from tests.building import feed_row, june, noon, order, report_row, write_folder
from tests.comparing import assert_rows

JANUARY, MARCH, APRIL, JUNE = (date(2025, month, 1) for month in (1, 3, 4, 6))
DAY_89 = date(2025, 3, 31)


def spent(day, cost=1, **overrides):
    return day, {"cost": None if cost is None else Decimal(cost), **overrides}


def make_customer_order(customer_id, day, amount=100, **overrides):
    return order("1", day, amount, customer_id=customer_id, **overrides)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, columns, ads=(), orders=(), tables=None):
        rows = [
            feed_row(YANDEX, n, day, **overrides)
            for n, (day, overrides) in enumerate(ads)
        ]
        folder = write_folder(
            tmp_path, {YANDEX.table: rows, ORDERS: orders, **(tables or {})}
        )
        return get_all_queries()[name](spark, folder).select(columns.split())

    return run_query


def test_kpis_are_ratios_of_sums_and_null_for_a_zero_divisor(run):
    ads = [
        spent(june(1), 999),
        spent(june(1), 30),
        spent(june(30), 50, clicks=30, conversions=-1),
    ]
    columns = "month cost_rub ctr cpc cpm conversion_rate cpa"
    actual = run("campaign_kpis", columns, [*ads, spent(None)])
    assert_rows(actual, [(JUNE, 80, 0.02, 2.0, 40.0, 0.0, None)])


def test_rollup_distinguishes_null_name_from_subtotal(run):
    ads = [spent(None, 5, campaign=None, ad_group=None), spent(JUNE, None)]
    expected = [("ad_group", None, None, 1, 5), ("ad_group", "Sun", "A", 1, None)]
    expected += [("campaign", None, None, 1, 5), ("campaign", "Sun", None, 1, None)]
    expected += [("source", None, None, 2, 5), ("total", None, None, 2, 5)]
    assert_rows(
        run("spend_rollup", "level campaign ad_group ad_days cost_rub", ads), expected
    )


def test_week_over_week_change_is_null_after_missing_week(run):
    ads = [
        spent(june(1), 0),
        spent(june(8), 10),
        spent(june(9), 15),
        spent(june(23), 7),
    ]
    expected = [(date(2025, 5, 26), None, None), (june(2), 0, None), (june(9), 10, 0.5)]
    actual = run("campaign_week_over_week", "week_start prev_cost_rub cost_change", ads)
    assert_rows(actual, [*expected, (june(23), None, None)])


def test_tied_campaigns_rank_by_cost_then_name_and_shares_include_cost_outside_top_10(
    run,
):
    ads = [spent(JUNE, 10, campaign=name) for name in "hgfedcbaZ"] + [
        spent(JUNE, 2, campaign="y")
    ]
    ads += [
        spent(JUNE, 108, campaign="z", conversions=2),
        spent(JUNE, 999, campaign=None),
    ]
    expected = zip(range(1, 11), "zyZabcdefg", [0.54, 0.01, *[0.05] * 8])
    assert_rows(run("top_campaigns", "rank campaign cost_share", ads), expected)


def test_grid_has_79_weeks_even_for_ad_group_with_null_date(run):
    ads = [spent(june(2), 3), spent(june(8), 4)]
    ads += [spent(date(2025, 7, 6), 5), spent(date(2025, 7, 7))]
    columns = "week_start ad_group days_reported cost_rub"
    grid = run(
        "campaign_date_grid", columns, [*ads, spent(None, ad_group="B")]
    ).collect()
    nonzero_rows = sorted(row for row in grid if row[2:] != (0, 0))
    assert len(grid) == 2 * 79 and nonzero_rows == [
        (june(2), "A", 2, 7),
        (june(30), "A", 1, 5),
    ]


def test_funnel_groups_ads_by_feed_and_orders_by_exact_channel(run):
    orders = [
        make_customer_order("a", JUNE, 60, utm_source=source)
        for source in ("yandex", "yandex", "Yandex")
    ]
    columns = "channel cost_rub orders customers revenue roas romi cost_per_order"
    ads = [spent(JUNE, 40, utm_source="google")]
    actual = run("channel_funnel_return", columns, ads, [*orders, order(None, JUNE, 5)])
    expected = [
        ("yandex", 40, 2, 1, 120, 3.0, 2.0, 20.0),
        ("google", 0, 0, 1, 5, None, None, None),
    ]
    assert_rows(actual, expected)


def test_rolling_windows_span_exactly_7_and_28_days(run):
    columns = "date cost_7d roas_7d cost_28d roas_28d"
    orders = [make_customer_order("a", june(2), 30, utm_source="yandex")]
    actual = run("rolling_tag_roas", columns, [spent(june(1), 10)], orders).filter(
        "cost_28d > 0"
    )
    expected = [
        (june(1), 10, 0.0, 10, 0.0),
        *((june(n), 10, 3.0, 10, 3.0) for n in range(2, 8)),
    ]
    assert_rows(actual, expected + [(june(n), 0, None, 10, 3.0) for n in range(8, 29)])


def test_slots_are_normalized_before_deduplication(run):
    slot_costs = {"mobile": 99, " Mobile ": 30, "": 99, None: 10}
    ads = [spent(JUNE, cost, slot=slot) for slot, cost in slot_costs.items()]
    actual = run("device_placement_mix", "slot cost_rub cost_share cpa", ads)
    assert_rows(actual, [("mobile", 30, 0.75, 30.0), ("unknown", 10, 0.25, 10.0)])


def test_null_rate_is_skipped_and_missing_rate_falls_back_to_fixed_rate(run):
    costs = {june(1): "1", june(3): "-0.00005", None: "2"}
    rows = [
        feed_row(GOOGLE, n, day, cost=Decimal(costs[day]))
        for n, day in enumerate(costs)
    ]
    rates = [
        {"rate_date": june(2), "rub_per_usd": Decimal(100)},
        {"rate_date": june(3)},
    ]
    columns = "date rate_date rate cost_rub cost_rub_fixed"
    actual = run(
        "spend_at_daily_rate", columns, tables={GOOGLE.table: rows, USD_RATES: rates}
    )
    expected = [(june(1), None, 90, 90, 90), (None, None, 90, 180, 180)]
    assert_rows(actual, [*expected, (june(3), june(2), 100, Decimal("-0.01"), 0)])


def test_tag_period_spans_date_gaps_and_reverted_tag_starts_new_period(run):
    ads = [
        spent(june(1)),
        spent(june(5)),
        spent(june(6), utm_medium=None),
        spent(june(9)),
    ]
    expected = [(june(1), june(6), "cpc", 2), (june(6), june(9), None, 1)]
    expected += [(june(9), None, "cpc", 1)]
    assert_rows(
        run("tag_history", "valid_from valid_to utm_medium days_reported", ads),
        expected,
    )


def test_day_without_impressions_ends_flight(run):
    ads = [spent(june(1), 2), spent(june(2), 3)]
    ads += [spent(june(3), impressions=0), spent(june(5), None)]
    actual = run(
        "ad_group_flights", "start_date end_date days cost_rub pause_days", ads
    )
    assert_rows(
        actual, [(june(1), june(2), 2, 5, None), (june(5), june(5), 1, None, 2)]
    )


def test_row_counts_handle_empty_tables_and_null_or_future_dates(run):
    orders = [order("1", day) for day in (june(28), june(28), date(2025, 7, 2), None)]
    columns = "row_count null_dates first_date missing_days days_behind"
    expected = [
        (4, 1, june(28), 3, -2),
        (1, 1, None, None, None),
        *[(0, 0, None, None, None)] * 2,
    ]
    assert_rows(run("table_row_counts", columns, [spent(None)], orders), expected)


def test_duplicate_key_versions_ignore_slot_and_count_nulls(run):
    ads = [
        spent(None),
        spent(None, slot="tv"),
        spent(None, None),
        spent(None, campaign="sun"),
    ]
    actual = run(
        "unique_key_violations",
        "campaign copies versions first_row_id last_row_id",
        ads,
    )
    assert_rows(actual, [("Sun", 3, 2, 0, 2)])


def test_row_can_fail_several_quality_checks(run):
    invalid_ad = spent(
        JUNE, -1, clicks=1001, ad_group=None, utm_source=None, utm_campaign=""
    )
    ads = [
        invalid_ad,
        spent(JUNE, 0, clicks=1000),
        spent(JUNE, impressions=None, utm_source="Yandex"),
    ]
    columns = "row_count null_key null_metric negative_metric clicks_over_impressions wrong_channel"
    assert_rows(
        run("feed_quality_checks", f"{columns} untagged", ads), [(3, 1, 1, 1, 1, 2, 1)]
    )


def test_gap_audit_stops_at_cursor_and_ignores_tags(run):
    report_rows = [
        report_row(YANDEX, n, june(n), utm_campaign="other") for n in (1, 2, 3, 4)
    ]
    ads = [spent(june(1), "1.50"), spent(june(3), None)]
    columns = "date problem stored_clicks stored_cost reported_cost"
    actual = run("cursor_gap_audit", columns, ads, tables={YANDEX.report: report_rows})
    assert_rows(
        actual,
        [(june(2), "missing", None, None, 1.5), (june(3), "stale", 10, None, 1.5)],
    )


def test_restatements_compare_each_pull_with_previous_valid_pull(run):
    pull_clicks = [(2, "10"), (3, "010"), (3, "--"), (3, "14"), (5, None)]
    report_rows = [
        report_row(YANDEX, n, JUNE, clicks=clicks, fetched_at=noon(june(day)))
        for n, (day, clicks) in enumerate(pull_clicks)
    ]
    columns = "age_days repulls changed clicks_change cost_change"
    actual = run("report_restatements", columns, tables={YANDEX.report: report_rows})
    assert_rows(actual, [(2, 2, 1, 4, 0), (4, 1, 1, -14, 0)])


def test_each_order_gets_first_matching_outcome(run):
    orders = [
        order("1", None, 1, utm_source="email"),
        order("2", JUNE, 2, utm_source="Google"),
    ]
    orders += [order("3", JUNE, 3, product_category="Pipes"), order("4", JUNE, 4)]
    orders += [order("5", JUNE, 5, utm_source="yandex")] * 2
    ads = [spent(JUNE), spent(JUNE, ad_group="B")]
    expected = [
        ("no_date", 1),
        ("unpaid", 2),
        ("no_rule", 3),
        ("no_ad", 4),
        ("in_mart", 10),
    ]
    assert_rows(run("revenue_reconciliation", "outcome revenue", ads, orders), expected)


def test_each_ad_gets_first_matching_outcome(run):
    ads = [
        spent(None, 1, utm_source=None),
        spent(june(2), 2, utm_source="Yandex", utm_campaign=""),
    ]
    ads += [spent(june(3), 3, utm_campaign=""), spent(june(4), 4, utm_campaign="promo")]
    ads += [spent(june(5), 5), spent(june(6), 6)]
    orders = [
        order("1", june(6), utm_source="yandex", utm_medium=medium)
        for medium in ("cpc", "cpm")
    ]
    outcomes = "no_date wrong_channel untagged no_rule no_sale matched".split()
    actual = run("spend_reconciliation", "cost_rub outcome", ads, orders)
    assert_rows(actual, enumerate(outcomes, start=1))


def test_seven_day_delay_is_not_late_and_99_percent_threshold_is_inclusive(run):
    arrival_dates = [june(1)] * 98 + [june(9), june(10)]
    orders = [order("1", june(2), 3, received_at=noon(day)) for day in arrival_dates]
    columns = "order_rows revenue late_rows late_revenue days_for_99 max_delay"
    assert_rows(
        run("late_order_loss", columns, orders=orders), [(100, 300, 1, 3, 7, 8)]
    )


def test_no_anomaly_at_exactly_three_times_median_or_with_six_days_of_history(run):
    last_costs = {"thrice": "90", "high": "90.000001", "third": "10", "low": "9.999999"}
    ads = [
        spent(june(n), 30, campaign=name)
        for name in (*last_costs, "old")
        for n in range(1, 8)
    ]
    ads += [spent(june(29), cost, campaign=name) for name, cost in last_costs.items()]
    ads += [spent(june(30), 999, campaign="old")]
    actual = run("spend_anomalies", "campaign history_days usual_cost direction", ads)
    assert_rows(actual, [("high", 7, 30.0, "high"), ("low", 7, 30.0, "low")])


def test_customers_count_once_per_period(run):
    orders = [
        make_customer_order("a", june(1)),
        make_customer_order("a", june(2)),
        make_customer_order("A", june(2)),
        make_customer_order(None, june(2)),
    ]
    expected = [
        ("day", june(1), 1, 1),
        ("day", june(2), 2, 3),
        ("week", date(2025, 5, 26), 1, 1),
    ]
    expected += [("week", june(2), 2, 3), ("month", JUNE, 2, 4), ("all", None, 2, 4)]
    columns = "grain period_start customers orders"
    assert_rows(
        run(
            "distinct_customers",
            columns,
            orders=[*orders, make_customer_order("b", None)],
        ),
        expected,
    )


def test_new_customer_revenue_includes_day_89_and_excludes_day_90(run):
    orders = [
        make_customer_order("a", JANUARY, 1, utm_source="yandex"),
        make_customer_order("a", JANUARY, 2, utm_source=None),
    ]
    orders += [
        make_customer_order("a", DAY_89, 40),
        make_customer_order("a", APRIL, 500),
    ]
    ads = [spent(JANUARY, 70), spent(MARCH, 5)]
    actual = run(
        "customer_acquisition_cost", "month new_customers cac revenue_90d", ads, orders
    )
    assert_rows(actual, [(JANUARY, 1, 70.0, 43), (MARCH, 0, None, 0)])


def test_cohort_age_uses_calendar_months(run):
    orders = [
        make_customer_order("a", DAY_89),
        make_customer_order("b", MARCH, None),
        make_customer_order("a", APRIL, 50, utm_source=None),
    ]
    columns = "first_source age_months cohort_size retention revenue value_per_customer"
    expected = [("google", 0, 2, 1.0, 100, 50.0), ("google", 1, 2, 0.5, 50, 75.0)]
    assert_rows(run("cohort_revenue", columns, orders=orders), expected)


def test_tied_customers_get_equal_scores(run):
    orders = [
        make_customer_order("a", june(30), 10),
        make_customer_order("b", june(30), 10),
        make_customer_order("c", june(1), None),
    ]
    orders += [make_customer_order("d", june(2), 6)] * 2 + [
        make_customer_order("c", date(2025, 7, 1), 999)
    ]
    expected = [
        ("a", 0, 3, 1, 2),
        ("b", 0, 3, 1, 2),
        ("c", 29, 1, 1, 1),
        ("d", 28, 2, 4, 4),
    ]
    columns = "customer_id recency_days r_score f_score m_score"
    assert_rows(run("rfm_scores", columns, orders=orders), expected)


def test_campaign_daily_sums_latest_rows_in_unrounded_roubles(run):
    costs = [(1, "A", "5"), (2, "A", "0.000001"), (3, "B", "1")]
    rows = [
        feed_row(GOOGLE, n, None, ad_group=name, cost=Decimal(cost))
        for n, name, cost in costs
    ]
    actual = run(
        "ads_campaign_daily", "date clicks cost_rub", tables={GOOGLE.table: rows}
    )
    assert_rows(actual, [(None, 20, Decimal("90.00009"))])


def test_rule_usage_reports_shadowed_and_unmatched_rules(run):
    keywords = enumerate(["SOLAR", "solar kit", "s_lar"])
    rules = [
        {"priority": n, "keyword": keyword, "utm_campaign": "tag"}
        for n, keyword in keywords
    ]
    orders = [order("1", JUNE), order("2", JUNE, utm_source="email")]
    columns = "priority rows_matched rows_won revenue_won"
    actual = run(
        "campaign_rule_usage", columns, orders=orders, tables={CAMPAIGN_RULES: rules}
    )
    assert_rows(actual, [(0, 1, 1, 100), (1, 1, 0, 0), (2, 0, 0, 0)])


def test_attribution_uses_90_day_lookback_window(run):
    orders = [
        make_customer_order("a", JANUARY, 0),
        make_customer_order("a", MARCH, 0, utm_source="yandex"),
    ]
    orders += [
        make_customer_order("a", APRIL, 100, utm_source=None),
        make_customer_order("b", APRIL, 7, utm_source=None),
    ]
    orders += [make_customer_order("a", date(2025, 4, 2), 1, utm_source=None)]
    columns = "channel first_touch last_touch linear"
    actual = run("attribution_model_comparison", columns, orders=orders)
    expected = [
        ("google", 100.0, 0.0, 50.0),
        ("yandex", 1.0, 101.0, 51.0),
        ("unpaid", *[7.0] * 3),
    ]
    assert_rows(actual.filter("linear > 0"), expected)


def test_spelling_variants_differ_only_in_case_or_surrounding_spaces(run):
    ads = [spent(JUNE, campaign=name) for name in ("sun", "sun", "Sun ", "s un")]
    actual = run(
        "spelling_variants",
        "field spelling row_count usual_spelling usual_row_count",
        ads,
    )
    assert_rows(actual, [("campaign", "Sun ", 1, "sun", 2)])


def test_net_revenue_keeps_latest_row_per_order_and_all_rows_with_null_id(run):
    orders = [order("1", JUNE, 100)] * 2 + [
        order("1", JUNE, 70, received_at=noon(june(2)))
    ]
    columns = "order_rows revenue net_orders net_revenue overstated_revenue"
    actual = run(
        "repeated_order_revenue", columns, orders=orders + [order(None, JUNE, 1)] * 2
    )
    assert_rows(actual, [(5, 272, 3, 72, 200)])


def test_payback_is_reached_when_margin_equals_spend(run):
    orders = [
        make_customer_order("a", JANUARY, 99, utm_source="yandex"),
        make_customer_order("a", MARCH, 1),
    ]
    columns = "month new_customers revenue_to_date payback_months"
    actual = run(
        "channel_payback", columns, [spent(JANUARY, 30), spent(MARCH, 1)], orders
    )
    assert_rows(actual, [(JANUARY, 1, 100, 2), (MARCH, 0, 0, None)])


def test_reorder_curve_includes_weeks_without_events(run):
    orders = [make_customer_order("a", june(2)), make_customer_order("a", june(16))]
    orders += [make_customer_order("b", june(2)), make_customer_order("c", june(24))]
    actual = run(
        "time_to_second_order", "week waiting reordered reordered_share", orders=orders
    )
    assert_rows(
        actual, [(1, 2, 0, 0.0), (2, 2, 1, 0.5), (3, 1, 0, 0.5), (4, 1, 0, 0.5)]
    )


def test_nowcast_estimates_revenue_for_day_with_no_orders_received(run):
    orders = [order("1", june(n), received_at=noon(june(n + 1))) for n in range(1, 30)]
    columns = "age_days revenue_so_far arrived_share expected_revenue"
    expected = [(0, 0, 0.0, 100.0), *((age, 100, 1.0, 100.0) for age in range(1, 28))]
    assert_rows(run("revenue_nowcast", columns, orders=orders), expected)


def test_categories_are_normalized_and_refunds_are_excluded_from_sales(run):
    orders = [
        make_customer_order("a", JUNE, 60),
        make_customer_order("b", JUNE, -10),
        make_customer_order("b", JUNE, 0),
    ]
    orders += [
        make_customer_order(
            "a", JUNE, 20, product_category=" SOLAR kits", utm_source="email"
        )
    ]
    orders += [
        make_customer_order(None, JUNE, 20, product_category=" "),
        make_customer_order("a", None, -5),
    ]
    columns = "category order_rows customers refunds revenue average_sale paid_share sales_share"
    expected = [
        ("solar kits", 4, 2, 10, 70, 40.0, 0.75, 0.8),
        (None, 1, 0, 0, 20, 20.0, 1.0, 0.2),
    ]
    actual = run("category_sales", columns, orders=orders)
    assert_rows(actual, [*expected, ("solar kits", 1, 1, 5, -5, None, None, None)])
