"""Tests for the mart's business rules, using hand-calculated cases, and for its query plan."""

import re
from decimal import Decimal

from adledger import Rule, Settings
from adledger.feeds import FACEBOOK, GOOGLE, YANDEX
from adledger.plans import queries
from adledger.plans.mart import build_mart, mart_joined_first
from adledger.plans.sales import daily_sales, sales_by_raw_tag
from adledger.reports.queries import top_campaigns
from adledger.schemas import ADS, ORDERS
from tests.building import ad, feed_row, frame, june, order, write_folder
from tests.comparing import assert_rows

TABLES = {
    GOOGLE.table: [
        feed_row(GOOGLE, 1, june(7)),
        feed_row(GOOGLE, 2, june(8), cost=Decimal(999), slot="desktop"),
        feed_row(GOOGLE, 3, june(8), cost=Decimal("10.00005")),
        feed_row(GOOGLE, 4, june(8), cost=Decimal("20.50005"), ad_group="B"),
        feed_row(GOOGLE, 5, None),
    ],
    YANDEX.table: [feed_row(YANDEX, 1, june(15), cost=Decimal(4000))],
    FACEBOOK.table: [feed_row(FACEBOOK, 1, june(16), utm_campaign="brand_smarthome")],
    ORDERS: [
        order("1", june(8), 100),
        order("2", june(8), 200, product_category="smart SOLAR kit"),
        order("3", june(8), 400, product_category="Heating", customer_id="CUST_2"),
        order("4", june(8), 50, utm_source="direct"),
        order("5", june(7), 999),
        order(
            "6",
            june(16),
            70,
            product_category="Smart",
            utm_source="facebook",
            utm_medium=None,
        ),
    ],
}


def test_daily_mart_aggregates_trailing_window(spark, tmp_path):
    mart_df = queries.daily_mart(spark, write_folder(tmp_path, TABLES), as_of=june(15))
    assert_rows(
        mart_df,
        [
            (june(8), "google_ads", "Sun", 2000, 20, Decimal("2745.01"), 2, 2, 300, 1),
            (june(15), "yandex_direct", "Sun", 1000, 10, 4000, 1, None, None, None),
            (june(16), "facebook_ads", "Sun", 1000, 10, 90, 1, 1, 70, 1),
        ],
    )


def test_exchange_rate_refresh_days_and_rules_are_configurable(spark, tmp_path):
    settings = Settings(
        rub_per_usd=Decimal("100.5"), refresh_days=0, rules=(Rule("smart", "x"),)
    )
    mart_df = queries.daily_mart(
        spark, write_folder(tmp_path, TABLES), june(15), settings
    )
    assert_rows(
        mart_df.select("cost_rub", "revenue"), [(4000, None), (Decimal("100.5"), None)]
    )


def _build_cost_and_revenue(spark, build_fn, ads, orders):
    sales_df = daily_sales(frame(spark, ORDERS, orders))
    return build_fn(frame(spark, ADS, ads), sales_df).select("cost_rub", "revenue")


def test_multiple_mediums_fan_out_spend_only_when_joining_before_aggregation(spark):
    inputs = [ad(june(1))], [order("1", june(1)), order("2", june(1), utm_medium="cpm")]
    assert_rows(_build_cost_and_revenue(spark, build_mart, *inputs), [(90, 200)])
    assert_rows(
        _build_cost_and_revenue(spark, mart_joined_first, *inputs), [(180, 100)]
    )


def test_campaigns_sharing_utm_tag_are_each_attributed_full_revenue(spark):
    inputs = [ad(june(1)), ad(june(1), campaign="Moon")], [order("1", june(1))]
    assert_rows(
        _build_cost_and_revenue(spark, build_mart, *inputs), [(90, 100), (90, 100)]
    )


def test_null_join_keys_never_match(spark):
    ads = [ad(june(1), utm_campaign=None), ad(None)]
    orders = [order("1", june(1), product_category="Lamps"), order("2", None)]
    assert_rows(
        _build_cost_and_revenue(spark, build_mart, ads, orders),
        [(90, None), (90, None)],
    )


def test_raw_tag_grouping_attributes_daily_sales_to_campaign_of_first_order(spark):
    orders = [order(None, june(1)), order("2", june(1)), order("1", june(1), 5)]
    orders[2]["product_category"] = "Heating"
    sales_df = sales_by_raw_tag(frame(spark, ORDERS, orders))
    assert_rows(
        sales_df.select("utm_campaign", "orders", "revenue"),
        [("brand_heating", 2, 205)],
    )


def test_date_filter_pushdown_and_column_pruning_apply_to_all_scans(
    spark, small_dir, capsys
):
    queries.daily_mart(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = re.findall(
        r"PushedFilters: .*GreaterThanOrEqual\((?:order_)?date,2025-06-17\)", plan
    )
    assert len(pushed_filters) == 4
    assert not re.search("ReadSchema: .*(loaded_at|received_at|device|placement)", plan)


def test_top_campaigns_applies_window_group_limit_before_shuffle(
    spark, small_dir, capsys
):
    top_campaigns(spark, small_dir).explain()
    assert re.search("WindowGroupLimit .* Partial", capsys.readouterr().out)
