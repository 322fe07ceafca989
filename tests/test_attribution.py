"""Attribution tests for code paths, limits and totals not covered by the SQL comparisons."""

from datetime import timedelta
from decimal import Decimal

import pytest

from adledger import DataFolder
from adledger.attribution import clusters, orders, rule_table, shares
from adledger.feeds import GOOGLE, YANDEX
from adledger.schemas import ADS, CAMPAIGN_RULES, ORDERS
from tests.building import ad, feed_row, frame, june, noon, order, write_folder
from tests.comparing import assert_rows, row_multiset


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_joined_rules_match_inline_rules(spark, data_dir):
    data = DataFolder(spark, data_dir)
    inputs = data.orders(), data.read(CAMPAIGN_RULES)
    joined = rule_table.tag_by_rules(*inputs, max_inline_rules=0)
    assert row_multiset(joined) == row_multiset(rule_table.tag_by_rules(*inputs))


@pytest.mark.parametrize("size", [rule_table.MAX_INLINE_RULES, 2000])
def test_last_rule_in_large_table_is_applied(spark, size):
    rules = [
        {"priority": n, "keyword": f"no. {n};", "utm_campaign": f"t{n}"}
        for n in range(size)
    ]
    rows = [
        order("1", june(1), product_category=f"Lamp NO. {size - 1};"),
        order("2", june(1)),
    ]
    inputs = frame(spark, ORDERS, rows), frame(spark, CAMPAIGN_RULES, rules)
    tagged = rule_table.tag_by_rules(*inputs)
    assert_rows(
        tagged.select("order_id", "utm_campaign"), [("1", f"t{size - 1}"), ("2", None)]
    )


def test_filling_default_tags_is_idempotent(spark, odd_dir):
    once = orders.with_default_tags(DataFolder(spark, odd_dir).orders()).drop("filled")
    twice = orders.with_default_tags(once)
    assert twice.filter("filled").isEmpty() and row_multiset(
        twice.drop("filled")
    ) == row_multiset(once)


def test_attribution_window_spans_days_1_to_30_after_paid_touch(spark):
    touch_date = june(1)
    paid = [
        order("paid", touch_date, utm_source=channel)
        for channel in ("yandex", "google")
    ]
    earlier = noon(touch_date).replace(hour=1)
    paid.append(order("paid", touch_date, utm_source="facebook", received_at=earlier))
    direct = [
        order(str(n), touch_date + timedelta(n), utm_source="direct")
        for n in (0, 1, 30, 31)
    ]
    attributed = orders.with_last_paid_channel(frame(spark, ORDERS, paid + direct))
    assert_rows(
        attributed.filter("order_id != 'paid'").select(
            "order_id", "credited_source", "touch_date"
        ),
        [
            ("0", None, None),
            ("1", "google", touch_date),
            ("30", "google", touch_date),
            ("31", None, None),
        ],
    )


def test_revenue_is_allocated_by_positive_spend(spark):
    costs = {"a": 10, "b": 30, "refund": -40}
    ads = [
        ad(june(1), campaign=name, cost_rub=Decimal(cost))
        for name, cost in costs.items()
    ]
    orders_df = frame(spark, ORDERS, [order("1", june(1))])
    allocated = shares.allocate_revenue_by_spend(frame(spark, ADS, ads), orders_df)
    assert_rows(
        allocated.select("campaign", "allocated_revenue"), [("a", 25.0), ("b", 75.0)]
    )


def test_order_is_allocated_by_clicks_in_eight_day_window(spark):
    ads = frame(
        spark,
        ADS,
        [ad(june(d), clicks=n) for d, n in {1: 99, 2: 1, 9: 3, 10: 99}.items()],
    )
    orders_df = frame(
        spark, ORDERS, [order("1", june(9)), order("unreached", june(18))]
    )
    allocated = shares.allocate_orders_by_recent_clicks(ads, orders_df).drop(
        "source", "campaign"
    )
    assert_rows(allocated, [(june(2), 0.25, 25.0), (june(9), 0.75, 75.0)])


def test_shared_tags_cluster_campaigns_transitively_within_source(spark, tmp_path):
    def make_rows(feed, *campaign_tags):
        return [
            feed_row(feed, 1, None, campaign=name, utm_campaign=tag)
            for name, tag in campaign_tags
        ]

    tables = {
        GOOGLE.table: make_rows(
            GOOGLE, "d1", "c1", "c2", "e2", "e3", "b3", ("x", ""), ("y", "")
        ),
        YANDEX.table: make_rows(YANDEX, "a1", (None, "1"), (None, "2"), "z2"),
    }
    actual = clusters.cluster_campaigns_by_tags(
        DataFolder(spark, write_folder(tmp_path, tables)).feed_rows()
    )
    expected = [(name, "b", 4) for name in "bcde"] + [
        (name, name, 1) for name in "xyaz"
    ]
    assert_rows(actual.drop("source"), expected)
