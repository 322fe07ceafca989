"""Edge case tests for column expressions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, when

from adledger import Rule, Settings
from adledger.functions import dates, keys, money, parsing, tags
from adledger.operators.frames import create_small_dataframe
from adledger.schemas import DATE, LONG, METRIC, STRING, schema
from tests.building import june


def assert_column_cases(spark, column, cases, **input_types):
    """Check a column expression against ``{input: expected}``; use tuples for multiple inputs."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    actual = (
        create_small_dataframe(spark, rows, schema(**input_types))
        .select(column)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in actual))) == cases


def parse_if_valid(col_name, data_type):
    return when(
        parsing.is_castable(col_name, data_type),
        parsing.safe_casts({col_name: data_type})[col_name],
    )


# The malformed dates and numbers below are synthetic test data.


def test_only_valid_iso_dates_are_parsed(spark):
    invalid = [
        "2025-02-29",
        "2025-6-1",
        " 2025-06-01",
        "2025-06-01\n",
        "2025-06-01T00",
        "",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_column_cases(spark, parse_if_valid("text", DATE), cases, text=STRING)


def test_numbers_are_parsed_only_if_cast_is_lossless(spark):
    invalid = ["1e3", "1,5", ".5", "1.", "+1", " 1", "0.1234567", "1" * 13, "NaN", ""]
    cases = {"-0.000001": Decimal("-0.000001"), "007": 7} | dict.fromkeys(invalid)
    assert_column_cases(spark, parse_if_valid("text", METRIC), cases, text=STRING)


def test_null_is_castable_but_empty_string_is_not(spark):
    cases = {None: True, "9" * 18: True, "": False, "1" * 19: False, "1.0": False}
    assert_column_cases(spark, parsing.is_castable("text", LONG), cases, text=STRING)


def test_micros_convert_exactly(spark):
    cases = {
        1: Decimal("0.000001"),
        10**18 - 1: Decimal("999999999999.999999"),
        None: None,
    }
    assert_column_cases(spark, money.micros_to_units(col("micros")), cases, micros=LONG)


def test_money_rounds_half_away_from_zero(spark):
    pairs = [
        ("0.005", "0.01"),
        ("-0.005", "-0.01"),
        ("0.004999", "0"),
        ("2.675", "2.68"),
    ]
    cases = {Decimal(amount): Decimal(rounded) for amount, rounded in pairs}
    assert_column_cases(spark, money.round_money(col("amount")), cases, amount=METRIC)


def test_safe_divide_returns_null_for_zero_or_null_divisor(spark):
    cases = {(1, 4): 0.25, (1, 0): None, (1, None): None, (None, 1): None}
    assert_column_cases(spark, money.safe_divide("a", "b"), cases, a=LONG, b=LONG)


_LONGS = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.tuples(_LONGS, _LONGS), max_size=50))
@example([(1, 800), (-1, 800), (1, 0), (10**16, 8 * 10**18 + 1), (-(2**63), -1)])
def test_percent_matches_exact_arithmetic(spark, pairs):
    def exact_percent(part, whole):
        hundredths = int(abs(Fraction(10_000 * part, whole)) + Fraction(1, 2))
        return Decimal(hundredths if part * whole > 0 else -hundredths).scaleb(-2)

    cases = {
        (part, whole): exact_percent(part, whole) if whole else None
        for part, whole in pairs
    }
    assert_column_cases(
        spark, money.percent(col("part"), col("whole")), cases, part=LONG, whole=LONG
    )


def test_slug_does_not_trim_or_collapse_whitespace(spark):
    cases = {" Warm  ПОЛ\t": "_warm__пол\t", "": "", None: None}
    assert_column_cases(spark, tags.slug("name"), cases, name=STRING)


def test_first_matching_rule_tags_paid_orders_only(spark):
    cases = {
        ("google", "smart SOLAR kit"): "brand_solar",
        ("yandex", "Heating\nsmartly"): "brand_smarthome",
        ("facebook", "preHEATING"): "brand_heating",
        ("google", "ſolar"): None,
        ("google", None): None,
        ("Google", "solar"): None,
        ("direct", "solar"): None,
        (None, "solar"): None,
    }
    assert_column_cases(
        spark, tags.attributed_tag(), cases, utm_source=STRING, product_category=STRING
    )


def test_custom_keywords_are_matched_literally(spark):
    settings = Settings(paid_channels=("email",), rules=(Rule("a.c (5%)", "odd"),))
    cases = {
        ("email", "xA.C (5%)"): "odd",
        ("email", "abc 5%"): None,
        ("google", "a.c (5%)"): None,
    }
    assert_column_cases(
        spark,
        tags.attributed_tag(settings),
        cases,
        utm_source=STRING,
        product_category=STRING,
    )


def test_channel_defaults(spark):
    channel = col("channel")
    cases = {
        "yandex": ["cpc", "yandex_campaign"],
        "facebook": ["paid_social", "facebook_campaign"],
        "Direct": [None, "Direct_campaign"],
    } | dict.fromkeys(["direct", "organic", "", None], [None, None])
    defaults = array(tags.default_medium(channel), tags.default_campaign(channel))
    assert_column_cases(spark, defaults, cases, channel=STRING)


def test_business_keys(spark):
    order_cases = {(june(1), 12): "ORD_20250601_12", (None, 0): None}
    assert_column_cases(
        spark, keys.order_key(col("day"), col("n")), order_cases, day=DATE, n=LONG
    )
    customer_cases = {" cust_007x9": "CUST_007", "anon": None, "٣": None, None: None}
    assert_column_cases(spark, keys.customer_key(col("id")), customer_cases, id=STRING)
    date_cases = {
        " ord_20250601_3": june(1),
        "ORD_20250631_3": None,
        "2025": None,
        "": None,
    }
    assert_column_cases(
        spark, keys.parse_order_key_date(col("id")), date_cases, id=STRING
    )


def test_is_in_dates_matches_null_date(spark):
    cases = {june(1): True, june(2): False, None: True}
    assert_column_cases(
        spark, dates.is_in_dates("day", {june(1), None}), cases, day=DATE
    )


def test_weeks_start_on_monday(spark):
    cases = {
        june(1): date(2025, 5, 26),
        june(2): june(2),
        date(2025, 1, 1): date(2024, 12, 30),
    }
    assert_column_cases(spark, dates.week_start("day"), cases, day=DATE)
