"""Generate a small dataset full of edge cases.

All data is synthetic, including the deliberately malformed strings. Values are sampled from
short lists so that nulls, duplicates and ties occur frequently.
"""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from adledger import schemas
from adledger.feeds import FACEBOOK, FEEDS, YANDEX, Feed
from tests import building
from tests.building import june

DAYS = [
    *map(june, range(10, 27)),
    None,
    date(2023, 12, 30),
    date(2024, 2, 29),
    date(2024, 9, 8),
    date(2024, 12, 31),
    date(2025, 2, 1),
]
CAMPAIGN_NAMES = ["Sun"] * 3 + [
    "sun",
    "Sun ",
    "",
    None,
    'Тепло, "Акция" 🌿\\\r\nx',
    "\ufffd",
    "🌿",
]
AD_GROUP_NAMES = ["A", "A", "B", " A", "", None]
TAGS = ["brand_solar"] * 4 + [
    "brand_heating",
    "Brand_Solar",
    "promo_1",
    "sun",
    "",
    None,
]
CHANNELS = ["google"] * 3 + [
    "yandex",
    "facebook",
    "direct",
    "organic",
    "email",
    "Google",
    "",
    None,
]
MEDIUMS = ["cpc", "cpc", "cpm", "", None]
CUSTOMERS = (
    ["CUST_0"] * 20
    + [f"CUST_{n}" for n in range(40)]
    + [" cust_007x9", "anon", "", None]
)
CATEGORIES = [
    "Solar kits",
    " solar KITS ",
    "smart SOLAR",
    'HEATING, 3/4"',
    "Smartheating",
    "ТЁПЛЫЕ полы",
    "100% wool",
    "ſolar",
    "x" * 3000 + "\nheating",
    " ",
    "",
    None,
]
BAD_NUMBERS = [
    "",
    " 1",
    "1\n",
    "--",
    "12,50",
    "1e3",
    "+1",
    "1.",
    "0.1234567",
    "1" * 19,
    "١",
]
BAD_DATES = [
    None,
    "",
    "Total",
    "30.06.2025",
    "2025-06-31",
    "2025-6-1",
    "2025-06-28\n",
    "0000-01-01",
]


def generate_tables(seed: int = 1) -> dict[schemas.TableSpec, list[dict]]:
    choice = Random(seed).choice
    orders = [_random_order(choice) for _ in range(500)]
    return {
        **{
            feed.table: [_random_feed_row(choice, feed, n) for n in range(-5, 300)]
            for feed in FEEDS
        },
        **{
            feed.report: [
                _random_report_row(choice, feed, n * 999) for n in range(-20, 200)
            ]
            for feed in (YANDEX, FACEBOOK)
        },
        schemas.GOOGLE_RESPONSES: [
            _random_response(choice, n * 5000) for n in range(40)
        ],
        schemas.ORDERS: orders + orders[:30],
        schemas.EXPORT_LINES: building.export_lines(
            *(_random_export_line(choice) for _ in range(120))
        ),
        schemas.CAMPAIGN_RULES: [
            {"priority": priority, "keyword": keyword, "utm_campaign": tag}
            for priority, keyword, tag in [
                (90, "", "anything"),
                (20, "Solar", "brand_solar"),
                (-1, "s_lar", "never"),
                (5, ".eating", "never"),
                (10, "0% ", "wool"),
                (30, "тёплые", "brand_heating"),
            ]
        ],
        schemas.USD_RATES: [
            {"rate_date": date(2024, 3, 1), "rub_per_usd": Decimal("91.0005")},
            {"rate_date": june(12), "rub_per_usd": Decimal("78.5")},
            {"rate_date": june(14), "rub_per_usd": None},
            {"rate_date": june(20), "rub_per_usd": Decimal("79.1234")},
        ],
    }


def _random_decimal(choice, *values: str | None) -> Decimal | None:
    value = choice(values)
    return None if value is None else Decimal(value)


def _random_timestamp(choice, day: date | None) -> datetime:
    delay = timedelta(
        days=choice([0, 0, 0, 1, 7, 8, 200, -1]), hours=choice([-12, 0, 0, 11.999])
    )
    return building.noon(day or june(20)) + delay


def _random_labels(choice, feed: Feed) -> dict:
    return {
        "campaign": choice(CAMPAIGN_NAMES),
        "ad_group": choice(AD_GROUP_NAMES),
        "utm_source": choice([feed.channel] * 20 + CHANNELS),
        "utm_medium": choice(MEDIUMS),
        "utm_campaign": choice(TAGS),
    }


def _random_feed_row(choice, feed: Feed, row_id: int) -> dict:
    day = choice(DAYS)
    return building.feed_row(
        feed,
        row_id,
        day,
        impressions=choice([800, 800, 3, 0, -8, None, 10**15]),
        clicks=choice([1, 7, 50, 0, -1, None]),
        cost=_random_decimal(
            choice, "1", "3", "0.005", "1.234567", "0", "-2.5", None, "999999999.999999"
        ),
        conversions=_random_decimal(choice, "0", "1", "2.5", "-1", None),
        ctr=_random_decimal(choice, "0.12", "0.11", None),
        slot=choice(["mobile", " Mobile ", "unknown", "tv\t", " ", None]),
        loaded_at=_random_timestamp(choice, day),
        **_random_labels(choice, feed),
    )


def _random_raw_date(choice) -> object:
    return choice(
        [*map(june, range(19, 31)), date(2025, 7, 1), date(2025, 5, 30)] * 4 + BAD_DATES
    )


def _random_raw_number(choice, *valid_values: str) -> str | None:
    return choice([*valid_values, "0", "-0", "007", "-3", None] * 25 + BAD_NUMBERS)


def _random_report_row(choice, feed: Feed, row_id: int) -> dict:
    return building.report_row(
        feed,
        row_id,
        _random_raw_date(choice),
        impressions=_random_raw_number(choice, "800"),
        clicks=_random_raw_number(choice, "7"),
        cost=_random_raw_number(choice, "1.0", "1.234567", "999999999999.999999"),
        conversions=_random_raw_number(choice, "2.50"),
        fetched_at=_random_timestamp(choice, june(29)),
        **_random_labels(choice, feed),
    )


def _random_response(choice, batch_id: int) -> dict:
    def random_result() -> dict | None:
        result = building.google_result(
            _random_raw_date(choice),
            choice(CAMPAIGN_NAMES),
            choice(AD_GROUP_NAMES),
            clicks=_random_raw_number(choice, "7"),
            cost_micros=_random_raw_number(choice, "1234567", "9" * 18, "1.5"),
            conversions=_random_raw_number(choice, "2.50"),
        )
        return choice(
            [result] * 20 + [result | {field: None} for field in result] + [None]
        )

    size = choice([None, 0, 1, 10, 20])
    results = None if size is None else [random_result() for _ in range(size)]
    return {
        "batch_id": batch_id,
        "results": results,
        "fetched_at": _random_timestamp(choice, june(29)),
    }


def _random_order(choice) -> dict:
    day = choice(
        [*DAYS, june(30), date(2025, 7, 31), date(2025, 5, 11), date(2025, 3, 31)]
    )
    ids = [f"ORD_20250610_{choice(range(150))}"] * 12 + [
        "ORD_20250631_1",
        "ord_1 ",
        "",
        None,
    ]
    return building.order(
        choice(ids),
        day,
        customer_id=choice(CUSTOMERS),
        order_amount_rub=_random_decimal(
            choice, "100", "100", "0.01", "-50.55", "0", None, "123456789.99"
        ),
        product_category=choice(CATEGORIES),
        utm_source=choice(CHANNELS),
        utm_medium=choice(MEDIUMS),
        utm_campaign=choice(["google_campaign", "brand_solar", " ", "", None]),
        received_at=_random_timestamp(choice, day),
    )


def _random_export_line(choice) -> str:
    fields = _random_order(choice)
    fields |= choice(
        [{}] * 8 + [{"order_date": choice(BAD_DATES)}, {"order_amount_rub": "1.234"}]
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(fields[name] for name in schemas.ORDER_FIELDS)
    line = buffer.getvalue().removesuffix("\r\n")
    header = ",".join(schemas.ORDER_FIELDS)
    return choice(
        [line] * 25
        + [f"{line},", "a,b", "", " ", "# note", "#,,,,,,,", ",,,,,,,", header]
    )
