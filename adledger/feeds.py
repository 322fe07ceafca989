"""Declarative feed definitions that let the three ad platforms share one code path."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from adledger import schemas
from adledger.schemas import TAGS, TableSpec


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of an ad platform's daily statistics feed.

    Attributes:
        source: The feed's label in the derived tables.
        channel: The expected ``utm_source`` of the platform's links.
        currency: The billing currency.
        table: The spec of the raw table.
        report: The spec of the landed reports.
        names: Mapping from common column names to platform-specific ones.
    """

    source: str
    channel: str
    currency: str
    table: TableSpec
    report: TableSpec
    names: Mapping[str, str]

    def to_common(self, df: DataFrame) -> DataFrame:
        """Map raw table rows to the common schema and add a ``source`` column."""
        common_cols = ("row_id", "date", *self.names, *TAGS, "loaded_at")
        platform_cols = (self.names.get(name, name) for name in common_cols)
        return df.select(lit(self.source), *platform_cols).toDF("source", *common_cols)

    def to_own(self, df: DataFrame) -> DataFrame:
        """Rename common columns to their platform-specific names."""
        return df.toDF(*(self.names.get(name, name) for name in df.columns))


GOOGLE = Feed(
    source="google_ads",
    channel="google",
    currency="USD",
    table=schemas.GOOGLE_ADS,
    report=schemas.GOOGLE_RESPONSES,
    names={
        "campaign": "campaign_name",
        "ad_group": "ad_group_name",
        "impressions": "impressions",
        "clicks": "clicks",
        "cost": "cost_usd",
        "conversions": "conversions",
        "slot": "device",
    },
)

YANDEX = Feed(
    source="yandex_direct",
    channel="yandex",
    currency="RUB",
    table=schemas.YANDEX_DIRECT,
    report=schemas.YANDEX_REPORT,
    names={
        "campaign": "campaign_title",
        "ad_group": "banner_group",
        "impressions": "shows",
        "clicks": "clicks_count",
        "cost": "spend_rub",
        "conversions": "leads",
        "slot": "device_type",
    },
)

FACEBOOK = Feed(
    source="facebook_ads",
    channel="facebook",
    currency="USD",
    table=schemas.FACEBOOK_ADS,
    report=schemas.FACEBOOK_REPORT,
    names={
        "campaign": "campaign",
        "ad_group": "ad_set",
        "impressions": "impr",
        "clicks": "clk",
        "cost": "spent_usd",
        "conversions": "actions",
        "slot": "placement",
    },
)

FEEDS = (GOOGLE, YANDEX, FACEBOOK)
DOLLAR_FEEDS = tuple(feed for feed in FEEDS if feed.currency == "USD")


def feed_channel() -> Column:
    """Map a row's ``source`` to its feed's channel, regardless of the row's UTM tags."""
    return coalesce(
        *(when(col("source") == feed.source, feed.channel) for feed in FEEDS)
    )
