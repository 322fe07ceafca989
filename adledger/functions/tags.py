"""Expressions that derive UTM tags from names and channels and attribute orders to campaigns."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, lower, replace, trim, when

from adledger.schemas import STRING
from adledger.settings import DEFAULT_SETTINGS, Settings

# Default utm_medium for each paid channel.
_DEFAULT_MEDIUMS = {"google": "cpc", "yandex": "cpc", "facebook": "paid_social"}

# Channels whose traffic is not associated with a campaign.
CHANNELS_WITHOUT_CAMPAIGNS = ("direct", "organic")


def first_matching_label(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    labels = (when(condition, label) for condition, label in cases)
    return coalesce(*labels, lit(None).cast(STRING))


def null_if_empty(column: Column) -> Column:
    """Replace empty strings with null."""
    return when(column != "", column)


def normalize_text(col_name: str) -> Column:
    """Trim and lowercase a string column for comparison, returning null if the result is empty."""
    return lower(null_if_empty(trim(col_name)))


def slug(col_name: str) -> Column:
    """Convert a campaign name to a tag by lowercasing it and replacing spaces with underscores."""
    return replace(lower(col_name), lit(" "), lit("_"))


def contains_keyword(col_name: str, keyword: str) -> Column:
    """Check whether a string column contains a literal keyword, ignoring ASCII case."""
    return col(col_name).rlike(f"(?i){re.escape(keyword)}")


def is_paid(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Check whether ``utm_source`` exactly matches a paid channel. The result is never null."""
    return col("utm_source").isNotNull() & col("utm_source").isin(
        *settings.paid_channels
    )


def product_line(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the tag of the first rule matching ``product_category``, regardless of channel."""
    return first_matching_label(
        (contains_keyword("product_category", keyword), tag)
        for keyword, tag in settings.rules
    )


def attributed_tag(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return an order's campaign tag: its product line for paid channels, otherwise null.

    The order's ``utm_campaign`` is ignored because it only names the channel and matches no ad.
    """
    return when(is_paid(settings), product_line(settings))


def default_medium(channel: Column) -> Column:
    """Return the default medium for a paid channel, or null for other channels."""
    return first_matching_label(
        (channel == name, medium) for name, medium in _DEFAULT_MEDIUMS.items()
    )


def default_campaign(channel: Column) -> Column:
    """Return ``<channel>_campaign``, or null if the channel is missing or has no campaigns."""
    has_campaigns = ~channel.isin("", *CHANNELS_WITHOUT_CAMPAIGNS)
    return when(has_campaigns, concat(channel, lit("_campaign")))
