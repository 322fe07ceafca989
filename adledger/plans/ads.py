"""Normalization of the three ad feeds to a common schema and currency."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from adledger.feeds import DOLLAR_FEEDS
from adledger.functions.money import sum_or_zero
from adledger.operators.by_date import reduce_by_date
from adledger.operators.merge import checksum, get_latest_per_key
from adledger.schemas import (
    ADS,
    CAMPAIGN_KEY,
    LONG,
    METRIC_IN_ROUBLES,
    METRIC_SUM,
    METRICS,
    TAGS,
)
from adledger.settings import DEFAULT_SETTINGS, Settings

# Additive columns of the normalized ads, mapped to the data types of their sums.
AD_MEASURES = {
    "impressions": LONG,
    "clicks": LONG,
    "cost_rub": METRIC_SUM,
    "conversions": METRIC_SUM,
}

# A null ``row_id`` sorts first: loads insert rows without one, and only for new keys, so any
# other row with the same key is newer.
_MIN_ROW_ID = -(2**63)


def newest_rows(
    feed_rows: DataFrame, keys: Sequence[str] = ADS.key, summed: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate feed rows, keeping the latest import (highest ``row_id``) for each key."""
    return get_latest_per_key(
        feed_rows, keys, coalesce("row_id", lit(_MIN_ROW_ID)), summed
    )


def cost_in_roubles(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return ``cost`` in roubles, converting dollar feeds at the fixed rate without rounding."""
    is_usd = col("source").isin([feed.source for feed in DOLLAR_FEEDS])
    converted = col("cost") * lit(settings.rub_per_usd)
    return when(is_usd, converted).otherwise(col("cost")).cast(METRIC_IN_ROUBLES)


def with_checksum(
    feed_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``raw_checksum``, a per-row hash of every input that affects the normalized ads."""
    inputs = ("row_id", *ADS.key, *METRICS, *TAGS, lit(float(settings.rub_per_usd)))
    return feed_rows.withColumn("raw_checksum", checksum(*inputs))


def normalize(
    feed_rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = ADS.key,
) -> DataFrame:
    """Deduplicate by date, campaign, ad group and source, and convert cost to roubles.

    A ``raw_checksum`` column indicates that the ads will be stored. Each ad then gets the sum of
    its raw rows' checksums, and the ``fixed_rate`` used for conversion.

    ``keys`` may include extra columns that are functionally dependent on the ad key; these are kept.
    """
    return _with_rouble_cost(
        newest_rows(feed_rows, keys, summed=["raw_checksum"]), settings, keys
    )


def normalize_for_storage(
    feed_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like :func:`normalize`, but add checksums and partition so writing needs no extra shuffle."""
    deduplicate = partial(newest_rows, summed=["raw_checksum"])
    return _with_rouble_cost(
        reduce_by_date(with_checksum(feed_rows, settings), ADS.key, deduplicate),
        settings,
    )


def _with_rouble_cost(
    deduped: DataFrame, settings: Settings, keys: Sequence[str] = ADS.key
) -> DataFrame:
    ads = deduped.withColumn("cost_rub", cost_in_roubles(settings))
    if "raw_checksum" in ads.columns:
        ads = ads.withColumn("fixed_rate", lit(float(settings.rub_per_usd)))
    output_columns = dict.fromkeys([*ADS.columns, *keys])
    return ads.select([name for name in output_columns if name in ads.columns])


def ad_sums(*measures: str) -> list[Column]:
    """Return sum expressions for the given ad measures (default: all four), keeping their names."""
    return [
        F.sum(name).cast(AD_MEASURES[name]).alias(name)
        for name in measures or AD_MEASURES
    ]


def ad_totals(*measures: str) -> list[Column]:
    """Sum the given measures like :func:`ad_sums`, but with 0 instead of null."""
    return [sum_or_zero(name, AD_MEASURES[name]).alias(name) for name in measures]


def drop_null_dates(df: DataFrame, date_column: str = "date") -> DataFrame:
    """Drop rows where ``date_column`` is null."""
    return df.filter(col(date_column).isNotNull())


def aggregate_campaign_days(ads: DataFrame) -> DataFrame:
    """Sum ad measures across ad groups, to one row per date, source and campaign."""
    return ads.groupBy("date", *CAMPAIGN_KEY).agg(*ad_sums())
