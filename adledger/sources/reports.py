"""Flatten, validate and cast landed platform reports.

A report row is valid if its date is a calendar date in ``yyyy-MM-dd`` format and each metric is
null or a plain number that fits its column type. A row is identified by its ``record_id`` and its
``position`` within that record; a higher pair indicates a newer row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode, struct, when
from pyspark.sql.types import DataType

from adledger.feeds import GOOGLE, Feed
from adledger.functions.money import micros_to_units
from adledger.functions.parsing import safe_casts, is_castable
from adledger.functions.tags import default_medium, first_matching_label, slug
from adledger.operators.merge import get_latest_per_key
from adledger.schemas import DATE, LONG, METRIC, METRICS, TAGS
from adledger.settings import DEFAULT_SETTINGS, Settings

REPORT_KEY = ("source", "date", "campaign", "ad_group")
REPORT_ORDER = ("record_id", "position")


def parse_valid_rows(
    feed: Feed,
    raw_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Return valid, typed rows dated ``start`` to ``end`` inclusive, in the feed's currency."""
    # ISO dates sort lexicographically, and a filter on the string can be pushed down to the scan.
    in_range = col("date").between(start.isoformat(), end.isoformat())
    return accepted(feed, validate_rows(feed, raw_df).filter(in_range), settings)


def get_malformed_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return malformed rows, uncast, with the first invalid ``field`` and its ``raw_value``."""
    return rejected(validate_rows(feed, raw_df))


def validate_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Flatten report rows without casting and add the first invalid ``field``, or null if valid."""
    return _flatten(feed, raw_df).withColumn("field", _first_invalid_field(feed))


def accepted(
    feed: Feed, validated_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the valid rows from :func:`validate_rows`, cast to their target types."""
    columns = safe_casts(_field_types(feed))
    if feed is GOOGLE:
        columns |= {"cost": micros_to_units(columns["cost"]), **_google_tags(settings)}
    return validated_df.filter(isnull("field")).drop("field").withColumns(columns)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the malformed rows from :func:`validate_rows`, with the invalid ``raw_value``."""
    field = col("field")
    raw_value = coalesce(
        *(when(field == name, col(name)) for name in ("date", *METRICS))
    )
    return validated_df.filter(field.isNotNull()).withColumn("raw_value", raw_value)


def parse_google_rows(
    responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return valid rows with Google's column names, including ``batch_id`` and ``position``."""
    return to_google_columns(parse_valid_rows(GOOGLE, responses, settings))


def to_google_columns(typed_df: DataFrame) -> DataFrame:
    """Map typed report rows to Google's column names."""
    google_df = GOOGLE.to_own(typed_df).drop("source", "fetched_at")
    return google_df.withColumnRenamed("record_id", "batch_id")


def get_latest_report_rows(reports: DataFrame) -> DataFrame:
    """Return the latest row per ad group and day, since platforms restate metrics until final."""
    return get_latest_per_key(reports, REPORT_KEY, struct(*REPORT_ORDER))


def to_raw_table_rows(feed: Feed, reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Project typed report rows to the raw table's columns, using the feed's column names."""
    return feed.to_own(
        reports.select("date", "campaign", "ad_group", *METRICS, *TAGS, *extra_columns)
    )


def _flatten(feed: Feed, raw_df: DataFrame) -> DataFrame:
    source = lit(feed.source).alias("source")
    if feed is not GOOGLE:
        return raw_df.select(
            source,
            col("row_id").alias("record_id"),
            lit(0).alias("position"),
            "fetched_at",
            "date",
            *(
                col(feed.names[name]).alias(name)
                for name in ("campaign", "ad_group", *METRICS)
            ),
            *TAGS,
        )
    exploded_df = raw_df.select("*", posexplode("results").alias("position", "result"))
    return exploded_df.select(
        source,
        col("batch_id").alias("record_id"),
        "position",
        "fetched_at",
        col("result.segments.date").alias("date"),
        col("result.campaign.name").alias("campaign"),
        col("result.ad_group.name").alias("ad_group"),
        col("result.metrics.impressions").alias("impressions"),
        col("result.metrics.clicks").alias("clicks"),
        col("result.metrics.cost_micros").alias("cost"),
        col("result.metrics.conversions").alias("conversions"),
    )


def _field_types(feed: Feed) -> dict[str, DataType]:
    cost_type = LONG if feed is GOOGLE else METRIC
    return {
        "date": DATE,
        "impressions": LONG,
        "clicks": LONG,
        "cost": cost_type,
        "conversions": METRIC,
    }


def _first_invalid_field(feed: Feed) -> Column:
    cast_failures = [
        (~is_castable(name, dtype), name) for name, dtype in _field_types(feed).items()
    ]
    return first_matching_label([(isnull("date"), "date"), *cast_failures])


def _google_tags(settings: Settings) -> dict[str, Column]:
    channel = lit(GOOGLE.channel)
    tag = settings.google_campaign_tag
    return {
        "utm_source": channel,
        "utm_medium": default_medium(channel),
        "utm_campaign": slug("campaign") if tag is None else lit(tag),
    }
