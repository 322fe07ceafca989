"""Data quality checks on the raw tables, before deduplication."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    struct,
    when,
)

from adledger.feeds import feed_channel
from adledger.functions.money import percent, sum_or_zero
from adledger.functions.tags import normalize_text, null_if_empty, slug
from adledger.operators.frames import any_null, union_all
from adledger.operators.groups import with_group_minimum
from adledger.schemas import CAMPAIGN_KEY, INT, LONG, METRICS, TAGS, TableSpec
from adledger.scratch import materialize

_KEY = ("date", "campaign", "ad_group")


def summarize_coverage(tables: Mapping[TableSpec, DataFrame], as_of: date) -> DataFrame:
    """Return each table's row count, date range, missing days in that range and lag in days."""

    def profile_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        daily_counts = df.groupBy(col(spec.date_column).alias("day")).count()
        first_date, last_date = F.min("day"), F.max("day")
        return daily_counts.agg(
            lit(spec.name).alias("table_name"),
            sum_or_zero("count", LONG).alias("row_count"),
            sum_or_zero(when(isnull("day"), col("count")), LONG).alias("null_dates"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (datediff(last_date, first_date) + 1 - count("day"))
            .cast(INT)
            .alias("missing_days"),
            datediff(lit(as_of), last_date).alias("days_behind"),
        )

    return union_all(profile_table(spec, df) for spec, df in tables.items())


def find_duplicate_keys(feed_rows: DataFrame) -> DataFrame:
    """Return duplicate keys with counts of rows (``copies``) and metric and tag ``versions``."""
    versions = feed_rows.groupBy("source", *_KEY, *METRICS, *TAGS).agg(
        count("*").alias("copies"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    key_counts = versions.groupBy("source", *_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
    )
    return key_counts.filter(col("copies") > 1)


def count_daily_quality_issues(feed_rows: DataFrame) -> DataFrame:
    """Count rows that would distort the mart or could never match a sale, by source and date."""
    issue_conditions = {
        "null_key": any_null(_KEY),
        "null_metric": any_null(METRICS),
        "negative_metric": least(*METRICS) < 0,
        "clicks_over_impressions": col("clicks") > col("impressions"),
        "wrong_channel": ~col("utm_source").eqNullSafe(feed_channel()),
        "untagged": null_if_empty(col("utm_campaign")).isNull(),
    }
    issue_counts = [
        count_if(condition).alias(name) for name, condition in issue_conditions.items()
    ]
    return feed_rows.groupBy("source", "date").agg(
        count("*").alias("row_count"), *issue_counts
    )


def summarize_slug_usage(feed_rows: DataFrame) -> DataFrame:
    """Return each campaign's slug with counts of rows whose tag matches, is missing or differs."""
    tag = col("tag")
    conditions = {
        "rows_matching": tag == col("slug"),
        "rows_untagged": tag.isNull(),
        "rows_other": tag.isNotNull() & ~tag.eqNullSafe(col("slug")),
    }
    return (
        feed_rows.groupBy(
            *CAMPAIGN_KEY, null_if_empty(col("utm_campaign")).alias("tag")
        )
        .count()
        .withColumn("slug", slug("campaign"))
        .groupBy(*CAMPAIGN_KEY, "slug")
        .agg(
            *(
                sum_or_zero(when(conditions[k], col("count")), LONG).alias(k)
                for k in conditions
            )
        )
    )


def check_click_rates(
    facebook_rows: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Recompute each Facebook row's CTR and flag exported values off by more than ``tolerance``."""
    rates = facebook_rows.select(
        "row_id",
        percent(col("clk"), col("impr")).alias("ctr_percent"),
        col("ctr").alias("stored_ctr"),
    )
    abs_diff = F.abs(col("ctr_percent") - col("stored_ctr"))
    return rates.withColumn("disagrees", abs_diff > lit(tolerance))


def find_spelling_variants(feed_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Find variants of names, tags and customer ids that differ only in case or surrounding spaces.

    All string comparisons are exact, so a variant splits a campaign or customer in two, or stops
    an ad from joining to its sales. The most frequent spelling is treated as canonical, with ties
    going to the one that sorts first.
    """
    field_values = union_all(
        [
            feed_rows.unpivot([], ["campaign", "ad_group", *TAGS], "field", "spelling"),
            orders.unpivot([], ["customer_id", *TAGS], "field", "spelling"),
        ]
    )
    spelling_counts = (
        field_values.dropna()
        .groupBy("field", "spelling")
        .agg(count("*").alias("row_count"))
    )
    sort_key = struct((-col("row_count")).alias("rarity"), "spelling")
    spellings = materialize(spelling_counts, "spellings").withColumns(
        {"text": normalize_text("spelling"), "standing": sort_key}
    )
    canonical = col("usual")
    return (
        with_group_minimum(spellings, ["field", "text"], "standing", "usual")
        .filter(col("spelling") != canonical["spelling"])
        .select(
            *spelling_counts.columns,
            canonical["spelling"].alias("usual_spelling"),
            (-canonical["rarity"]).alias("usual_row_count"),
        )
    )
