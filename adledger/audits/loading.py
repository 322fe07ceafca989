"""Audits of incremental loads. Input report rows must already be validated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from adledger.feeds import FEEDS
from adledger.functions.dates import arrival_delay
from adledger.operators.frames import null_safe_join, create_small_dataframe
from adledger.operators.ordering import with_previous
from adledger.plans.ads import newest_rows
from adledger.schemas import DATE, LONG, METRIC_SUM, METRICS, STRING, schema
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sources.reports import REPORT_KEY, REPORT_ORDER, get_latest_report_rows

# Record ids are unique, so dropping this many low bits yields buckets of bounded size.
_BUCKET_BITS = 14


def get_cursors(feed_rows: DataFrame) -> dict[str, date | None]:
    """Return the latest stored date for each feed."""
    latest_dates = dict(feed_rows.groupBy("source").agg(F.max("date")).collect())
    return {feed.source: latest_dates.get(feed.source) for feed in FEEDS}


def get_pending_ranges(
    feed_rows: DataFrame, as_of: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the date range to request from the ad platform for each feed's next load."""
    ranges = []
    for source, cursor in get_cursors(feed_rows).items():
        start = settings.load_start(cursor, as_of)
        ranges.append((source, cursor, start, as_of, max((as_of - start).days + 1, 0)))
    output_schema = schema(
        source=STRING, last_date=DATE, start_date=DATE, end_date=DATE, days=LONG
    )
    return create_small_dataframe(feed_rows.sparkSession, ranges, output_schema)


def find_gaps_behind_cursor(feed_rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Find reported keys up to each feed's cursor whose stored rows are ``missing`` or ``stale``."""
    cursor = coalesce(
        *(
            when(col("source") == source, lit(day).cast(DATE))
            for source, day in get_cursors(feed_rows).items()
        )
    )
    metrics = struct(*METRICS)
    stored = col("stored")
    reported = col("reported")
    reported_rows = materialize(
        get_latest_report_rows(reports.filter(col("date") <= cursor)), "reported"
    )
    # Reports span weeks while the tables span years, so scan only from the first reported date.
    first_reported_date = lit(reported_rows.agg(F.min("date")).first()[0]).cast(DATE)
    stored_rows = newest_rows(feed_rows.filter(col("date") >= first_reported_date))
    joined = null_safe_join(
        reported_rows.select(*REPORT_KEY, metrics.alias("reported")),
        stored_rows.select(*REPORT_KEY, metrics.alias("stored")),
        REPORT_KEY,
        "left",
    )
    return joined.filter(~stored.eqNullSafe(reported)).select(
        *REPORT_KEY,
        when(stored.isNull(), "missing").otherwise("stale").alias("problem"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in ("clicks", "cost", "conversions")
            for side in ("stored", "reported")
        ),
    )


def summarize_restatements(reports: DataFrame) -> DataFrame:
    """Summarize how often and by how much refetched metrics changed, by source and age in days."""
    bucket = shiftright("record_id", _BUCKET_BITS)
    previous = col("previous")
    metric_deltas = [
        F.sum(zeroifnull(name) - zeroifnull(previous[name]))
        .cast(dtype)
        .alias(f"{name}_change")
        for name, dtype in {
            "clicks": LONG,
            "cost": METRIC_SUM,
            "conversions": METRIC_SUM,
        }.items()
    ]
    return (
        with_previous(reports, REPORT_KEY, REPORT_ORDER, bucket, METRICS)
        .filter(previous.isNotNull())
        .groupBy("source", arrival_delay("fetched_at", "date").alias("age_days"))
        .agg(
            count("*").alias("repulls"),
            count_if(previous != struct(*METRICS)).alias("changed"),
            *metric_deltas,
        )
    )
