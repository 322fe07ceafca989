"""Ad group history as date ranges, built from normalized ads (one row per ad group and day)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lead,
    struct,
    unix_date,
)

from adledger.plans.ads import ad_sums, drop_null_dates
from adledger.schemas import AD_GROUP_KEY, INT, TAGS


def tag_periods(ads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ad group's tags. Missing days do not close a period."""
    date_window = Window.partitionBy(*AD_GROUP_KEY).orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tags = struct(*TAGS)
    row_number = col("number")
    next_row_number = coalesce(lead(row_number).over(date_window), col("ads") + 1)
    return (
        drop_null_dates(ads)
        .withColumns(
            {
                "retagged": ~tags.eqNullSafe(lag(tags).over(date_window)),
                "number": F.row_number().over(date_window),
                "ads": count("*").over(full_window),
            }
        )
        .filter("retagged")
        .select(
            *AD_GROUP_KEY,
            col("date").alias("valid_from"),
            lead("date").over(date_window).alias("valid_to"),
            *TAGS,
            (next_row_number - row_number).alias("days_reported"),
        )
    )


def find_flights(ads: DataFrame) -> DataFrame:
    """Find each ad group's runs of consecutive days with impressions, and the gap before each."""
    ad_group_window = Window.partitionBy(*AD_GROUP_KEY)
    # Gaps and islands: date minus row number is constant across consecutive days.
    flight_id = unix_date("date") - F.row_number().over(ad_group_window.orderBy("date"))
    previous_end = lag("end_date").over(ad_group_window.orderBy("start_date"))
    return (
        drop_null_dates(ads)
        .filter(col("impressions") > 0)
        .withColumn("flight", flight_id)
        .groupBy(*AD_GROUP_KEY, "flight")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast(INT).alias("days"),
            *ad_sums("cost_rub"),
        )
        .withColumn("pause_days", datediff("start_date", previous_end) - 1)
        .drop("flight")
    )
