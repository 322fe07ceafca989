"""Campaign and ad group reports. Each takes normalized ads as input."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    floor,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
)

from adledger.functions.dates import month_start, week_start
from adledger.functions.money import safe_divide
from adledger.operators.series import fill_calendar
from adledger.plans.ads import ad_sums, ad_totals, drop_null_dates
from adledger.schemas import AD_GROUP_KEY, CAMPAIGN_KEY, INT
from adledger.scratch import materialize


def monthly_kpis(ads: DataFrame) -> DataFrame:
    """Return monthly totals, CTR, CPC, CPM, conversion rate and CPA for each campaign."""
    monthly = (
        drop_null_dates(ads)
        .groupBy(month_start("date").alias("month"), *CAMPAIGN_KEY)
        .agg(*ad_sums())
    )
    return monthly.withColumns(
        {
            "ctr": safe_divide("clicks", "impressions"),
            "cpc": safe_divide("cost_rub", "clicks"),
            "cpm": safe_divide(col("cost_rub") * 1000, "impressions"),
            "conversion_rate": safe_divide("conversions", "clicks"),
            "cpa": safe_divide("cost_rub", "conversions"),
        }
    )


def compute_subtotals(ads: DataFrame) -> DataFrame:
    """Return ad group, campaign and source subtotals and a grand total, labelled by ``level``."""
    # A rollup duplicates each row once per level, so pre-aggregate across dates first.
    ad_groups = ads.groupBy(*AD_GROUP_KEY).agg(count("*").alias("ad_days"), *ad_sums())
    agg_exprs = [coalesce(F.sum("ad_days"), lit(0)).alias("ad_days"), *ad_sums()]
    levels = lit(["ad_group", "campaign", "source"])
    subtotals = ad_groups.groupingSets(
        [AD_GROUP_KEY, CAMPAIGN_KEY, ["source"]], *AD_GROUP_KEY
    ).agg(levels[bit_count(grouping_id())].alias("level"), *agg_exprs)
    # Unlike a rollup, a global aggregate returns one row even when the input is empty.
    grand_total = ad_groups.agg(lit("total").alias("level"), *agg_exprs)
    result = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return result.select("level", *(name for name in result.columns if name != "level"))


def week_over_week(ads: DataFrame) -> DataFrame:
    """Compare each campaign's weekly totals with the previous calendar week, if it had ads then."""
    weekly = (
        drop_null_dates(ads)
        .groupBy(week_start("date").alias("week_start"), *CAMPAIGN_KEY)
        .agg(*ad_sums("cost_rub", "conversions"))
    )
    week_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(week_window)) == 7
    previous_columns = {
        f"prev_{name}": when(is_consecutive, lag(name).over(week_window))
        for name in ("cost_rub", "conversions")
    }
    cost_change = safe_divide(col("cost_rub") - col("prev_cost_rub"), "prev_cost_rub")
    return weekly.withColumns(previous_columns).withColumn("cost_change", cost_change)


def leaders(ads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top campaigns by conversions per month and source, with their share of spend."""
    group_keys = ["month", "source"]
    campaigns = materialize(
        ads.dropna(subset=["date", "campaign"])
        .groupBy(month_start("date").alias("month"), *CAMPAIGN_KEY)
        .agg(*ad_totals("conversions", "cost_rub")),
        "campaign-months",
    )
    # If the window computes only the rank, Spark keeps just each task's top rows before the shuffle.
    # The total is therefore joined in rather than computed over the same window.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("conversions"), "cost_rub", "campaign"
    )
    ranked = campaigns.withColumn("rank", row_number().over(rank_window))
    totals = campaigns.groupBy(*group_keys).agg(F.sum("cost_rub").alias("total"))
    return (
        ranked.filter(col("rank") <= top_n)
        .join(totals, group_keys)
        .withColumn("cost_share", safe_divide("cost_rub", "total"))
        .select(
            *group_keys, "rank", "campaign", "conversions", "cost_rub", "cost_share"
        )
    )


def weekly_grid(ads: DataFrame, start: date, end: date) -> DataFrame:
    """Return zero-filled totals per known ad group and seven-day period from ``start`` to ``end``."""
    measures = ("impressions", "clicks", "cost_rub")
    week_index = floor(datediff("date", lit(start)) / 7).cast(INT)
    week = date_add(lit(start), week_index * 7)
    in_range = week.between(start, end)
    # Ads outside these weeks are excluded from the totals, but their ad groups still get rows.
    weekly = (
        ads.select(
            *AD_GROUP_KEY,
            when(in_range, week).otherwise(lit(start)).alias("week_start"),
            *(when(in_range, col(name)).alias(name) for name in ("date", *measures)),
        )
        .groupBy(*AD_GROUP_KEY, "week_start")
        .agg(count("date").alias("days_reported"), *ad_sums(*measures))
    )
    return fill_calendar(
        weekly, AD_GROUP_KEY, "week_start", start, end, step_days=7
    ).fillna(0)
