"""The data mart: ad spend joined to revenue by date and UTM tags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from adledger.functions.money import round_money
from adledger.operators.by_date import reduce_by_date
from adledger.operators.frames import any_null, conform_to_schema, null_safe_join
from adledger.plans.ads import ad_sums, normalize
from adledger.plans.sales import JOIN_KEY, TAG_PAIR
from adledger.schemas import MART
from adledger.settings import DEFAULT_SETTINGS, Settings

SALES_MEASURES = ("orders", "revenue", "customers")


def build_mart(
    ads: DataFrame, sales: DataFrame, keys: Sequence[str] = MART.key
) -> DataFrame:
    """Aggregate traffic, spend and matching sales per date, source and campaign.

    Both sides are pre-aggregated by tag pair, so multiple ad groups or mediums cannot cause join
    fan-out. Campaigns that share a tag each get its full sales, campaigns without sales keep
    nulls, and sales with no matching ad that day are dropped.

    A popular tag skews the join key, but the sales side has only one row per date, paid channel
    and rule tag, regardless of order volume. It is therefore broadcast.

    ``keys`` may include columns functionally dependent on the mart key, such as partition columns.
    """
    ad_spend = ads.groupBy(*keys, *TAG_PAIR).agg(*ad_sums())
    tag_sales = sales.filter(~any_null(JOIN_KEY)).groupBy(*JOIN_KEY).agg(*_sales_sums())
    joined = ad_spend.join(broadcast(tag_sales), list(JOIN_KEY), "left")
    return _conform_to_mart(joined.groupBy(*keys).agg(*ad_sums(), *_sales_sums()))


def build_mart_for_storage(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Run :func:`build_mart` with one shuffle of the ads, which also partitions for writing."""
    # Sales use only the few rule tags. Null out all other ad tags to reduce shuffle size.
    sales_tags = sales.select("utm_campaign").dropna().distinct().collect()
    has_sales_tag = col("utm_campaign").isin([tag for (tag,) in sales_tags])
    ads = ads.withColumns({name: when(has_sales_tag, col(name)) for name in TAG_PAIR})
    return reduce_by_date(ads, MART.key, lambda df, keys: build_mart(df, sales, keys))


def build_mart_from_feeds(
    feed_rows: DataFrame, sales: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run :func:`build_mart` on raw ad rows, normalizing and aggregating in a single shuffle."""

    def normalize_and_aggregate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return build_mart(normalize(df, settings, [*keys, "ad_group"]), sales, keys)

    return reduce_by_date(feed_rows, MART.key, normalize_and_aggregate)


def join_ads_to_sales(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Left join ads to sales, giving each matched ad one row per ``sales_medium``."""
    return ads.join(
        sales.withColumnRenamed("utm_medium", "sales_medium"), list(JOIN_KEY), "left"
    )


def mart_joined_first(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the mart by joining first, then grouping by the mart key and the sales measures.

    When a tag has sales in several mediums, this splits a campaign's day into multiple rows or
    double-counts its spend. It exists to explain figures that were produced that way.
    """
    joined = join_ads_to_sales(ads, sales)
    return _conform_to_mart(joined.groupBy(*MART.key, *SALES_MEASURES).agg(*ad_sums()))


def mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows ``inserted`` or ``updated`` in ``new``, with old and new cost, orders and revenue."""
    measures = struct(*(name for name in MART.columns if name not in MART.key))
    old_measures = col("before")
    joined = null_safe_join(
        new, old.select(*MART.key, measures.alias("before")), MART.key, "left"
    )
    diff_columns = [
        column
        for name in ("cost_rub", "orders", "revenue")
        for column in (old_measures[name].alias(f"old_{name}"), col(name))
    ]
    change_type = (
        when(old_measures.isNull(), "inserted").otherwise("updated").alias("change")
    )
    return joined.filter(~old_measures.eqNullSafe(measures)).select(
        *MART.key, change_type, *diff_columns
    )


def _sales_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in SALES_MEASURES]


def _conform_to_mart(df: DataFrame) -> DataFrame:
    return conform_to_schema(
        df.withColumn("cost_rub", round_money(col("cost_rub"))), MART.schema
    )
