"""Attribution queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from adledger.attribution import clusters, journeys, orders, rule_table, shares
from adledger.schemas import CAMPAIGN_RULES, TAGS
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sources.folder import DataFolder


def attribute_campaign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each order to a campaign based on its channel and product category."""
    columns = (
        "order_id",
        "order_date",
        "order_amount_rub",
        "product_category",
        "utm_source",
    )
    return orders.with_campaign(
        DataFolder(spark, data_dir).orders().select(*columns), settings
    )


def fill_order_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's UTM tags, filling missing values with channel defaults."""
    orders_df = DataFolder(spark, data_dir).orders()
    return orders.with_default_tags(orders_df.select("order_id", "order_date", *TAGS))


def last_paid_channel(
    spark: SparkSession,
    data_dir: str,
    max_days: int = 30,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Attribute each order to the customer's most recent paid channel."""
    attributed = orders.with_last_paid_channel(
        DataFolder(spark, data_dir).orders(), max_days, settings
    )
    return attributed.drop(
        "product_category", "utm_medium", "utm_campaign", "received_at"
    )


def attribute_by_rule_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate daily sales per campaign using the rule table maintained by marketers."""
    data = DataFolder(spark, data_dir)
    return rule_table.sales_by_rules(data.orders(), data.read(CAMPAIGN_RULES), settings)


def campaign_rule_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize matched and attributed orders per rule to find unused and shadowed rules."""
    data = DataFolder(spark, data_dir)
    return rule_table.summarize_rule_usage(
        data.orders(), data.read(CAMPAIGN_RULES), settings
    )


def shared_tag_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate daily revenue among campaigns that share a tag, in proportion to spend."""
    data = DataFolder(spark, data_dir)
    return shares.allocate_revenue_by_spend(data.ads(settings), data.orders(), settings)


def lookback_attribution(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 7,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Attribute orders and revenue to clicks within the lookback window."""
    data = DataFolder(spark, data_dir)
    return shares.allocate_orders_by_recent_clicks(
        data.ads(settings), data.orders(), lookback_days, settings
    )


def attribution_model_comparison(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 90,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare monthly revenue per channel under first-touch, last-touch and linear attribution."""
    return journeys.compare_attribution_models(
        DataFolder(spark, data_dir).orders(), lookback_days, settings
    )


def campaign_tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns that share tags, directly or transitively."""
    return clusters.cluster_campaigns_by_tags(DataFolder(spark, data_dir).feed_rows())
