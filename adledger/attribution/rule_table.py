"""Attribution using a table of keyword rules maintained by marketers.

A rule matches a paid order if its keyword is a literal substring of the category, after
lowercasing both. If several rules match, the one with the lowest priority value takes precedence.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    lower,
    min_by,
    sequence,
    substring,
    transform,
    when,
)

from adledger.functions.tags import first_matching_label, is_paid
from adledger.operators.hot_keys import look_up
from adledger.plans.sales import JOIN_KEY, sales_measures
from adledger.schemas import MONEY_SUM
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, Settings

# Up to this many rules are inlined as a single expression; larger tables are joined instead.
MAX_INLINE_RULES = 256

# Length of the keyword prefix used as the join key. Candidates are then filtered on the full keyword.
_ANCHOR_LENGTH = 6


def tag_by_rules(
    orders: DataFrame,
    rules: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Set ``utm_campaign`` from the first matching rule by priority, or to null if none matches."""
    untagged = orders.withColumn("category", _paid_category(settings)).drop(
        "utm_campaign"
    )
    sorted_rules = rules.withColumn("keyword", lower("keyword")).orderBy("priority")
    collected_rules = sorted_rules.take(max_inline_rules + 1)
    if len(collected_rules) <= max_inline_rules:
        return _match_inline(untagged, collected_rules).select(orders.columns)
    tags = (
        _join_matching_rules(untagged.select("category").dropna().distinct(), rules)
        .groupBy("category")
        .agg(min_by("utm_campaign", "priority").alias("utm_campaign"))
    )
    return look_up(untagged, materialize(tags, "tags"), ["category"]).select(
        orders.columns
    )


def sales_by_rules(
    orders: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate daily sales by channel and the campaign tag assigned by the rule table."""
    attributed = tag_by_rules(orders, rules, settings).withColumnRenamed(
        "order_date", "date"
    )
    return attributed.groupBy(*JOIN_KEY).agg(*sales_measures())


def summarize_rule_usage(
    orders: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each rule with its matched row count and the rows and revenue attributed to it.

    A rule with matches but no attributed rows is shadowed by rules with lower priority values.
    """
    categories = orders.groupBy(_paid_category(settings).alias("category")).agg(
        count("*").alias("rows"), F.sum("order_amount_rub").alias("revenue")
    )
    matches = materialize(
        _join_matching_rules(categories.dropna(subset="category"), rules),
        "rule-matches",
    )
    match_counts = matches.groupBy("priority").agg(F.sum("rows").alias("rows_matched"))
    attributed_totals = (
        matches.groupBy("category", "rows", "revenue")
        .agg(F.min("priority").alias("priority"))
        .groupBy("priority")
        .agg(
            F.sum("rows").alias("rows_won"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue_won"),
        )
    )
    return (
        rules.join(match_counts, "priority", "left")
        .join(attributed_totals, "priority", "left")
        .fillna(0)
    )


def _paid_category(settings: Settings) -> Column:
    return when(is_paid(settings), lower("product_category"))


def _match_inline(orders: DataFrame, rules: list[Row]) -> DataFrame:
    cases = (
        (col("category").contains(rule.keyword), rule.utm_campaign) for rule in rules
    )
    return orders.withColumn("utm_campaign", first_matching_label(cases))


def _join_matching_rules(categories: DataFrame, rules: DataFrame) -> DataFrame:
    """Match categories to rules with an equi-join of category substrings to keyword prefixes."""
    category = col("category")
    keyword = lower("keyword")
    rules_with_prefix = rules.withColumn(
        "anchor", substring(keyword, 1, _ANCHOR_LENGTH)
    )
    # Nearly all categories share the shortest substrings, so only generate the lengths rules need.
    prefix_lengths = rules_with_prefix.agg(collect_set(F.length("anchor"))).first()[0]
    lengths = sorted(prefix_lengths) or [_ANCHOR_LENGTH]
    substrings = transform(
        sequence(lit(1), greatest(F.length(category), lit(1))),
        lambda pos: array(*(category.substr(pos, lit(length)) for length in lengths)),
    )
    return (
        categories.withColumn("anchor", explode(array_distinct(flatten(substrings))))
        .join(rules_with_prefix, "anchor")
        .filter(category.contains(keyword))
        .drop("anchor")
    )
