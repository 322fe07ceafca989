"""Campaign tags learned from the words in campaign and ad group names."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline_outer,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from adledger.operators.hot_keys import look_up
from adledger.schemas import AD_GROUP_KEY
from adledger.scratch import materialize

# Added to each word's total count, so that a word seen once does not get full confidence.
_VOTE_SMOOTHING = 0.5

# Votes are tag shares raised to this power, so one predictive word outweighs several ambiguous ones.
_VOTE_EXPONENT = 3


def infer_tags(feed_rows: DataFrame, rules: DataFrame, since: date) -> DataFrame:
    """Infer ``predicted_tag`` from the names of each ad group first seen on or after ``since``.

    Each word votes for the tags of earlier ad groups containing that word. Only tags in ``rules``
    are learned. Without training examples, the tag of the first rule by priority is used.
    """
    is_training = col("date") < since
    ad_group_tags = materialize(
        feed_rows.dropna(subset=["date", *AD_GROUP_KEY])
        .groupBy(
            *AD_GROUP_KEY, when(is_training, col("utm_campaign")).alias("utm_campaign")
        )
        .agg(F.min("date").alias("date")),
        "ad-group-tags",
    )
    examples = ad_group_tags.join(rules, "utm_campaign", "left_semi")
    votes = materialize(
        _compute_word_votes(examples.withColumn("word", explode(_words()))),
        "word-votes",
    )
    # The prior favours frequent tags regardless of the names. It has one entry per rule tag.
    prior = (
        _compute_word_votes(examples.withColumn("word", lit("")))
        .select("votes")
        .scalar()
    )
    fallback = rules.select(min_by("utm_campaign", "priority")).scalar()
    new_groups = (
        ad_group_tags.groupBy(*AD_GROUP_KEY)
        .agg(F.min("date").alias("date"))
        .filter(~is_training)
        .drop("date")
    )
    matched_votes = look_up(
        new_groups.withColumn("word", explode(_words())), votes, ["word"], "inner"
    )
    # Round away floating-point noise from summation order, then break ties by tag name.
    sort_key = struct(F.round("vote", 9), "utm_campaign")
    return (
        matched_votes.drop("word")
        .unionByName(new_groups.withColumn("votes", prior))
        .select(*AD_GROUP_KEY, inline_outer("votes"))
        .groupBy(*AD_GROUP_KEY, "utm_campaign")
        .agg(F.sum("vote").alias("vote"))
        .groupBy(*AD_GROUP_KEY)
        .agg(max_by("utm_campaign", sort_key).alias("predicted_tag"))
        .withColumn("predicted_tag", coalesce("predicted_tag", fallback))
    )


def _words() -> Column:
    """Return the distinct words in the campaign and ad group names, prefixed by source column."""

    def tokenize(col_name: str) -> Column:
        words = regexp_extract_all(lower(col_name), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{col_name}:"), word))

    return array_distinct(concat(tokenize("campaign"), tokenize("ad_group")))


def _compute_word_votes(examples: DataFrame) -> DataFrame:
    """Compute ``votes`` for each ``word``, with one entry per tag it co-occurs with."""
    share = col("count") / (
        F.sum("count").over(Window.partitionBy("word")) + _VOTE_SMOOTHING
    )
    return (
        examples.groupBy("word", "utm_campaign")
        .count()
        .withColumn("vote", F.pow(share, _VOTE_EXPONENT))
        .groupBy("word")
        .agg(collect_list(struct("utm_campaign", "vote")).alias("votes"))
    )
