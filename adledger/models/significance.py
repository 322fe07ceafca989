"""Significance tests of each ad group's conversion rate against the rest of its campaign."""

import math
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from adledger.functions.dates import is_in_date_range
from adledger.functions.money import safe_divide
from adledger.operators.groups import with_group_sums
from adledger.plans.ads import ad_sums
from adledger.schemas import AD_GROUP_KEY, DOUBLE, MART
from adledger.scratch import materialize, materialize_and_clean_up


def compare_ad_groups(
    ads: DataFrame,
    start: date = date.min,
    end: date = date.max,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Test each ad group's conversion rate against its campaign's on the same days.

    ``expected_conversions`` allocates the campaign's daily conversions in proportion to clicks,
    which controls for seasonality. Days on which the campaign has only one active ad group offer
    no comparison and are excluded.

    The Benjamini-Hochberg procedure corrects for multiple comparisons at the given
    ``false_discovery_rate``. The ``verdict`` is ``better`` or ``worse`` for significant results
    and ``unclear`` otherwise.
    """
    ads = ads.filter(is_in_date_range("date", start, end))
    scores = materialize_and_clean_up(
        ads.sparkSession, lambda: _scores(ads), "ad-group-scores"
    )
    z = col("z_score")
    threshold = _find_significance_threshold(scores, false_discovery_rate)
    verdict = (
        when(z >= threshold, "better")
        .when(z <= -threshold, "worse")
        .otherwise("unclear")
    )
    return scores.withColumn("verdict", verdict)


def _scores(ads: DataFrame) -> DataFrame:
    valid_ads = ads.filter((col("clicks") > 0) & (col("conversions") >= 0))
    daily_stats = with_group_sums(
        materialize(
            valid_ads.select("date", *AD_GROUP_KEY, "clicks", "conversions"),
            "clicked-ads",
        ),
        MART.key,
        "ad_group",
        {"all_clicks": "clicks", "all_conversions": "conversions"},
    )
    click_share = safe_divide("clicks", "all_clicks")
    expected = click_share * col("all_conversions")
    residual = col("conversions") - expected
    binomial_variance = F.sum(expected * (1 - click_share))
    # Bursty conversions cause overdispersion; use the empirical variance when it is larger.
    variance = greatest(binomial_variance, var_samp(residual) * count("*"))
    return (
        daily_stats.filter(col("clicks") < col("all_clicks"))
        .groupBy(*AD_GROUP_KEY)
        .agg(
            count("*").alias("days"),
            *ad_sums("clicks", "conversions"),
            F.sum(expected).alias("expected_conversions"),
            F.sum("all_conversions").cast(DOUBLE).alias("trials"),
            variance.alias("variance"),
        )
        .withColumn("z_score", _signed_root_deviance())
        .drop("trials", "variance")
    )


def _signed_root_deviance() -> Column:
    """Return the likelihood-ratio z-score for an ad group's share of all conversions.

    A continuity correction of 0.5 keeps it close to the exact binomial test even for single
    conversions. For large counts it approaches the residual divided by its standard error.
    """
    expected = col("expected_conversions")
    trials = col("trials")
    raw_residual = col("conversions") - expected
    residual = signum(raw_residual) * greatest(F.abs(raw_residual) - 0.5, lit(0.0))

    def deviance_term(expected_count: Column, delta: Column) -> Column:
        return (expected_count + delta) * log1p(try_divide(delta, expected_count))

    deviance = 2 * (
        deviance_term(expected, residual) + deviance_term(trials - expected, -residual)
    )
    inverse_dispersion = try_divide(
        expected * (trials - expected), trials * col("variance")
    )
    return signum(residual) * sqrt(greatest(deviance * inverse_dispersion, lit(0.0)))


def _find_significance_threshold(
    scores: DataFrame, false_discovery_rate: float
) -> float:
    """Find the Benjamini-Hochberg z-score threshold by fixed-point iteration, avoiding a sort."""
    num_tests = num_significant = scores.count()
    while num_significant:
        threshold = -NormalDist().inv_cdf(
            false_discovery_rate * num_significant / num_tests / 2
        )
        previous_count = num_significant
        num_significant = scores.filter(F.abs("z_score") >= threshold).count()
        if num_significant == previous_count:
            return threshold
    return math.inf
