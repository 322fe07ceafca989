"""Expected conversions from clicks, before a platform has finished counting them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, zeroifnull

from adledger.functions.money import safe_divide
from adledger.operators.hot_keys import look_up
from adledger.schemas import AD_GROUP_KEY, CAMPAIGN_KEY, DOUBLE
from adledger.scratch import materialize


def predict(ads: DataFrame, since: date, prior_conversions: float = 5.0) -> DataFrame:
    """Return ``predicted`` conversions for clicked ads from ``since`` on, trained on earlier ads.

    The global conversion rate is adjusted by the history of the ad's source, then its campaign,
    then its ad group. Each step is a gamma-Poisson update that uses the current rate as a prior
    worth ``prior_conversions`` conversions. Sparse history therefore has little effect, and a new
    campaign or ad group inherits the rate of its parent level.
    """
    clicked_ads = ads.filter(col("clicks") > 0).select(
        "date", *AD_GROUP_KEY, "clicks", "conversions"
    )
    history = materialize(
        clicked_ads.filter((col("date") < since) & isnotnull("conversions"))
        .groupBy(*AD_GROUP_KEY)
        .agg(
            F.sum("clicks").alias("past_clicks"),
            greatest(F.sum("conversions").cast(DOUBLE), lit(0.0)).alias(
                "past_conversions"
            ),
        ),
        "conversion-records",
    )
    sums = [F.sum(name).alias(name) for name in ("past_conversions", "past_clicks")]
    global_rate = history.agg(zeroifnull(safe_divide(*sums))).first()[0]
    ad_rates = clicked_ads.filter(col("date") >= since).withColumn(
        "rate", lit(global_rate)
    )
    observed = zeroifnull("past_conversions") + prior_conversions
    expected = zeroifnull("past_clicks") * col("rate") + prior_conversions
    for level_key in (("source",), CAMPAIGN_KEY, AD_GROUP_KEY):
        ad_rates = (
            look_up(
                materialize(ad_rates, "rated-ads"),
                history.groupBy(*level_key).agg(*sums),
                level_key,
            )
            .withColumn("rate", col("rate") * observed / expected)
            .drop("past_conversions", "past_clicks")
        )
    predicted = (col("clicks") * col("rate")).alias("predicted")
    return ad_rates.select(*clicked_ads.columns, predicted)
