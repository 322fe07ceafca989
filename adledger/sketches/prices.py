"""Cost-per-click (CPC) distribution, estimated with a quantile sketch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from adledger.functions.dates import month_start
from adledger.functions.money import safe_divide

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2000


def click_price_percentiles(
    ads: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate CPC percentiles in RUB per month and source, weighting all ad rows equally."""
    probabilities = [percentile / 100 for percentile in percentiles]
    cpc_quantiles = percentile_approx(
        safe_divide("cost_rub", "clicks"), probabilities, _ACCURACY
    )
    return (
        ads.dropna(subset=["date", "cost_rub"])
        .filter(col("clicks") > 0)
        .groupBy(month_start("date").alias("month"), "source")
        .agg(
            count("*").alias("ad_days"),
            *(
                cpc_quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
