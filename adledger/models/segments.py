"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from adledger.customers.history import profiles
from adledger.schemas import INT
from adledger.scratch import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster all customers using k-means on standardized, log-transformed RFM features.

    Segments are numbered by ascending spend to keep labels consistent between runs.
    """
    customers = materialize(profiles(orders, as_of), "customer-profiles")
    features = _standardize(
        customers, [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    )
    if not features:
        return customers.withColumn("segment", lit(0))
    vectors = customers.select(array_to_vector(array(features)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(vectors)
    centres = sorted(
        (centre.tolist() for centre in model.clusterCenters()), key=lambda c: c[::-1]
    )
    distances = array(
        [sum((x - c) ** 2 for x, c in zip(features, centre)) for centre in centres]
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest.cast(INT))


def _standardize(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``, dropping constant features."""
    moments = df.agg(*(array(avg(col), stddev_pop(col)) for col in features)).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(features, moments)
        if stddev
    ]
