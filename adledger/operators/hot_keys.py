"""Hot-key detection and skew-aware joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from adledger.operators.frames import null_safe_join

# A key is hot if it reaches both this share of all rows and this minimum row count.
HOT_SHARE = 0.01
HOT_KEY_MIN_ROWS = 1000

# Merge per-partition sketches in this many groups first, so no single task receives them all.
_MERGE_GROUPS = 64

# The sketch's error is at most 3.5 / counters of the row count, under an eighth of the threshold.
_COUNTERS_PER_CANDIDATE = 30


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``item`` and ``count`` for values estimated to reach ``min_share`` of non-null values.

    Builds a frequent-items sketch in a single scan. The result has at most ``2 / min_share`` rows.
    """
    num_candidates = math.ceil(1 / min_share)
    num_counters = lit(num_candidates * _COUNTERS_PER_CANDIDATE)
    # Estimates can exceed true counts, so somewhat more than 1 / min_share values may qualify.
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * num_candidates)
    )
    accumulate = call_function("approx_top_k_accumulate", value, num_counters)
    combine = call_function("approx_top_k_combine", col("sketch"), num_counters)
    return (
        df.filter(value.isNotNull())
        .withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(accumulate.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so empty input yields no rows; a global combine would fail on it.
        .groupBy(lit(True))
        .agg(combine.alias("sketch"), F.sum("rows").alias("rows"))
        .select("rows", inline(top_k))
        .filter(col("count") >= col("rows") * min_share)
        .drop("rows")
    )


def look_up(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner or left-sided join to a lookup table with unique keys.

    A shuffle would send all rows of a hot key to one task, so hot keys use a broadcast join
    instead, with one lookup row for each of at most 200 keys. The remaining rows use a regular
    join, where adaptive query execution handles any milder skew.
    """
    key_hash = xxhash64(*keys)
    frequent_hashes = find_frequent_values(df, key_hash, HOT_SHARE).collect()
    hot_hashes = [
        hash_value for hash_value, count in frequent_hashes if count >= HOT_KEY_MIN_ROWS
    ]
    if not hot_hashes:
        return null_safe_join(df, table, keys, how)
    is_hot = key_hash.isin(hot_hashes)
    hot_joined = null_safe_join(
        df.filter(is_hot), broadcast(table.filter(is_hot)), keys, how
    )
    return hot_joined.unionByName(null_safe_join(df.filter(~is_hot), table, keys, how))
