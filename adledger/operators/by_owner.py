"""Partition and reduce rows by owner, keeping partitions small regardless of table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from adledger.operators.hot_keys import find_frequent_values
from adledger.session import ROWS_PER_TASK, compute_task_count

# Bounds the size of the hot-key sketch, which grows as the share threshold decreases.
_MIN_HOT_KEY_SHARE = 1e-4


def reduce_by_owner(
    df: DataFrame, owner: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer(df)``, partitioned so later windows and groups by ``owner`` need no shuffle.

    ``reducer`` must group by at least the owner, preserve the columns, and accept its own output
    as input. Owners large enough to fill a partition are also pre-aggregated before the shuffle.

    The partition count is based on the row count. Spark would use the compressed size, which
    greatly underestimates memory usage for narrow rows.
    """
    row_count = df.count()
    num_partitions = compute_task_count(df.sparkSession, row_count, ROWS_PER_TASK)
    if row_count > ROWS_PER_TASK:
        key_hash = xxhash64(*owner)
        if hot_keys := find_frequent_values(
            df, key_hash, max(1 / num_partitions, _MIN_HOT_KEY_SHARE)
        ).collect():
            is_hot = key_hash.isin([hash_value for hash_value, _ in hot_keys])
            df = df.filter(~is_hot).unionByName(reducer(df.filter(is_hot)))
    return reducer(df.repartition(num_partitions, *owner))
