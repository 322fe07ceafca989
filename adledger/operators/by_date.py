"""Reduce rows by key and arrange them for a date-partitioned table in a single shuffle."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    try_element_at,
    unix_date,
)

from adledger.session import ROWS_PER_TASK, compute_task_count

# Reduces each key's rows independently of all other keys.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]


def reduce_by_date(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Reducer,
    hot_key_reducer: Reducer | None = None,
    date_column: str = "date",
) -> DataFrame:
    """Apply ``reducer(df, keys)``, placing each date in as few partitions as its size allows.

    A regular aggregate shuffles by key, and the writer then shuffles again by date. This shuffles
    only once, packing small dates together and splitting large ones by key into balanced partitions
    that fit in task memory. Only partitions skewed by a hot key use the regular path, with map-side
    aggregation before the shuffle. If ``reducer`` would send all of a key's rows to one task, as a
    window does, pass ``hot_key_reducer`` to handle those partitions instead.
    """
    day = coalesce(unix_date(date_column), lit(-(2**31)))
    row_counts = dict(df.groupBy(day).count().collect())
    num_partitions = compute_task_count(
        df.sparkSession, sum(row_counts.values()), ROWS_PER_TASK
    )
    df = df.withColumn("_piece", _piece(day, keys, row_counts, num_partitions))
    keys = list(dict.fromkeys([date_column, "_piece", *keys]))

    def repartition_and_reduce(subset: DataFrame) -> DataFrame:
        return reducer(subset.repartitionById(num_partitions, "_piece"), keys).drop(
            "_piece"
        )

    if any(count > ROWS_PER_TASK for count in row_counts.values()):
        partition_sizes = df.groupBy("_piece").count()
        # Besides its own small dates, a partition may hold part of a large date at either end.
        if skewed_partitions := partition_sizes.filter(
            col("count") > 3 * ROWS_PER_TASK
        ).collect():
            is_hot = col("_piece").isin(
                [partition_id for partition_id, _ in skewed_partitions]
            )
            hot_df = (hot_key_reducer or reducer)(df.filter(is_hot), keys).drop(
                "_piece"
            )
            return repartition_and_reduce(df.filter(~is_hot)).unionByName(
                hot_df.hint("rebalance", date_column)
            )
    return repartition_and_reduce(df)


def _piece(
    day: Column, keys: Sequence[str], row_counts: Mapping[int, int], num_partitions: int
) -> Column:
    """Return each row's partition ID, assigning days in order by their cumulative row count."""
    total_rows = sum(row_counts.values())
    row_offset = 0
    start_partitions = {}
    split_counts = {}
    for epoch_day, count in sorted(row_counts.items()):
        start_partitions[epoch_day] = row_offset * num_partitions // total_rows
        row_offset += count
        if count > ROWS_PER_TASK:
            split_counts[epoch_day] = math.ceil(count / ROWS_PER_TASK)
    bucket = pmod(F.hash(*keys), _map_lookup(split_counts, day))
    return coalesce(_map_lookup(start_partitions, day), lit(0)) + coalesce(
        bucket, lit(0)
    )


def _map_lookup(mapping: Mapping[int, int], key: Column) -> Column:
    # Building the map as a SQL string takes one call to Spark instead of several per entry.
    entries = ", ".join(f"{k}, {v}" for k, v in mapping.items())
    return try_element_at(expr(f"map({entries})").cast("map<int, int>"), key)
