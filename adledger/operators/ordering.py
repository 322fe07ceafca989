"""Window functions for groups that may be too large for one task.

A regular window sends each group to a single task. These operators split a group into ordered
chunks, process each chunk separately, and then combine the results using one summary row per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    last,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from adledger.operators.frames import null_safe_join
from adledger.scratch import materialize


def with_range_partitions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    piece: str = "piece",
    place: str = "place",
) -> DataFrame:
    """Sort rows and add a partition ID (``piece``) and a unique, increasing row ID (``place``).

    Makes no assumption about the data distribution. Rows are range-partitioned with the input
    partition ID as a tiebreaker, so even many identical rows are spread across partitions. The
    result is materialized because recomputing the shuffle would give different range boundaries.
    """
    return materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {piece: spark_partition_id(), place: monotonically_increasing_id()}
        )
        .drop("_origin"),
        "sorted-rows",
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    piece: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row, null for a key's first row.

    ``piece`` splits each key's rows into chunks of bounded size. It must be non-decreasing when
    rows are sorted by ``order_by``.
    """
    value = struct(*columns)
    chunk_window = Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = df.withColumn("_piece", piece).withColumns(
        {
            "previous": lag(value).over(chunk_window),
            "_last": last(value).over(full_chunk_window),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy("_piece")
    is_chunk_start = col("previous").isNull()
    chunk_starts = lagged.filter(is_chunk_start).withColumn(
        "previous", lag("_last").over(key_window)
    )
    return (
        lagged.filter(~is_chunk_start).unionByName(chunk_starts).drop("_piece", "_last")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, piece: Column, value_column: str
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value_column``, and the per-key ``total``.

    ``order_by`` must be unique within a key. ``piece`` splits each key's rows into chunks of
    bounded size and must be non-decreasing in that order.
    """
    chunked = df.withColumn("_piece", piece)
    key_window = Window.partitionBy(*keys)
    offsets = (
        chunked.groupBy(*keys, "_piece")
        .agg(F.sum(value_column).alias("_weight"))
        .select(
            *keys,
            "_piece",
            (
                F.sum("_weight").over(key_window.orderBy("_piece")) - col("_weight")
            ).alias("_before"),
            F.sum("_weight").over(key_window).alias("total"),
        )
    )
    chunk_window = Window.partitionBy(*keys, "_piece").orderBy(order_by)
    partial_sums = chunked.withColumn("running", F.sum(value_column).over(chunk_window))
    return (
        null_safe_join(partial_sums, offsets, [*keys, "_piece"])
        .withColumn("running", col("running") + col("_before"))
        .drop("_piece", "_before")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``number``, the zero-based row number within each key. Tied rows get distinct numbers."""
    partitioned = with_range_partitions(
        df, [*keys, *order_by], piece="_piece", place="_place"
    )
    key_window = Window.partitionBy(*keys).orderBy("_piece")
    preceding_count = F.sum("_rows").over(key_window) - col("_rows")
    offsets = materialize(
        partitioned.groupBy(*keys, "_piece")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(*keys, "_piece", (preceding_count - col("_first")).alias("_shift")),
        "piece-offsets",
    )
    row_number = (col("_place") + col("_shift")).alias("number")
    return null_safe_join(partitioned, offsets, [*keys, "_piece"]).select(
        *df.columns, row_number
    )
