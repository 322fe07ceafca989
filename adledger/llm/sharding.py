"""Sharding that clusters rows by several metadata columns, using only Spark expressions.

Each column is bucketed by quantile, rows are sorted along a Hilbert curve through the resulting
grid, and the sorted rows are split into equal-sized shards. Each shard covers a small region of the
grid, so a reader filtering on any of the columns can skip most files using min/max statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    count,
    get,
    lit,
    struct,
    when,
)

from adledger.llm.columns import unique_column_name
from adledger.llm.hilbert import with_hilbert_index
from adledger.operators.ordering import (
    with_range_partitions,
    with_row_number,
    with_running_total,
)
from adledger.session import map_concurrently


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add a zero-based ``shard``, a contiguous zero-based ``slot`` within it, and ``curve_index``.

    Shard row counts differ by at most one. A dimension may have any orderable primitive type;
    nulls sort first. Rows in the same grid cell are ordered by ``doc_id``, nulls first, and
    duplicate rows get adjacent slots, so even a heavily skewed cell is spread across shards. Texts
    of any length pass through unchanged. Empty input gives empty output. Other columns are
    preserved unless an output column has the same name.
    """
    if num_shards < 1 or not 1 <= bits <= 12:
        raise ValueError(
            "there must be a shard, and between 1 and 12 bits per dimension"
        )
    row_count = max(docs.count(), 1)
    splits = map_concurrently(
        docs.sparkSession, lambda name: _compute_quantiles(docs, name, bits), dimensions
    )
    buckets = {
        f"axis{i}": _bucketize(F.col(name), splits[i], bits)
        for i, name in enumerate(dimensions)
    }
    bucketed = docs.select(
        struct("*").alias("row"),
        "doc_id",
        *(col.alias(axis) for axis, col in buckets.items()),
    )
    indexed = with_hilbert_index(bucketed, list(buckets), bits, "curve_index")
    numbered = with_row_number(indexed, [], ["curve_index", "doc_id"])

    shard = _integer_divide(F.col("number") * num_shards, row_count)
    slot = F.col("number") - _integer_divide(
        shard * row_count + num_shards - 1, num_shards
    )
    outputs = {
        "shard": shard.cast("int"),
        "slot": slot,
        "curve_index": F.col("curve_index"),
    }
    temp_col = unique_column_name(docs, "place")
    packed = struct(*(value.alias(name) for name, value in outputs.items())).alias(
        temp_col
    )
    unpacked = {name: F.col(temp_col)[name] for name in outputs}
    return numbered.select("row.*", packed).withColumns(unpacked).drop(temp_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Rows are already in curve order, so no shuffle is needed and many tasks can write to one shard.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension ``min`` and ``max``, for shard pruning."""
    bounds = (
        struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def _compute_quantiles(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Compute a column's ``2**bits`` exact quantiles. A frequent value may appear several times."""
    value_counts = docs.groupBy(F.col(dimension).alias("value")).agg(
        count("*").alias("rows")
    )
    ranked = with_running_total(
        with_range_partitions(value_counts, ["value"]),
        [],
        "place",
        F.col("piece"),
        "rows",
    )

    def count_quantiles(row_count: Column) -> Column:
        return _integer_divide(row_count * 2**bits, F.col("total"))

    running_total = F.col("running")
    num_quantiles = count_quantiles(running_total) - count_quantiles(
        running_total - F.col("rows")
    )
    split_rows = (
        ranked.select("place", "value", num_quantiles.alias("filled"))
        .filter("filled > 0")
        .collect()
    )
    split_rows.sort(key=lambda row: row.place)
    splits = [split for row in split_rows for split in [lit(row.value)] * row.filled]
    return array(*splits).cast(
        f"array<{value_counts.schema['value'].dataType.simpleString()}>"
    )


def _bucketize(value: Column, splits: Column, bits: int) -> Column:
    """Return the number of split points below ``value``, using binary search."""

    def advance(bucket: Column, step: Column) -> Column:
        return when(get(splits, bucket + step - 1) < value, bucket + step).otherwise(
            bucket
        )

    return aggregate(lit([2**bit for bit in reversed(range(bits))]), lit(0), advance)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
