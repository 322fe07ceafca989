"""Merge operators that match rows by key, using exact, null-safe equality.

With ``nulls_distinct``, a key containing a null never matches, as in a database's unique index.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from adledger.operators.by_date import reduce_by_date
from adledger.operators.frames import any_null, conform_to_schema, null_safe_join
from adledger.operators.hot_keys import look_up


class DuplicateKeyError(ValueError):
    """Raised when a batch has duplicate keys, which would make the merge nondeterministic."""


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str | Column,
    summed: Collection[str] = (),
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. ``version`` must not be null.

    Columns listed in ``summed`` are instead summed over all rows of the key.

    Uses an aggregate rather than a window, so duplicates of a hot key are combined before the
    shuffle. Each column is aggregated separately, which lets Spark prune unused columns.
    """
    agg_exprs = [
        (F.sum(name) if name in summed else max_by(name, version)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], nulls_distinct: bool = False
) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    grouped = (df.filter(~any_null(keys)) if nulls_distinct else df).groupBy(*keys)
    return grouped.agg(count("*").alias("copies")).filter(col("copies") > 1)


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if the batch contains duplicate keys."""
    if duplicate := find_duplicate_keys(batch, keys).first():
        raise DuplicateKeyError(f"the batch repeats a key: {duplicate.asDict()}")


def update_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the batch, updating only the batch's columns in matched rows.

    Nulls in the batch also overwrite. Columns missing from the batch keep their existing values.

    Raises:
        DuplicateKeyError: If the batch contains duplicate keys.
    """
    _require_known_columns(target, batch)
    require_unique_keys(batch, keys)
    value_columns = [name for name in batch.columns if name not in keys]
    updates = batch.select(*keys, struct(*value_columns).alias("_new"))
    new_values = col("_new")
    updated = look_up(target, updates, keys).withColumns(
        {
            name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
            for name in value_columns
        }
    )
    inserted = null_safe_join(batch, target.select(*keys).distinct(), keys, "left_anti")
    return conform_to_schema(updated, target.schema).unionByName(
        conform_to_schema(inserted, target.schema)
    )


def replace_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    nulls_distinct: bool = False,
    order_by: str | None = None,
) -> DataFrame:
    """Upsert the batch, replacing matched rows entirely.

    Columns missing from the batch become null. The batch is deduplicated by highest ``order_by``,
    a column that need not exist in the target; the remaining columns break ties.
    """
    precedence = _get_precedence_columns(target, batch, keys, order_by)
    skip_dedup = any_null(keys) if nulls_distinct else lit(False)
    deduped = (
        batch.filter(~skip_dedup)
        .groupBy(*keys)
        .agg(F.max(struct(*precedence)).alias("_winner"))
        .select(*keys, "_winner.*")
    )
    unchanged = look_up(target, deduped.select(*keys), keys, "left_anti")
    return unchanged.unionByName(
        conform_to_schema(deduped.unionByName(batch.filter(skip_dedup)), target.schema)
    )


def replace_for_storing(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str,
    date_column: str,
) -> DataFrame:
    """Upsert like :func:`replace_by_key`, in one shuffle that also partitions by date for writing.

    A row's key must determine its date.
    """
    precedence = _get_precedence_columns(target, batch, keys, order_by)
    is_new = col("_new")

    def merge_with_window(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            is_new.desc(), *map(desc, precedence)
        )
        running_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        should_keep = (row_number().over(rank_window) == 1) | ~first(is_new).over(
            running_window
        )
        return conform_to_schema(
            df.withColumn("_stays", should_keep).filter("_stays"), target.schema
        )

    def merge_with_join(df: DataFrame, _: Sequence[str]) -> DataFrame:
        existing = df.filter(~is_new).select(target.columns)
        incoming = df.filter(is_new).select(batch.columns)
        return replace_by_key(existing, incoming, keys, order_by=order_by)

    merged_schema = StructType([*target.schema, *batch.drop(*target.columns).schema])
    old = conform_to_schema(target, merged_schema).withColumn("_new", lit(False))
    new = conform_to_schema(batch, merged_schema).withColumn("_new", lit(True))
    return reduce_by_date(
        old.union(new), keys, merge_with_window, merge_with_join, date_column
    )


def checksum(*columns: str | Column) -> Column:
    """Return a 32-bit row hash, small enough to sum over billions of rows without overflow."""
    # Spark's hashes skip nulls, so the position of each null has to be hashed as well.
    return F.hash(*columns, *map(isnull, columns)).cast("long")


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, group_column: str, value_column: str
) -> DataFrame:
    """Return the groups whose sum of the integer ``value_column`` differs between two tables.

    Applied to a :func:`checksum`, this finds groups whose rows differ without shuffling the rows.
    """
    return (
        left.select(group_column, value_column)
        .union(right.select(group_column, -col(value_column)))
        .groupBy(group_column)
        .agg(F.sum(value_column).alias("difference"))
        .filter(col("difference") != 0)
        .select(group_column)
    )


def _get_precedence_columns(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: str | None
) -> list[str]:
    """Return the columns used to rank batch rows with the same key, highest priority first."""
    leading_columns = [order_by] if order_by and order_by not in keys else []
    _require_known_columns(target, batch.drop(*leading_columns))
    return leading_columns + [
        name for name in batch.columns if name not in (*keys, *leading_columns)
    ]


def _require_known_columns(target: DataFrame, batch: DataFrame) -> None:
    if unknown_columns := [
        name for name in batch.columns if name not in target.columns
    ]:
        raise ValueError(f"the target lacks the columns {', '.join(unknown_columns)}")
