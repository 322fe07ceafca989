"""Add group-level aggregates to each row, using salting to spread large groups across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from adledger.operators.frames import null_safe_join

_SALT_BUCKETS = 1024


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group minimum of ``value_col``. As the salt column, it should vary within a group."""
    return _with_salted_aggregates(df, keys, value_col, F.min, {output_col: value_col})


def with_group_size(
    df: DataFrame, keys: Sequence[str], salt_col: str, output_col: str
) -> DataFrame:
    """Add the group's row count to each row. ``salt_col`` should vary within a group."""
    return with_group_sums(df, keys, salt_col, {output_col: lit(1)})


def with_group_sums(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    values: Mapping[str, str | Column],
) -> DataFrame:
    """Add a named group sum per entry in ``values``. ``salt_col`` should vary within a group."""
    return _with_salted_aggregates(df, keys, salt_col, F.sum, values)


def _with_salted_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    aggregate: Callable[[str | Column], Column],
    values: Mapping[str, str | Column],
) -> DataFrame:
    """Aggregate per salt bucket, merge the results per group, and join back on the salted key.

    Only non-empty buckets produce rows, so salting adds no overhead for small groups.
    """
    salted = df.withColumn("_shard", pmod(xxhash64(salt_col), _SALT_BUCKETS))
    group_aggregates = (
        salted.groupBy(*keys, "_shard")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .withColumns(
            {name: aggregate(name).over(Window.partitionBy(*keys)) for name in values}
        )
    )
    return null_safe_join(salted, group_aggregates, [*keys, "_shard"]).drop("_shard")
