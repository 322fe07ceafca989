"""Helpers for creating, unioning and joining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples.

    Uses Arrow so the planner knows the size and no Python worker is needed.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with nulls."""
    source_types = {field.name: field.dataType for field in rows.schema}

    def conform_column(name: str, data_type: DataType) -> str | Column:
        if source_types.get(name) == data_type:
            return name
        return (
            (col(name) if name in source_types else lit(None))
            .cast(data_type)
            .alias(name)
        )

    return rows.select([conform_column(field.name, field.dataType) for field in schema])


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left-sided joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
