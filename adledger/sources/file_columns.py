"""Validate that every file in a table contains the declared columns.

If a column is dropped or renamed upstream, Spark silently reads it as null for the affected files.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, array_min, bool_or, col
from pyspark.sql.types import ArrayType, DataType, StructType

from adledger import files
from adledger.schemas import TableSpec
from adledger.session import map_concurrently

_MAX_CONCURRENT_FILES = 32


def require_columns_in_files(
    scan_df: DataFrame, spec: TableSpec, format: str, root: str
) -> None:
    """Raise ``ValueError`` with the path and column names if a Parquet or JSON file lacks columns.

    A distributed scan passes every file with a non-null value in each column, including nested
    fields. Schemas are read individually only for the few remaining files. In JSON, a column is
    missing if no record contains its key.
    """
    spark = scan_df.sparkSession
    non_null_checks = [
        check for f in spec.content for check in _has_values(col(f.name), f.dataType)
    ]
    has_all_columns = array_min(array(*map(bool_or, non_null_checks))).alias("is_whole")
    valid_files = (
        scan_df.groupBy("_metadata.file_path")
        .agg(has_all_columns)
        .filter("is_whole")
        .collect()
    )
    unverified_paths = set(map(files.plain_path, scan_df.inputFiles()))
    unverified_paths = sorted(
        unverified_paths - {files.plain_path(row.file_path) for row in valid_files}
    )

    def validate_file(path: str) -> None:
        file_schema = (
            spark.read.option("basePath", root).load(files.literal(path), format).schema
        )
        if file_schema.fields and (
            missing := list(_find_missing_fields(spec.content, file_schema))
        ):
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    for start in range(0, len(unverified_paths), _MAX_CONCURRENT_FILES):
        map_concurrently(
            spark,
            validate_file,
            unverified_paths[start : start + _MAX_CONCURRENT_FILES],
        )


def _has_values(
    column: Column, dtype: DataType, in_list: bool = False
) -> Iterator[Column]:
    """Yield a predicate for each leaf field that is true if the row has a non-null value in it."""
    if isinstance(dtype, ArrayType):
        yield from _has_values(column, dtype.elementType, in_list=True)
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from _has_values(column[field.name], field.dataType, in_list)
    else:
        yield (array_max(column) if in_list else column).isNotNull()


def _find_missing_fields(
    expected: DataType, actual: DataType, prefix: str = ""
) -> Iterator[str]:
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_missing_fields(
            expected.elementType, actual.elementType, prefix
        )
    elif isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            if field.name in actual.names:
                actual_type = actual[field.name].dataType
                yield from _find_missing_fields(
                    field.dataType, actual_type, f"{prefix}{field.name}."
                )
            else:
                yield prefix + field.name
