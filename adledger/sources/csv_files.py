"""Read CSV files that have a header row."""

import csv
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, monotonically_increasing_id, shiftleft
from pyspark.sql.types import StructField, StructType

from adledger import files
from adledger.operators.frames import (
    conform_to_schema,
    create_small_dataframe,
    union_all,
)
from adledger.schemas import LONG, STRING, TableSpec, schema

# Quotes are escaped by doubling, whitespace is preserved, and quoted values may contain newlines.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Size of each task's monotonically_increasing_id range. Each file is read by a single task.
_IDS_PER_TASK = 2**33


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV files into a declared schema, matching columns by header name.

    Spark applies a CSV schema by position, so files with the same header are read together as
    strings and cast by name. Empty fields are null. If a file has no ``row_id``, one is generated,
    ordered by file name and row position.

    Raises:
        ValueError: If any file's header is missing a non-metadata column.
    """
    file_groups = _group_files_by_header(spark, path)
    sorted_uris = sorted(uri for group in file_groups for uri in group)
    file_ranks = create_small_dataframe(
        spark, enumerate(sorted_uris), schema(_rank=LONG, _file=STRING)
    )

    def read_group(group: list[str]) -> DataFrame:
        file_paths = list(map(files.plain_path, group))
        reader = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
        reader = reader.schema(_string_schema_from_header(spark, file_paths[0], spec))
        if len(file_groups) == 1:
            raw_df = reader.csv(path)
        else:
            raw_df = reader.option("basePath", path).csv(
                list(map(files.literal, file_paths))
            )
        spec.require_columns(raw_df.columns, file_paths[0])
        if "row_id" in spec.columns and "row_id" not in raw_df.columns:
            raw_df = _with_row_ids(raw_df, file_ranks)
        return conform_to_schema(raw_df, spec.schema)

    return (
        union_all(map(read_group, file_groups))
        if file_groups
        else create_small_dataframe(spark, [], spec.schema)
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group file URIs by header, reading the headers on executors. Empty files are skipped."""
    lines = spark.read.text(path).filter(col("_metadata.file_block_start") == 0)
    # Position goes in the high bits and CRC32 in the low 32, so the minimum holds the header hash.
    position = monotonically_increasing_id() % _IDS_PER_TASK
    line_key = shiftleft(position, 32) + crc32("value")
    line_keys_df = lines.select("_metadata.file_path", line_key.alias("mark"))
    files_by_header = defaultdict(list)
    for uri, header_key in sorted(
        line_keys_df.groupBy("file_path").min("mark").collect()
    ):
        files_by_header[header_key % 2**32].append(uri)
    return list(files_by_header.values())


def _string_schema_from_header(
    spark: SparkSession, path: str, spec: TableSpec
) -> StructType:
    """Build an all-string schema from a file's header. Undeclared columns get positional names."""
    (header,) = csv.reader(spark.read.text(files.literal(path)).first())
    names = (
        name if name in spec.columns else f"_field{i}" for i, name in enumerate(header)
    )
    return StructType([StructField(name, STRING) for name in names])


def _with_row_ids(df: DataFrame, file_ranks: DataFrame) -> DataFrame:
    """Add a ``row_id`` ordered by file name and row position, regardless of Spark's read order."""
    position = monotonically_increasing_id() % _IDS_PER_TASK
    return (
        df.withColumns({"_file": col("_metadata.file_path"), "_place": position})
        .join(file_ranks, "_file", "left")
        .withColumn("row_id", col("_rank") * _IDS_PER_TASK + col("_place"))
    )
