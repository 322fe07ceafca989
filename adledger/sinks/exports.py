"""File exports for consumers outside the warehouse."""

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adledger import files
from adledger.operators.frames import create_small_dataframe
from adledger.schemas import LONG, STRING, schema
from adledger.sources.csv_files import CSV_DIALECT

# Multiline CSV is not splittable on read, so limit the size of each file.
_CSV_ROWS_PER_FILE = 1_000_000

# Spark pads part file numbers to five digits; longer numbers would break lexicographic order.
_MAX_ORDERED_FILES = 100_000

# Matches the output of Spark's CSV writer, including that of an incomplete write.
_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files, overwriting any previous export. Empty strings read back as null.

    Raises:
        FileExistsError: If ``path`` contains anything that is not part of a previous export.
    """
    names = files.list_names(df.sparkSession, path)
    if unexpected := [
        name for name in names if not _EXPORT_FILE_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected[0]}"
        )
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", dateFormat="yyyy-MM-dd", lineSep="\n")


def write_sorted(df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Write Parquet files to a new directory, globally sorted when read in file name order."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        partitioned_df = df.repartitionByRange(_MAX_ORDERED_FILES, *sort_columns)
    else:
        partitioned_df = df.repartitionByRange(*sort_columns)
    partitioned_df.sortWithinPartitions(*sort_columns).write.parquet(path)


def read_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files and add ``position``, a 1-based global row number in file name order."""
    df = spark.read.parquet(path)
    indexed_df = df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    # Safe to collect: one row per file is no larger than the listing already on the driver.
    row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=1))
    offsets_df = create_small_dataframe(
        spark, offsets, schema(_file=STRING, _first=LONG)
    )
    position = (col("_first") + col("_row")).alias("position")
    return indexed_df.join(offsets_df, "_file").select(position, *df.columns)
