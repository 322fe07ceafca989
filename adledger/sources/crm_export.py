"""Read and parse the CRM order export: one CSV record per line, mixed with headers and bad lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    monotonically_increasing_id,
)

from adledger.functions.parsing import safe_casts, is_castable
from adledger.functions.tags import first_matching_label
from adledger.operators.ordering import with_row_number
from adledger.schemas import DATE, EXPORT_LINES, MONEY, ORDER_FIELDS, STRING, schema

_TYPED_FIELDS = {"order_date": DATE, "order_amount_rub": MONEY}

# ``misshapen`` is the corrupt record column, set when a line has too few or too many fields.
_RECORD_SCHEMA = schema(**dict.fromkeys(ORDER_FIELDS, STRING), misshapen=STRING)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}

# Match an empty line or a header, with optional quotes and an optional byte order mark.
_HEADER_PATTERN = ",".join(f'"?{name}"?' for name in ORDER_FIELDS)
_SKIPPED_LINE_PATTERN = rf"\A(\uFEFF?{_HEADER_PATTERN})?\z"


class ParsedExport(NamedTuple):
    """Result of parsing an export. Each input line appears in exactly one DataFrame.

    Attributes:
        accepted: Valid lines with their typed order fields.
        rejected: Invalid lines with the rejection ``reason``.
        skipped: Headers and empty lines.
    """

    accepted: DataFrame
    rejected: DataFrame
    skipped: DataFrame


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as lines, assigning a ``line_id`` ordered by file name and position."""
    lines = spark.read.text(path).select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    numbered_df = with_row_number(lines, [], ["file_name", "split", "place"])
    return numbered_df.withColumnRenamed("number", "line_id").select(
        EXPORT_LINES.columns
    )


def parse_export(lines: DataFrame) -> ParsedExport:
    """Parse lines into accepted, rejected and skipped rows, preserving whitespace and case."""
    is_skipped = col("line").rlike(_SKIPPED_LINE_PATTERN)
    reason = first_matching_label(
        [
            (col("misshapen").isNotNull(), "field_count"),
            *(
                (~is_castable(name, dtype), name)
                for name, dtype in _TYPED_FIELDS.items()
            ),
        ]
    )
    # Expand the struct with a generator so Spark does not re-parse the line in every filter.
    fields = inline(
        array(from_csv("line", _RECORD_SCHEMA.simpleString(), _CSV_OPTIONS))
    )
    records = lines.filter(~is_skipped).select("*", fields).withColumn("reason", reason)
    typed_columns = safe_casts(_TYPED_FIELDS)
    is_valid = col("reason").isNull()
    return ParsedExport(
        accepted=records.filter(is_valid)
        .withColumns(typed_columns)
        .drop("misshapen", "reason"),
        rejected=records.filter(~is_valid).select(*EXPORT_LINES.columns, "reason"),
        skipped=lines.filter(is_skipped),
    )
