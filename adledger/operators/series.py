"""Daily and weekly time series operators.

Every operator expects at most one row per key and date. The row count per key is therefore
bounded by the date range, regardless of the raw data volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from adledger.functions.dates import date_sequence
from adledger.schemas import DOUBLE, INT


def date_spine(
    spark: SparkSession, start: date, end: date, step_days: int = 1
) -> DataFrame:
    """Return one ``date`` per step from ``start`` to ``end`` inclusive; empty if ``start > end``."""
    offsets = spark.range(0, (end - start).days + 1, step_days)
    return offsets.select(date_add(lit(start), col("id").cast(INT)).alias("date"))


def calendar_window(
    keys: Sequence[str], start_offset: int, end_offset: int, date_column: str = "date"
) -> WindowSpec:
    """Return a range window bounded by day offsets from each row's date; negative means earlier."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_column))
        .rangeBetween(start_offset, end_offset)
    )


def fill_calendar(
    series: DataFrame,
    keys: Sequence[str],
    date_column: str,
    start: date,
    end: date,
    step_days: int = 1,
) -> DataFrame:
    """Fill date gaps with nulls, so every key has a row for each step from ``start`` to ``end``.

    Existing rows must align with those steps. Each row is exploded to fill the gap after it, so
    the full grid is neither joined nor shuffled.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_column)
    fill_start = when(
        lag(date_column).over(date_window).isNull(), lit(start)
    ).otherwise(col(date_column))
    fill_end = coalesce(
        date_sub(lead(date_column).over(date_window), step_days), lit(end)
    )
    value_columns = [
        name for name in series.columns if name not in (*keys, date_column)
    ]
    return (
        series.withColumns({"_first": fill_start, "_last": fill_end})
        .withColumn(
            "_step", explode(date_sequence(col("_first"), col("_last"), step_days))
        )
        .select(
            col("_step").alias(date_column),
            *keys,
            *(
                when(col("_step") == col(date_column), col(name)).alias(name)
                for name in value_columns
            ),
        )
    )


def compute_adstock(
    series: DataFrame, keys: Sequence[str], value_column: str, decay: float
) -> DataFrame:
    """Add ``stock``, the adstock: ``value_column`` plus ``decay`` times the previous day's adstock.

    The result covers every date from a key's first to its last, with ``value_column`` set to 0 in
    the gaps. The recurrence runs over the entire series, with no lookback limit.
    """

    def append_adstock(acc, point):
        carryover = element_at(acc, -1) * F.pow(lit(decay), point["since_last"])
        return concat(acc, array(carryover + point[value_column].cast(DOUBLE)))

    date_window = Window.partitionBy(*keys).orderBy("date")
    point = struct(
        "date",
        value_column,
        coalesce(datediff("date", lag("date").over(date_window)), lit(0)).alias(
            "since_last"
        ),
        coalesce(date_sub(lead("date").over(date_window), 1), "date").alias("gap_end"),
    )
    adstock_values = aggregate("points", array(lit(0.0)), append_adstock)
    with_adstock = (
        series.select(*keys, point.alias("point"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("point")).alias("points"))
        .withColumn("stock", F.slice(adstock_values, 2, size("points")))
        .select(*keys, inline(arrays_zip("points", "stock")))
        .select(*keys, "points.*", "stock")
    )
    days_elapsed = datediff("day", "date")
    return with_adstock.withColumn("day", explode(sequence("date", "gap_end"))).select(
        *keys,
        col("day").alias("date"),
        when(days_elapsed == 0, col(value_column)).otherwise(0).alias(value_column),
        (col("stock") * F.pow(lit(decay), days_elapsed)).alias("stock"),
    )
