"""Replay historical loads into the normalized ads and reconcile the row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from adledger.functions.money import sum_or_zero
from adledger.operators.by_date import reduce_by_date
from adledger.operators.frames import cached, create_small_dataframe
from adledger.plans.ads import cost_in_roubles
from adledger.schemas import ADS, DATE, LONG, METRIC_SUM, STRING, schema
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sinks.table import DatePartitionedTable
from adledger.warehouse import Warehouse

_REPLAY_SUMMARY_SCHEMA = schema(
    quarter=DATE,
    source=STRING,
    **dict.fromkeys(
        ("rows_offered", "rows_superseded", "rows_inserted", "rows_replaced"), LONG
    ),
    rows_after=LONG,
    cost_rub_after=METRIC_SUM,
)


def replay_loads(
    warehouse: Warehouse, feed_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the raw rows in quarterly batches by ``loaded_at``, without deduplicating first.

    The merge itself keeps the highest ``row_id`` per key. Returns row counts by outcome for each
    quarter and source; the inserted count is derived from the growth of the stored table.
    """
    table = warehouse.table(ADS)
    quarter = trunc(col("loaded_at").cast(DATE), "quarter")
    input_keys = feed_rows.select(quarter.alias("quarter"), *ADS.key)
    input_stats = (
        reduce_by_date(input_keys, input_keys.columns, _count_rows_per_key)
        .groupBy("quarter", "source")
        .agg(F.sum("copies"), count("*"))
        .collect()
    )
    converted_df = feed_rows.withColumn("cost_rub", cost_in_roubles(settings))
    summary_rows = []
    totals_after = _collect_stored_totals(table)
    for quarter_start in sorted({row.quarter for row in input_stats}):
        with cached(
            converted_df.filter(quarter == quarter_start).select(
                "row_id", *ADS.content.names
            )
        ) as batch:
            table.merge_latest(batch, "row_id")
        totals_before = totals_after
        totals_after = _collect_stored_totals(table)
        for _, source, input_count, key_count in (
            row for row in input_stats if row.quarter == quarter_start
        ):
            inserted_count = (
                totals_after[source][0] - totals_before.get(source, (0,))[0]
            )
            outcome_counts = (
                input_count - key_count,
                inserted_count,
                key_count - inserted_count,
            )
            summary_rows.append(
                (
                    quarter_start,
                    source,
                    input_count,
                    *outcome_counts,
                    *totals_after[source],
                )
            )
    return create_small_dataframe(warehouse.spark, summary_rows, _REPLAY_SUMMARY_SCHEMA)


def _count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias("copies"))


def _collect_stored_totals(table: DatePartitionedTable) -> dict[str, tuple]:
    totals = (
        table.read()
        .groupBy("source")
        .agg(count("*"), sum_or_zero("cost_rub", METRIC_SUM))
    )
    return {row.source: row[1:] for row in totals.collect()}
