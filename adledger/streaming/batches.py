"""Helpers for micro-batch processing and idempotent merges."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from adledger.operators.frames import cached
from adledger.warehouse import Warehouse

# Column that records the last micro-batch applied to each row of a running totals table.
LAST_BATCH = "last_batch"


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start or resume a query that calls ``process_batch`` with each micro-batch and its number.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If it is ``None``, the query
    processes all available files and then stops.
    """

    def process_cached_batch(batch_df: DataFrame, batch_number: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_number)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(process_cached_batch)
        .start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def quarantine_if_nonempty(
    warehouse: Warehouse, df: DataFrame, topic: str, batch_number: int
) -> None:
    """Quarantine rows, skipping empty batches to avoid creating empty directories."""
    if not df.isEmpty():
        warehouse.set_aside(df, topic, batch_number)


def union_with_stored(
    stored: DataFrame, batch_df: DataFrame, batch_number: int
) -> DataFrame:
    """Union stored running totals with a batch's totals, as input to :func:`idempotent_totals`."""
    incoming_df = batch_df.withColumns(
        {LAST_BATCH: lit(batch_number), "_stored": lit(False)}
    )
    return stored.withColumn("_stored", lit(True)).unionByName(incoming_df)


def idempotent_totals(columns: Sequence[str], batch_number: int) -> list[Column]:
    """Build aggregates over :func:`union_with_stored` that add a batch to each row only once."""
    is_stored = col("_stored")
    already_applied = bool_or(is_stored & (col(LAST_BATCH) == batch_number))
    totals = [
        when(already_applied, F.sum(when(is_stored, col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in columns
    ]
    return [*totals, F.max(LAST_BATCH).alias(LAST_BATCH)]
