"""Aggregate revenue per channel over windows that slide by one day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, window
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.dates import arrival_delay
from adledger.plans.sales import order_sums
from adledger.schemas import (
    DATE,
    LONG,
    TIMESTAMP_NTZ,
    MONEY_SUM,
    STRING,
    TableSpec,
    schema,
)
from adledger.session import session_options
from adledger.streaming import batches
from adledger.warehouse import Warehouse

LIVE_REVENUE = TableSpec(
    "live_trailing_revenue",
    schema(window_start=DATE, utm_source=STRING, orders=LONG, revenue=MONEY_SUM),
    key=("window_start", "utm_source"),
    date_column="window_start",
)

# State grows by one row per channel and day regardless of input volume, so few partitions suffice.
_STATE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "8"}


def start_trailing_revenue_stream(
    orders: DataFrame,
    warehouse: Warehouse,
    window_days: int = 7,
    max_delay_days: int = 7,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the queries that maintain ``live_trailing_revenue``, with a window starting each day.

    A row is included if it was received on its order date or up to ``max_delay_days`` later.
    Lateness is computed from the row itself rather than from a watermark, so the result does not
    depend on file arrival order.

    Returns:
        The query that quarantines excluded rows, followed by the window aggregation query.
    """
    table_name = LIVE_REVENUE.name
    delay = arrival_delay("received_at", "order_date")
    is_on_time = coalesce(delay.between(0, max_delay_days), lit(False))
    windows = window(
        col("order_date").cast(TIMESTAMP_NTZ), f"{window_days} days", "1 day"
    )
    window_totals = (
        orders.filter(is_on_time)
        .groupBy(windows, "utm_source")
        .agg(*order_sums())
        .withColumn("window_start", col("window.start").cast(DATE))
        .select(LIVE_REVENUE.columns)
    )

    def upsert_batch(updates_df: DataFrame, _batch_number: int) -> None:
        warehouse.table(LIVE_REVENUE).merge(updates_df)

    def quarantine_batch(rejected_df: DataFrame, batch_number: int) -> None:
        batches.quarantine_if_nonempty(warehouse, rejected_df, table_name, batch_number)

    with session_options(orders.sparkSession, _STATE_PARTITIONS_CONF):
        return [
            batches.start(
                orders.filter(~is_on_time),
                warehouse,
                f"{table_name}_aside",
                quarantine_batch,
                every,
            ),
            batches.start(window_totals, warehouse, table_name, upsert_batch, every),
        ]
