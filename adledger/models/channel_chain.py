"""Markov chain model of customer transitions between channels."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from adledger.customers.history import known_orders
from adledger.functions.money import sum_or_zero
from adledger.functions.tags import CHANNELS_WITHOUT_CAMPAIGNS
from adledger.operators.frames import create_small_dataframe
from adledger.operators.ordering import with_range_partitions, with_previous
from adledger.schemas import DOUBLE, LONG, STRING, schema
from adledger.settings import DEFAULT_SETTINGS, Settings

_CHAIN_VALUES_SCHEMA = schema(
    channel=STRING,
    order_rows=LONG,
    mean_amount=DOUBLE,
    repeat_rate=DOUBLE,
    chain_value=DOUBLE,
)


def compute_chain_values(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the expected revenue from an order in each channel plus all subsequent orders."""
    transitions = _count_transitions(orders, settings).collect()
    channels = sorted({row.channel for row in transitions})
    n = len(channels)
    order_counts = np.zeros(n, np.int64)
    amounts = np.zeros(n)
    transition_counts = np.zeros((n, n))
    for row in transitions:
        to_index = channels.index(row.channel)
        order_counts[to_index] += row.rows
        amounts[to_index] += row.amount
        if row.came_from is not None:
            transition_counts[channels.index(row.came_from), to_index] = row.rows
    transition_matrix = transition_counts / order_counts[:, None]
    mean_amounts = amounts / order_counts
    values = np.linalg.solve(np.eye(n) - transition_matrix, mean_amounts)
    columns = (
        column.tolist()
        for column in (
            order_counts,
            mean_amounts,
            transition_matrix.sum(axis=1),
            values,
        )
    )
    return create_small_dataframe(
        orders.sparkSession, zip(channels, *columns), _CHAIN_VALUES_SCHEMA
    )


def _count_transitions(orders: DataFrame, settings: Settings) -> DataFrame:
    """Count orders by channel and previous channel (``came_from``), in a few dozen rows at most.

    Orders are range-partitioned evenly, so no task has to sort an entire shared account.
    """
    source = col("utm_source")
    is_known_channel = source.isin(*settings.paid_channels, *CHANNELS_WITHOUT_CAMPAIGNS)
    sort_cols = ("customer_id", "order_date", "received_at", "channel")
    channel_orders = known_orders(orders).withColumn(
        "channel", when(is_known_channel, source).otherwise("other")
    )
    partitioned = with_range_partitions(
        channel_orders.select(*sort_cols, "order_amount_rub"), sort_cols
    )
    return (
        with_previous(
            partitioned, ["customer_id"], ["place"], col("piece"), ["channel"]
        )
        .groupBy(col("previous.channel").alias("came_from"), "channel")
        .agg(
            count("*").alias("rows"),
            sum_or_zero("order_amount_rub", DOUBLE).alias("amount"),
        )
    )
