"""Lookup joins that broadcast a narrow table, when small enough, to avoid shuffling wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from adledger.llm.columns import unique_column_name
from adledger.operators.frames import null_safe_join
from adledger.operators.hot_keys import look_up
from adledger.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# Per-row memory overhead in a hash relation, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 64


class SideTable:
    """A materialized lookup table, broadcast only if its measured size is within the limit."""

    def __init__(self, df: DataFrame, label: str):
        self.rows = materialize(df, label)
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        self.is_small = (
            self.rows.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= MAX_BROADCAST_BYTES

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small enough.

        Intended for joins where the other side has only a few rows per key.
        """
        return broadcast(self.rows) if self.is_small else self.rows

    def attach(
        self, df: DataFrame, name: str, how: str = "left", **keys: Column
    ) -> DataFrame:
        """Add struct column ``name`` with the single lookup row matching the ``keys`` expressions.

        The join is null-safe. Large tables use a shuffle join, which rows with hot keys bypass.
        """
        key_aliases = {key: unique_column_name(df, f"key_{key}") for key in keys}
        keyed_df = df.withColumns(
            {key_aliases[key]: value for key, value in keys.items()}
        )
        lookup_df = self.rows.select(
            *(col(key).alias(alias) for key, alias in key_aliases.items()),
            struct("*").alias(name),
        )
        join_keys = list(key_aliases.values())
        if self.is_small:
            return null_safe_join(keyed_df, broadcast(lookup_df), join_keys, how).drop(
                *join_keys
            )
        return look_up(keyed_df, lookup_df, join_keys, how).drop(*join_keys)
