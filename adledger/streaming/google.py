"""Maintain the latest Google metrics per ad group and day from a stream of responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from adledger.feeds import GOOGLE
from adledger.operators.merge import get_latest_per_key
from adledger.schemas import DATE, INT, LONG, METRIC, STRING, TableSpec, schema
from adledger.sources import reports
from adledger.streaming import batches
from adledger.warehouse import Warehouse

LIVE_GOOGLE_ADS = TableSpec(
    "live_google_ads",
    schema(
        date=DATE,
        campaign_name=STRING,
        ad_group_name=STRING,
        impressions=LONG,
        clicks=LONG,
        cost_usd=METRIC,
        conversions=METRIC,
        batch_id=LONG,
        position=INT,
    ),
    key=GOOGLE.table.key,
)


def start_google_responses_stream(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of responses into ``live_google_ads``, quarantining malformed rows.

    Each stored row includes its response's ``batch_id`` and its ``position``, so an older response
    never overwrites a newer one, even if they arrive out of order.
    """
    table_name = LIVE_GOOGLE_ADS.name

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batches.quarantine_if_nonempty(
            warehouse, reports.rejected(batch_df), table_name, batch_number
        )
        valid_df = reports.to_google_columns(reports.accepted(GOOGLE, batch_df))
        warehouse.table(LIVE_GOOGLE_ADS).merge(
            valid_df.select(LIVE_GOOGLE_ADS.columns), _merge_latest
        )

    # Flatten and validate before foreachBatch so the cached micro-batch includes those results.
    return batches.start(
        reports.validate_rows(GOOGLE, responses),
        warehouse,
        table_name,
        process_batch,
        every,
    )


def _merge_latest(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_latest_per_key(
        stored.unionByName(rows), keys, struct("batch_id", "position")
    )
