"""Detect potentially stale dates in the normalized ads using only file listings.

Each refresh checkpoints a per-date digest of the files in the raw ad tables and the normalized
ads. A date can be skipped until one of those files or the exchange rate changes. The checkpoint
is append-only, and losing it only costs one full scan of history.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from adledger import files
from adledger.feeds import FEEDS
from adledger.operators.frames import null_safe_join, create_small_dataframe, union_all
from adledger.schemas import ADS, DATE, DOUBLE, LONG, schema
from adledger.settings import Settings
from adledger.sinks.table import DatePartitionedTable, Dates, distinct_dates
from adledger.warehouse import Warehouse

_CHANGE_STATE_SCHEMA = schema(
    date=DATE, raw_files=LONG, ad_files=LONG, rub_per_usd=DOUBLE
)


@contextmanager
def unsettled_ad_dates(warehouse: Warehouse, settings: Settings) -> Iterator[Dates]:
    """Yield the dates that need a refresh, and checkpoint them if the block succeeds."""
    spark = warehouse.spark
    ads = warehouse.table(ADS)
    path = warehouse.checkpoint(ADS.name)
    # List files before the block reads them, so one that lands mid-run is not marked as processed.
    raw_digests = _file_digests(warehouse.table(feed.table) for feed in FEEDS)

    def build_state(dates: Dates) -> DataFrame:
        ad_digests = _file_digests([ads], dates)
        rate = float(settings.rub_per_usd)
        state_rows = (
            (day, raw_digests[day], ad_digests.get(day), rate) for day in dates
        )
        return create_small_dataframe(spark, state_rows, _CHANGE_STATE_SCHEMA)

    files.make_folder(spark, path)
    current_df = build_state(set(raw_digests))
    checkpoint_df = spark.read.schema(_CHANGE_STATE_SCHEMA).parquet(path)
    changed_dates = distinct_dates(
        null_safe_join(
            current_df, checkpoint_df, _CHANGE_STATE_SCHEMA.names, "left_anti"
        )
    )
    yield changed_dates
    if changed_dates:
        build_state(changed_dates).hint("rebalance").write.parquet(path, mode="append")


def _file_digests(
    tables: Iterable[DatePartitionedTable], dates: Dates | None = None
) -> dict[date | None, int]:
    """Return a digest per date that changes whenever any file in that partition changes."""
    listing = union_all(table.list_files(dates) for table in tables)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return dict(listing.groupBy("date").agg(digest).collect())
