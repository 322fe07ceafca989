"""The nightly pipeline, from landed reports to the mart."""

from datetime import date

from pyspark.sql import DataFrame

from adledger.jobs.load import Load, load_feeds
from adledger.jobs.refresh import refresh_from_warehouse
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sources.folder import DataFolder
from adledger.warehouse import Warehouse


def run_nightly(
    warehouse: Warehouse,
    landing: DataFolder,
    orders: DataFrame,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[Load]:
    """Load every feed, refresh the derived tables, and return the load results.

    The refresh runs even if a feed failed, so the other feeds do not go stale. The next run loads
    the missing data.
    """
    results = load_feeds(warehouse, landing, as_of, settings)
    refresh_from_warehouse(warehouse, orders, as_of, settings)
    return results
