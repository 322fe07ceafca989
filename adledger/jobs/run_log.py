"""Run log that records every load in the warehouse, including failure reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger import files
from adledger.functions.dates import utc_now
from adledger.jobs.load import Load, get_table_stats
from adledger.operators.frames import create_small_dataframe
from adledger.schemas import DATE, INT, LONG, METRIC_SUM, TIMESTAMP_NTZ, STRING, schema
from adledger.warehouse import Warehouse

_RUN_LOG_SCHEMA = schema(
    run=INT,
    source=STRING,
    status=STRING,
    message=STRING,
    rows_loaded=LONG,
    cost_loaded=METRIC_SUM,
    rows_after=LONG,
    as_of=DATE,
    logged_at=TIMESTAMP_NTZ,
)


def read_log(warehouse: Warehouse) -> DataFrame:
    """Return the run log, with one row per run and source. Runs are numbered from 1."""
    files.make_folder(warehouse.spark, _path(warehouse))
    return warehouse.spark.read.schema(_RUN_LOG_SCHEMA).parquet(_path(warehouse))


def log_run(warehouse: Warehouse, loads: Sequence[Load]) -> None:
    """Append a run's load results to the log, with each table's row count after the run."""
    run_id = (read_log(warehouse).agg(F.max("run")).first()[0] or 0) + 1
    rows = (
        (run_id, load.feed.source, load.status, load.message)
        + (load.rows_loaded, load.cost_loaded, row_count, load.end_date, None)
        for load, (row_count, _) in zip(
            loads, get_table_stats(warehouse, loads), strict=True
        )
    )
    log_df = create_small_dataframe(warehouse.spark, rows, _RUN_LOG_SCHEMA).withColumn(
        "logged_at", utc_now()
    )
    log_df.coalesce(1).write.parquet(_path(warehouse), mode="append")


def _path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/load_runs.parquet"
