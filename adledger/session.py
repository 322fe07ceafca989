"""Spark session setup, configuration and concurrency helpers."""

import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Target compressed input size per shuffle partition. It expands about tenfold in memory.
_BYTES_PER_PARTITION = 64 * 2**20

# Above this partition count, tracking shuffle blocks costs more than spilling.
_MAX_PARTITIONS = 100_000

# Row count that fits in a task's memory, even with several sorts and aggregations.
ROWS_PER_TASK = 250_000


def start_session(
    app_name: str = "adledger", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster size come from ``spark-submit``."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Recording the call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(options or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Overestimating is cheap, since adaptive query execution coalesces small partitions.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None:
        num_partitions = max(
            input_bytes // _BYTES_PER_PARTITION,
            2 * spark.sparkContext.defaultParallelism,
        )
        spark.conf.set(conf_key, str(min(num_partitions, _MAX_PARTITIONS)))


def compute_task_count(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``num_rows``, at least the default parallelism."""
    return max(
        math.ceil(num_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL options, restoring the previous values on exit.

    Only options that differ are changed, so threads requesting the same values may overlap.
    """
    current = {key: spark.conf.get(key, None) for key in options}
    to_restore = {key: value for key, value in current.items() if value != options[key]}
    for key in to_restore:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def awaiting_tasks(spark: SparkSession, patience_seconds: float = 60) -> Iterator[None]:
    """On failure, wait up to ``patience_seconds`` for the block's tasks to stop, then re-raise.

    Spark reports a job failure while its remaining tasks are still being cancelled. Until they
    stop, they can keep writing files, even to a directory that has just been cleaned up.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield
    except Exception:
        deadline = time.monotonic() + patience_seconds
        while _has_running_tasks(sc, job_tag) and time.monotonic() < deadline:
            time.sleep(0.05)
        raise
    finally:
        sc.removeJobTag(job_tag)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items, one thread each. Return results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def _has_running_tasks(sc: SparkContext, job_tag: str) -> bool:
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    for job in filter(None, map(tracker.getJobInfo, job_ids)):
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        if job.status == "RUNNING" or any(stage.numActiveTasks > 0 for stage in stages):
            return True
    return False
