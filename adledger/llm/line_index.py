"""An inverted index from line hashes to documents, stored as LSM-style levels of sorted runs.

A line is *common* once it appears in ``min_docs`` documents, and is then kept only in the largest
id. The index therefore only needs the top ``min_docs`` ids per line. A run stores them as rows of
``key``, ``doc_id`` and ``seat`` (the rank, 1 for the largest id), sorted by key. Each new batch is
sort-merge anti-joined against the entries ranked ``min_docs`` to discard ids that cannot change the
top ranks, and the rest is written as a level 0 run. When a level reaches ``fanout`` runs, they are
compacted into one run at the next level.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc

from adledger import files

_RUN_NAME = re.compile(r"level(\d+)-batches(\d+)-(\d+)")
_RUN_SCHEMA = "key binary, doc_id long, seat int"


class IndexRun(NamedTuple):
    """A stored run's level and the inclusive range of zero-based batch ids it covers."""

    level: int
    first: int
    last: int


@dataclass(frozen=True)
class LineIndex:
    """A line index stored in a shared folder. Requires a single writer and a fixed ``min_docs``.

    Runs are immutable and committed by atomic rename. Adding a batch twice does not change the
    results, so an interrupted job can safely be rerun. Runs superseded by compaction are ignored
    but not deleted.
    """

    spark: SparkSession
    folder: str
    min_docs: int = 3
    fanout: int = 3

    def __post_init__(self):
        if self.min_docs < 1 or self.fanout < 2:
            raise ValueError("min_docs must be at least 1 and fanout at least 2")

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        matches = map(_RUN_NAME.fullmatch, files.list_names(self.spark, self.folder))
        stored_runs = [
            IndexRun(*map(int, match.groups())) for match in matches if match
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, postings: DataFrame) -> None:
        """Add a batch of ``(key, doc_id)``. Any order works; descending ids minimise storage."""
        runs = self.runs()
        batch = self._seated(postings)
        if runs:
            cutoffs = self._read(runs).filter(col("seat") == self.min_docs)
            is_redundant = (batch.key == cutoffs.key) & (batch.doc_id <= cutoffs.doc_id)
            batch = batch.join(cutoffs.hint("merge"), is_redundant, "left_anti")
        batch_id = runs[-1].last + 1 if runs else 0
        self._write(batch, IndexRun(0, batch_id, batch_id))
        self._compact()

    def keepers(self) -> DataFrame:
        """Return the ``(key, doc_id)`` pairs to retain, based on all batches added so far."""
        doc_count = F.max("seat").over(Window.partitionBy("key"))
        return (
            self._seated(self._read(self.runs()))
            .withColumn("holders", doc_count)
            .filter((col("holders") < self.min_docs) | (col("seat") == 1))
            .select("key", "doc_id")
        )

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs() if run.level == level])
            >= self.fanout
        ):
            level += 1
            self._write(
                self._seated(self._read(level_runs)),
                IndexRun(level, level_runs[0].first, level_runs[-1].last),
            )

    def _seated(self, postings: DataFrame) -> DataFrame:
        """Rank each key's documents by descending id and keep the top ``min_docs``.

        Spark also applies the rank limit before the shuffle, so hot keys do not cause skew.
        """
        rank = dense_rank().over(Window.partitionBy("key").orderBy(desc("doc_id")))
        ranked = postings.select("key", "doc_id", rank.alias("seat"))
        return ranked.filter(col("seat") <= self.min_docs).distinct()

    def _read(self, runs: list[IndexRun]) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(*map(self._path, runs))

    def _write(self, df: DataFrame, run: IndexRun) -> None:
        with files.staging_folder(self.spark, self.folder) as staging:
            df.sortWithinPartitions("key", "seat").write.parquet(f"{staging}/run")
            files.move(self.spark, f"{staging}/run", self._path(run))

    def _path(self, run: IndexRun) -> str:
        return f"{self.folder}/level{run.level}-batches{run.first}-{run.last}"
