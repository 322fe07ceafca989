"""Deduplicate lines shared by many documents, such as notices and quoted passages.

Lines are compared by a 128-bit hash after trimming whitespace and lowercasing A-Z. Only the hashes
are indexed; the texts are read once for hashing and once for rewriting.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from adledger.llm import columns
from adledger.llm.columns import let, unique_column_name, with_fields
from adledger.llm.line_index import LineIndex
from adledger.llm.side_table import SideTable
from adledger.scratch import materialize, scratch_path

_SMALLEST_ID, _LARGEST_ID = -(2**63), 2**63 - 1


def drop_common_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_chars: int = 20,
    n_batches: int = 4,
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``.

    A line of at least ``min_chars`` code points that appears in at least ``index.min_docs``
    documents (default 3) is kept only in the largest ``doc_id``, which keeps every occurrence.
    Documents are indexed in up to ``n_batches`` batches in descending id order. Pass a persistent
    index to also deduplicate against earlier loads; results for those loads are not updated.

    A null or empty text counts as one empty line and is returned empty, as is a text whose lines
    are all dropped. Texts are never truncated. Every row is returned; rows with the same id count
    as one document, and a null id is treated as the smallest. Empty input returns no rows. Other
    columns are preserved unless an output column has the same name.
    """
    spark = docs.sparkSession
    index = index or LineIndex(spark, scratch_path(spark, "line-runs"))
    join_keys = {
        "doc_id": coalesce(col("doc_id").cast("long"), lit(_SMALLEST_ID)),
        "version": xxhash64("text"),
    }
    line_hashes = materialize(
        docs.select(
            *(expr.alias(name) for name, expr in join_keys.items()),
            _line_keys(col("text"), min_chars).alias("keys"),
        ),
        "line-hashes",
    )
    postings = line_hashes.select(
        "doc_id", explode(array_distinct("keys")).alias("key")
    ).dropna()
    for in_batch in _descending_id_ranges(line_hashes, n_batches):
        index.add(postings.filter(in_batch).withColumn("key", unhex("key")))

    dropped_lines = (
        line_hashes.select(
            "doc_id", "version", posexplode("keys").alias("place", "key")
        )
        .dropna()
        .withColumn("key", unhex("key"))
        .join(index.keepers(), ["key", "doc_id"], "left_anti")
        .groupBy("doc_id", "version")
        .agg(collect_set("place").alias("places"))
    )
    dropped_col = unique_column_name(docs, "lost")
    flagged_docs = SideTable(dropped_lines, "lost-lines").attach(
        docs, dropped_col, **join_keys
    )
    drop_positions = coalesce(col(dropped_col).places, array())
    return with_fields(flagged_docs, _remove_lines(col("text"), drop_positions)).drop(
        dropped_col
    )


def _line_keys(text: Column, min_chars: int) -> Column:
    """Hash each line (null for short lines). Uses hex because string arrays deduplicate fastest."""

    def hash_line(line: Column) -> Column:
        return when(length(line) >= min_chars, md5(line))

    return transform(transform(columns.split_lines(text), columns.folded), hash_line)


def _descending_id_ranges(line_hashes: DataFrame, n_batches: int) -> list[Column]:
    """Return predicates that split all ids into at most ``n_batches`` ranges of similar size."""
    percentiles = [i / n_batches for i in range(1, n_batches)]
    split_points = (
        line_hashes.agg(percentile_approx("doc_id", percentiles)).first()[0]
        if percentiles
        else None
    )
    boundaries = sorted(
        {_SMALLEST_ID, *(split_points or []), _LARGEST_ID + 1}, reverse=True
    )
    return [col("doc_id").between(low, high - 1) for high, low in pairwise(boundaries)]


def _remove_lines(text: Column, drop_positions: Column) -> Column:
    def build_result(lines: Column) -> Column:
        keep_positions = array_except(
            columns.index_sequence(size(lines)), drop_positions
        )
        return struct(
            array_join(transform(keep_positions, lambda pos: lines[pos]), "\n").alias(
                "text"
            ),
            size(lines).cast("long").alias("n_lines"),
            size(drop_positions).cast("long").alias("n_dropped"),
        )

    return let(columns.split_lines(text), build_result)
