"""Exact maximum inner product search between two tables of any size.

Items are sorted by norm and partitioned into slabs, and queries into blocks. Each task searches
one slab for one block (see ``norm_buckets``). The slab with the largest norms is searched first to
set a score threshold per query. Slabs whose norms are too small to reach it are then pruned.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from adledger.llm import norm_buckets
from adledger.llm.columns import index_sequence
from adledger.llm.norm_buckets import Vectors, search
from adledger.llm.side_table import SideTable
from adledger.operators.ordering import with_row_number
from adledger.scratch import materialize


def top_k_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = 2048,
    slab_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` items per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. If both hold integers,
    scores are exact longs that saturate on overflow; otherwise they are doubles. Ties are broken
    by the smaller id, and ``skip_own`` excludes items with the same id as the query.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate items are ranked separately, while queries are deduplicated
    by id, keeping the greatest vector. If there are fewer than ``k`` items, all are returned. If
    either input is empty, so is the result.
    """
    if min(k, block_rows, slab_rows) < 1:
        raise ValueError("k and the sizes of blocks and slabs must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, items)
    )
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )

    query_df = (
        _select_valid_vectors(queries, dtype)
        .groupBy("id")
        .agg(F.max(struct("values", "norm")).alias("one"))
    )
    query_df = materialize(query_df.select("id", "one.*"), "queries")
    num_blocks = max(math.ceil(query_df.count() / block_rows), 1)
    query_df = query_df.withColumn("block", pmod(xxhash64("id"), num_blocks))
    ranked_items = with_row_number(
        _select_valid_vectors(items, dtype), [], [desc("norm"), "id"]
    )
    item_df = ranked_items.withColumn("slab", floor(col("number") / slab_rows)).drop(
        "number"
    )
    slabs = SideTable(
        item_df.groupBy("slab").agg(F.max("norm").alias("longest")), "slabs"
    )

    def search_slabs(probes: DataFrame) -> DataFrame:
        return _search_tiles(probes, item_df, k, skip_own, dtype)

    initial_probes = query_df.withColumns(
        {"slab": lit(0).cast("long"), "floor": lit(-math.inf)}
    )
    initial_candidates = materialize(search_slabs(initial_probes), "first-slab")
    threshold = when(count("*") == k, F.min("score").cast("double")).alias("floor")
    thresholds = initial_candidates.groupBy(col("query_id").alias("id")).agg(threshold)
    upper_bound = col("norm") * col("longest") * (1 + norm_buckets.TOLERANCE)
    remaining_probes = (
        query_df.join(thresholds, "id", "left")
        .fillna({"floor": -math.inf})
        .withColumn(
            "slab", explode(index_sequence(lit(slabs.rows.count()).cast("long")))
        )
        .join(slabs.hinted(), "slab")
        .filter((col("slab") > 0) & (upper_bound >= col("floor")))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    candidates = initial_candidates.unionByName(search_slabs(remaining_probes))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _select_valid_vectors(vectors: DataFrame, dtype: str) -> DataFrame:
    doubles = col("embedding").cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return vectors.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast(f"array<{dtype}>").alias("values"),
        sqrt(aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x)).alias("norm"),
    )


def _search_tiles(
    probes: DataFrame, items: DataFrame, k: int, skip_own: bool, dtype: str
) -> DataFrame:
    """Search the (query, slab) pairs in ``probes``, replicating slabs only to blocks using them."""

    def search_tile(query_block: pa.Table, slab: pa.Table) -> pa.Table:
        lengths = (
            pc.list_value_length(table["values"]) for table in (query_block, slab)
        )
        dim = max(pc.max(table_lengths).as_py() or 0 for table_lengths in lengths)
        thresholds = query_block["floor"].to_numpy()
        matches = search(
            _to_vectors(query_block, dim),
            _to_vectors(slab, dim),
            thresholds,
            k,
            skip_own,
        )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    tiles = SideTable(probes.select("slab", "block").distinct(), "tiles")
    return (
        probes.groupBy("slab", "block")
        .cogroup(items.join(tiles.hinted(), "slab").groupBy("slab", "block"))
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {dtype}")
    )


def _to_vectors(table: pa.Table, dim: int) -> Vectors:
    components = pc.list_flatten(table["values"]).to_numpy()
    lengths = pc.list_value_length(table["values"]).to_numpy()
    matrix = np.zeros((len(table), dim), components.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = components
    return Vectors(table["id"].to_numpy(), matrix, table["norm"].to_numpy())
