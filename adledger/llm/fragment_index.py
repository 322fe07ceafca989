"""Candidate pair generation for the similarity join, using prefix filtering on shared fragments.

Similar sets share at least ``needed`` identical fragments (see ``Shingling.cuts``). A set can
therefore drop its ``needed - 1`` most frequent fragments and still find every match in the *bucket*
of a remaining one. Fragments from widely shared passages are dropped first, and sets with too few
shared fragments are pruned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from adledger.llm.batches import streaming_udf
from adledger.llm.columns import index_sequence
from adledger.llm.shingles import PAIRS_SCHEMA, Shingling
from adledger.llm.side_table import SideTable
from adledger.scratch import materialize

# A fragment is a hot key if it reaches the minimum frequency in this sample fraction of the sets.
HOT_SAMPLE_SHARE = 0.02
HOT_SAMPLE_MIN_FREQUENCY = 5
_MAX_HOT_FRAGMENTS = 200_000

HUB_SETS = 256
BLOCK_BITMAP_BYTES = 2**19


def index_fragments(sets_df: DataFrame) -> DataFrame:
    """Return the ``buckets``, rarest first, for each cut of each ``node`` that may have a match.

    ``commonest`` is its most frequent fragment; ``centrality`` sums its shared fragment frequencies.
    """
    cuts_df = sets_df.select("node", inline("cuts"))
    shared_fragments = sort_array(collect_list(struct("holders", "digest")))
    surplus = size("shared") - col("needed")
    return materialize(
        _with_fragment_frequency(cuts_df)
        .filter(col("holders") > 1)
        .groupBy("node", "needed")
        .agg(shared_fragments.alias("shared"), F.sum("holders").alias("centrality"))
        .filter(surplus >= 0)
        .select(
            "node",
            "centrality",
            F.slice("shared", 1, surplus + 1).alias("buckets"),
            element_at("shared", -1).alias("commonest"),
        ),
        "fragment-index",
    )


def find_hub_pairs(index_df: DataFrame) -> DataFrame:
    """Pair each set with the most central set of its block, in a few of its buckets.

    These candidate pairs connect a large cluster of near-duplicates at a cost linear in its size.
    """
    hub_buckets = array_distinct(array(element_at("buckets", -1), "commonest"))
    block = _block_id("digest", ceil(col("holders") / HUB_SETS))
    hub = first("node").over(
        Window.partitionBy("digest", block).orderBy(desc("centrality"), "node")
    )
    members_df = index_df.select("node", "centrality", inline(hub_buckets))
    return _distinct_pairs(members_df.select("node", hub.alias("other")))


def find_cross_component_pairs(
    index_df: DataFrame, bitmaps_df: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return all pairs from different components that share a bucket and pass the bitmap filter.

    ``index_df`` holds each node's component as ``root``, and ``bitmaps_df`` its ``size`` and
    ``parities``. Sets outside a group's largest component probe every set in the group; those inside
    need no comparison with each other. Probes and targets are split into blocks, and each tile
    pairs one probe block with one target block.
    """
    members_df = _assign_bucket_groups(index_df, bitmaps_df)
    grids_df = (
        members_df.groupBy("group", "root")
        .agg(F.sum(length("parities")).alias("bytes"))
        .groupBy("group")
        .agg(
            F.max(struct("bytes", "root")).root.alias("largest"),
            ceil(F.sum("bytes") / BLOCK_BITMAP_BYTES).alias("columns"),
            ceil((F.sum("bytes") - F.max("bytes")) / BLOCK_BITMAP_BYTES).alias("rows"),
        )
    )
    grid, tile = col("grid"), col("tile")
    in_largest = col("root") == grid.largest
    row = _block_id("group", grid.rows)
    column = _block_id("group", grid.columns)
    target_tiles = transform(
        index_sequence(grid.rows), lambda i: i * grid.columns + column
    )
    probe_tiles = transform(
        index_sequence(grid.columns), lambda j: row * grid.columns + j
    )
    tiles = when(in_largest, target_tiles).otherwise(
        array_union(target_tiles, probe_tiles)
    )
    member = struct(
        *("node", "root", "size", "parities"),
        (~in_largest & (floor(tile / grid.columns) == row)).alias("is_probe"),
        (tile % grid.columns == column).alias("is_target"),
        in_largest.alias("in_largest"),
    )
    return _distinct_pairs(
        SideTable(grids_df, "grids")
        .attach(members_df, "grid", "inner", group=col("group"))
        .withColumn("tile", explode(tiles))
        .groupBy("group", "tile")
        .agg(collect_list(member).alias("members"))
        .select(
            streaming_udf(shingling.plausible_pairs, PAIRS_SCHEMA)("members").alias(
                "pairs"
            )
        )
        .select(inline("pairs"))
    )


def _assign_bucket_groups(index_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return each set with its bitmap, once per ``group`` of buckets that span multiple components.

    Long texts can share thousands of buckets. Buckets with the same minimum node form one group,
    so each bitmap is shuffled only a few times.
    """
    postings_df = index_df.select(
        "node", "root", explode("buckets.digest").alias("digest")
    )
    mixed_buckets_df = (
        postings_df.groupBy("digest")
        .agg(when(F.min("root") < F.max("root"), F.min("node")).alias("group"))
        .dropna()
    )
    node_groups_df = (
        SideTable(mixed_buckets_df, "mixed-buckets")
        .attach(postings_df, "bucket", "inner", digest=col("digest"))
        .groupBy("node", "root")
        .agg(collect_set("bucket.group").alias("groups"))
    )
    members_df = materialize(node_groups_df.join(bitmaps_df, "node"), "members")
    return members_df.withColumn("group", explode("groups")).drop("groups")


def _with_fragment_frequency(cuts_df: DataFrame) -> DataFrame:
    """Return one row per set and fragment, with the number of sets that contain the fragment.

    Hot fragments use an estimated frequency to stay out of the shuffle. This does not affect the
    result: any fragment ordering finds every match, provided all sets use the same one.
    """
    fragments = explode("digests").alias("digest")
    hot_df = materialize(
        cuts_df.sample(HOT_SAMPLE_SHARE, seed=0)
        .select(fragments)
        .groupBy("digest")
        .count()
        .filter(col("count") >= HOT_SAMPLE_MIN_FREQUENCY)
        .orderBy(desc("count"), "digest")
        .limit(_MAX_HOT_FRAGMENTS)
        .select("digest", ceil(col("count") / HOT_SAMPLE_SHARE).alias("holders")),
        "hot-fragments",
    )
    postings_df = cuts_df.select("node", "needed", fragments)
    exact_counts_df = postings_df.join(
        broadcast(hot_df), "digest", "left_anti"
    ).withColumn("holders", count("*").over(Window.partitionBy("digest")))
    return exact_counts_df.unionByName(postings_df.join(broadcast(hot_df), "digest"))


def _block_id(group_col: str, num_blocks: Column) -> Column:
    return pmod(xxhash64("node", group_col), num_blocks)


def _distinct_pairs(pairs_df: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return pairs_df.filter(col("node") != col("other")).select(*endpoints).distinct()
