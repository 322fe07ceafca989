"""Item co-occurrence counts across owners' baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from adledger.operators.hot_keys import look_up
from adledger.scratch import materialize

# The expected number of items in one block of a basket.
BLOCK_SIZE = 128


def count_cooccurrences(
    owner_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the ``owners`` of each pair ``item_a < item_b``, given distinct ``(owner, item)`` rows.

    To avoid a self-join, owners with identical baskets are grouped and each distinct basket is
    exploded once, directly into a partial aggregate. Baskets with more than ``block_size`` items
    are split into blocks that are exploded in separate tasks, so large baskets are neither
    truncated nor collected in one task.
    """
    baskets = owner_items.groupBy("owner").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    large_baskets = materialize(baskets.filter(col("blocks") > 1), "large-baskets")
    blocks = (
        look_up(owner_items, large_baskets, ["owner"])
        .fillna({"blocks": 1})
        .groupBy("owner", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    return (
        _pairs_within_blocks(blocks)
        .unionByName(_pairs_across_blocks(blocks.filter(col("blocks") > 1)))
        .groupBy(least("a", "b").alias("item_a"), greatest("a", "b").alias("item_b"))
        .agg(F.sum("owners").alias("owners"))
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("place") + 2, size("items"))
    return (
        blocks.filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("owners"))
        .select("*", posexplode("items").alias("place", "a"))
        .select("a", explode(later_items).alias("b"), "owners")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate item pairs across the blocks of each basket, with one join key per block pair."""
    block_pairs = (
        blocks.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("meeting", sort_array(array("block", "partner")))
        .filter(col("block") != col("partner"))
    )
    is_left = col("block") < col("partner")
    left = block_pairs.filter(is_left).select(
        "owner", "meeting", col("items").alias("hosted")
    )
    right = block_pairs.filter(~is_left).select("owner", "meeting", "items")
    return (
        left.join(right, ["owner", "meeting"])
        .select(explode("hosted").alias("a"), "items")
        .select("a", explode("items").alias("b"), lit(1).alias("owners"))
    )
