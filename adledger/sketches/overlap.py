"""Customer overlap between channels, estimated with one theta sketch per channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from adledger.operators.ordering import with_row_number
from adledger.scratch import materialize

# 2**15 retained hashes: about 256 KiB per sketch, with a standard error of about 0.55%.
_LG_NOM_ENTRIES = 15

# Pre-aggregate partial sketches in this many groups, so no single task receives them all.
_MERGE_GROUPS = 64

_CHANNELS_PER_BLOCK = 8


def estimate_channel_overlap(orders: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of channels.

    The self-join pairs sketches rather than customers, one pair per output row. Channels are split
    into blocks and each pair of blocks has its own join key, which distributes pairs across tasks.
    """
    sketches = materialize(
        orders.dropna(subset=["customer_id", "utm_source"])
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("utm_source", "group")
        .agg(theta_sketch_agg(xxhash64("customer_id"), _LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("utm_source")
        .agg(theta_union_agg("sketch", _LG_NOM_ENTRIES).alias("sketch")),
        "channel-sketches",
    )
    numbered_df = materialize(
        with_row_number(sketches, [], ["utm_source"]), "numbered-sketches"
    )
    num_channels = numbered_df.count()
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(
        side: str, other_side: str, other_block_ids: Column
    ) -> DataFrame:
        renamed_df = numbered_df.toDF(f"source_{side}", f"sketch_{side}", "number")
        replicated_df = renamed_df.withColumn(side, block_id).withColumn(
            other_side, explode(other_block_ids)
        )
        return replicated_df.repartition(num_partitions, "a", "b").drop("number")

    block_id = floor(col("number") / _CHANNELS_PER_BLOCK)
    left_df = build_join_side(
        "a", "b", sequence(block_id, lit((num_channels - 1) // _CHANNELS_PER_BLOCK))
    )
    right_df = build_join_side("b", "a", sequence(lit(0), block_id))
    pairs = left_df.join(right_df, ["a", "b"]).filter(col("source_a") < col("source_b"))
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "source_a",
        "source_b",
        union_size.alias("customers_either"),
        least(intersection_size, union_size).alias("customers_both"),
    )
