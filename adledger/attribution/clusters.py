"""Clustering of campaigns whose shared UTM tags make revenue attribution ambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from adledger.functions.tags import null_if_empty
from adledger.operators.graph import connected_components
from adledger.operators.groups import with_group_minimum, with_group_size
from adledger.schemas import CAMPAIGN_KEY
from adledger.scratch import materialize


def cluster_campaigns_by_tags(feed_rows: DataFrame) -> DataFrame:
    """Cluster each source's campaigns into connected components linked by shared tags.

    Each cluster is labeled with its minimum campaign name. Campaigns that share a tag are linked
    to the minimum one rather than pairwise, so a tag with n campaigns produces only n edges.
    """
    campaign_tags = materialize(
        feed_rows.dropna(subset="campaign")
        .select(*CAMPAIGN_KEY, null_if_empty(col("utm_campaign")).alias("tag"))
        .distinct(),
        "campaign-tags",
    ).withColumn("node", struct(*CAMPAIGN_KEY))
    edges = with_group_minimum(
        campaign_tags.dropna(subset="tag"), ["source", "tag"], "node", "other"
    )
    members = (
        campaign_tags.select("node")
        .distinct()
        .join(connected_components(edges.select("node", "other")), "node", "left")
        .select("node.*", coalesce("root", "node")["campaign"].alias("cluster"))
    )
    return with_group_size(members, ["source", "cluster"], "campaign", "cluster_size")
