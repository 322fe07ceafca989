"""Connected components for near-duplicate graphs, which consist mostly of small clusters."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from adledger.operators.graph import connected_components
from adledger.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, map each non-root ``node`` to its component's ``root``.

    The root is the smallest node. Each task first contracts a bounded partition of the edges to
    stars, which saves most of the work in the distributed iterations.
    """
    links = materialize(links.select("node", "other"), "links")
    num_tasks = max(math.ceil(links.count() / LINKS_PER_TASK), 1)
    grouped = links.withColumn(
        "share", pmod(xxhash64("node", "other"), num_tasks)
    ).groupBy("share")
    return connected_components(
        grouped.applyInArrow(_contract_to_stars, "node long, other long")
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.table({"node": nodes, "other": nodes[roots]})
