"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are ordered globally by their 64-bit hashes and partitioned into fragments, as in Rong
et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017). Two sets
can only share a shingle within the same fragment, so overlap is counted per fragment and summed
per pair. That sum alone determines whether the pair matches.

Identical sets are deduplicated before the join, and finer fragments of the same ordering prune
pairs that cannot reach the threshold (see ``fragment_index``). The only other pairs skipped are
those already known to be in the same connected component.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adledger.llm.batches import streaming_udf
from adledger.llm.columns import unique_column_name
from adledger.llm.components import find_connected_components
from adledger.llm.fragment_index import (
    index_fragments,
    find_cross_component_pairs,
    find_hub_pairs,
)
from adledger.llm.shingles import PROFILE_SCHEMA, SKETCH_SCHEMA, Shingling
from adledger.llm.side_table import SideTable
from adledger.scratch import materialize


class SimilarPairs(NamedTuple):
    """All matching pairs of distinct shingle sets, and each document's representative."""

    links: DataFrame
    members: DataFrame


def find_near_duplicate_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_fragments: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    A document's shingle set contains the distinct ``width``-word sequences in its full ``text``,
    with A-Z lowercased; shorter texts produce one shingle. Sets match when their similarity is at
    least ``threshold``. Null texts and texts with no words never match.

    ``component_id`` is the minimum id in the connected component, ignoring nulls. Each row is a
    separate document, even if its id is duplicated or null. Other columns are ignored, and empty
    input returns no rows.
    """
    components = _JaccardJoin(docs, width, threshold, n_fragments).classes()
    return components.select("doc_id", col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_fragments: int = 8
) -> DataFrame:
    """Keep one row with the minimum id per component (see ``find_near_duplicate_components``).

    Columns are unchanged. Texts with no words never match, so they are all kept.
    """
    components = _JaccardJoin(docs, width, threshold, n_fragments).classes()
    dedup_flags = (
        components.filter(col("leader").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            bool_or(col("node") == col("leader")).alias("leads"),
            count("*").alias("rows"),
        )
        .filter(~col("leads") | (col("rows") > 1))
    )
    flags_col = unique_column_name(docs, "verdict")
    dedup_flags = SideTable(dedup_flags, "verdicts")
    flagged_docs = dedup_flags.attach(docs, flags_col, **_identity_columns())
    deduplicated = flagged_docs.filter(isnull(flags_col))
    # Rows with the same id and text are indistinguishable, so keep an arbitrary one if they
    # represent their component.
    if not dedup_flags.rows.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter(col(flags_col).leads).dropDuplicates([flags_col])
        )
    return deduplicated.drop(flags_col)


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_fragments: int = 8
) -> SimilarPairs:
    """Return the matching pairs underlying ``find_near_duplicate_components``.

    Pairs can far outnumber documents. ``members`` maps each ``doc_id`` to its ``representative``,
    the minimum id with the same shingle set. ``links`` contains pairs of representatives,
    ``doc_id`` and ``other_id``, with their ``similarity``.
    """
    join = _JaccardJoin(docs, width, threshold, n_fragments)
    ids = join.rows.select("node", "doc_id")
    edges = (
        join.links(join.candidates())
        .join(ids, "node")
        .join(ids.toDF("other", "other_id"), "other")
        .select(sort_array(array("doc_id", "other_id")).alias("ids"), "similarity")
        .select(
            get("ids", 0).alias("doc_id"), get("ids", 1).alias("other_id"), "similarity"
        )
    )
    return SimilarPairs(edges, join.rows.select("doc_id", "representative"))


def _identity_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "version": xxhash64("text")}


def _min_document() -> Column:
    return F.min(struct(isnull("doc_id").alias("lacks_id"), "doc_id", "node"))


class _JaccardJoin:
    """Materialized stages shared by all join variants. A *node* is a materialized row's id."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, n_fragments: int):
        if min(width, n_fragments) < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and fragments must be positive, and the threshold in (0, 1]"
            )
        self.shingling = Shingling(width, Fraction(threshold).limit_denominator(10**6))
        self.rows = self._sketched(docs)
        self._sets = self.rows.filter(col("node") == col("set"))
        self._index = index_fragments(self._sets)
        self._profiles = self._profiled(docs, n_fragments)

    def candidates(self, roots: DataFrame | None = None) -> DataFrame:
        """Return candidate pairs, excluding those already in the same component in ``roots``."""
        index = self._index.withColumn("root", col("node"))
        if roots is not None:
            index = self._index.join(roots, "node", "left")
            index = index.withColumn("root", coalesce("root", "node"))
        bitmaps = self._profiles.select("node", "size", "parities")
        return find_cross_component_pairs(index, bitmaps, self.shingling)

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum per-fragment overlaps and return the pairs that meet the similarity threshold."""
        endpoints = SideTable(
            pairs.withColumn("end", explode(array("node", "other"))), "pairs"
        )
        segments = col("segments")
        intersection_size = F.sum(size(array_intersect(segments[0], segments[1])))
        union_size = F.sum(size(segments[0]) + size(segments[1])) - intersection_size
        numerator, denominator = self.shingling.threshold.as_integer_ratio()
        return (
            self._profiles.select(col("node").alias("end"), "segments")
            .join(endpoints.hinted(), "end")
            .select(
                "node", "other", posexplode("segments").alias("fragment", "segment")
            )
            .groupBy("node", "other", "fragment")
            .agg(collect_list("segment").alias("segments"))
            .groupBy("node", "other")
            .agg(intersection_size.alias("shared"), union_size.alias("together"))
            .filter(denominator * col("shared") >= numerator * col("together"))
            .select(
                "node", "other", (col("shared") / col("together")).alias("similarity")
            )
        )

    def classes(self) -> DataFrame:
        """Return the rows with ``component_id`` and, for multi-row components, a ``leader`` node.

        Hub pairs are matched first to cluster large groups of near-duplicates, so the exhaustive
        search that follows can skip comparisons within those clusters.
        """
        hub_components = find_connected_components(
            self.links(find_hub_pairs(self._index))
        )
        remaining_edges = self.links(self.candidates(hub_components)).drop("similarity")
        roots = find_connected_components(remaining_edges.union(hub_components))

        members = roots.union(roots.select("root", "root").distinct())
        members = materialize(
            members.join(self._sets.select("node", "doc_id"), "node"), "linked"
        )
        leaders = SideTable(
            members.groupBy("root").agg(_min_document().alias("least")), "leaders"
        )
        labels = leaders.attach(members, "class", root=col("root")).select(
            "node", "class.least"
        )
        min_doc = col("class").least
        return (
            SideTable(labels, "classes")
            .attach(self.rows, "class", node=col("set"))
            .withColumn("component_id", coalesce(min_doc.doc_id, "representative"))
            .withColumn(
                "leader", coalesce(min_doc.node, when(col("has_copies"), col("set")))
            )
        )

    def _sketched(self, docs: DataFrame) -> DataFrame:
        """Compute each row's sketch and its shingle set's representative node (``set``) and id."""
        identity_cols = [expr.alias(name) for name, expr in _identity_columns().items()]
        sketch = streaming_udf(self.shingling.sketch, SKETCH_SCHEMA)("text")
        node = monotonically_increasing_id().alias("node")
        sketched_docs = docs.select(*identity_cols, sketch.alias("sketch"))
        sketches = materialize(
            sketched_docs.select(node, "doc_id", "version", "sketch.*"), "sketches"
        )
        duplicate_sets = (
            sketches.filter(col("size") > 0)
            .groupBy("fingerprint")
            .agg(_min_document().alias("least"), count("*").alias("rows"))
            .filter(col("rows") > 1)
        )
        min_doc = col("copies").least
        return (
            SideTable(duplicate_sets, "copies")
            .attach(sketches, "copies", fingerprint=col("fingerprint"))
            .withColumn("set", coalesce(min_doc.node, "node"))
            .withColumn("representative", coalesce(min_doc.doc_id, "doc_id"))
            .withColumn("has_copies", min_doc.isNotNull())
            .drop("copies", "fingerprint")
        )

    def _profiled(self, docs: DataFrame, n_fragments: int) -> DataFrame:
        """Build full shingle sets for indexed nodes. Rehashing is cheaper than storing all sets."""
        shingling = self.shingling
        profile_udf = streaming_udf(
            lambda texts: shingling.profile(texts, n_fragments), PROFILE_SCHEMA
        )
        indexed_nodes = self.rows.select("node", *_identity_columns()).join(
            self._index, "node", "left_semi"
        )
        return materialize(
            SideTable(indexed_nodes, "indexed")
            .attach(
                docs.select("doc_id", "text"), "indexed", "inner", **_identity_columns()
            )
            .select("indexed.node", "text")
            .dropDuplicates(["node"])
            .select("node", profile_udf("text").alias("profile"))
            .select("node", "profile.*"),
            "profiles",
        )
