"""Sample documents to match target weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
capped at what each can supply in ``max_epochs``; any shortfall is reallocated to siblings. A node's
capacity is the sum of its leaves' capacities, so a shortfall only propagates up once all siblings
are exhausted. Each leaf then samples its documents in seeded epochs, in a new random order each
time, until it reaches its budget. All logic uses Spark expressions, and only ids and counts are
shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from adledger.llm.columns import index_sequence, unique_column_name
from adledger.llm.side_table import SideTable
from adledger.operators.frames import null_safe_join
from adledger.operators.ordering import with_running_total
from adledger.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: the column identifying its nodes, and their weights among siblings."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self):
        if min([self.other_weight, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")

    def weight(self, node: Column) -> Column:
        """Return the node's weight, defaulting to ``other_weight``."""
        cases = (
            when(node == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.other_weight)))


@dataclass(frozen=True)
class Mixture:
    """Hierarchy levels, top-down, and a budget: ``tokens`` if set, else ``share`` of the total."""

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs <= 0
            or min(self.share, self.tokens or 0) < 0
        ):
            raise ValueError(
                "a mixture needs a level, some epochs and a budget of at least 0"
            )

    @property
    def path(self) -> list[str]:
        """The internal column names for the levels."""
        return [f"level{depth}" for depth in range(len(self.levels))]


def mix_sources(docs: DataFrame, mixture: Mixture, token_count: Column) -> DataFrame:
    """Return a row per sampled document and zero-based ``epoch``, with ``draw`` as its sort key.

    A leaf's last epoch stops at the document boundary closest to its budget, regardless of document
    length. If the whole hierarchy cannot fill the budget, every leaf contributes ``max_epochs``.

    ``draw`` orders rows within an epoch and depends only on the seed, epoch and ``doc_id``, so rows
    in a leaf with the same id, including null, are sampled together. A null level value is a
    regular node with ``other_weight``. Documents with a null or zero ``token_count`` are never
    sampled, and empty input returns no rows. Other columns are preserved unless an output column
    has the same name.
    """
    level_exprs = {
        name: col(level.column).cast("string")
        for name, level in zip(mixture.path, mixture.levels, strict=True)
    }
    doc_sizes = docs.select(
        *(expr.alias(name) for name, expr in level_exprs.items()),
        "doc_id",
        token_count.alias("tokens"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes").filter(col("tokens") > 0)
    leaf_totals = doc_sizes.groupBy(*level_exprs).agg(
        F.sum("tokens").alias("supply"), count("*").alias("rows")
    )
    leaf_budgets = SideTable(
        _compute_leaf_budgets(materialize(leaf_totals, "supplies"), mixture), "budgets"
    )
    plans = null_safe_join(
        leaf_budgets.rows,
        _find_sampling_cutoffs(doc_sizes, leaf_budgets, mixture),
        list(level_exprs),
        "left",
    )

    plan_col = unique_column_name(docs, "plan")
    plan = col(plan_col)
    in_last_epoch = _sampling_hash(mixture, plan.whole_epochs) <= plan.last_draw
    n_epochs = plan.whole_epochs + when(in_last_epoch, 1).otherwise(0)
    return (
        SideTable(plans, "plans")
        .attach(docs.filter(token_count > 0), plan_col, "inner", **level_exprs)
        .withColumn("epoch", explode(index_sequence(n_epochs)))
        .withColumn("draw", _sampling_hash(mixture, col("epoch")))
        .drop(plan_col)
    )


def _sampling_hash(mixture: Mixture, epoch: Column) -> Column:
    return xxhash64(lit(mixture.seed), epoch, "doc_id")


def _compute_leaf_budgets(leaf_totals: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's budget as ``whole_epochs`` plus a remainder of ``rest`` tokens."""
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = mixture.share * (
            leaf_totals.agg(F.sum("supply")).first()[0] or 0
        )
    for level_col, level in zip(mixture.path, mixture.levels, strict=True):
        leaf_totals = leaf_totals.filter(level.weight(col(level_col)) > 0)

    budgets = None
    for depth, level in enumerate(mixture.levels):
        *parent_cols, level_col = path_cols = mixture.path[: depth + 1]
        nodes = leaf_totals.groupBy(*path_cols).agg(
            *(F.sum(c).alias(c) for c in ("supply", "rows"))
        )
        if parent_cols:
            nodes = null_safe_join(
                nodes, budgets.select(*parent_cols, "budget"), parent_cols
            )
        else:
            nodes = nodes.withColumn("budget", lit(float(total_budget)))
        capacity = col("supply") * float(mixture.max_epochs)
        budgets = _allocate_child_budgets(
            nodes, parent_cols, level_col, level.weight(col(level_col)), capacity
        )

    budget = F.round("budget").cast("long")
    whole_epochs = call_function("div", budget, col("supply")).cast("int")
    remainder = budget % col("supply")
    return budgets.select(
        *path_cols, "rows", whole_epochs.alias("whole_epochs"), remainder.alias("rest")
    )


def _allocate_child_budgets(
    nodes: DataFrame,
    parent_cols: list[str],
    level_col: str,
    weight: Column,
    capacity: Column,
) -> DataFrame:
    """Split the parent's ``budget`` among its children by water-filling, with one row per child.

    Children saturate in order of capacity per unit weight. Assuming all preceding children are
    saturated gives a lower bound on tokens per unit weight for the rest; the largest bound is exact.
    """
    sibling_window = Window.partitionBy(*parent_cols).orderBy(
        capacity / weight, level_col
    )
    preceding_capacity = F.sum(capacity).over(
        sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.sum(weight).over(
        sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_weight = greatest(
        F.sum(weight).over(full_window) - zeroifnull(preceding_weight), weight
    )
    with_rate = nodes.withColumn(
        "rate", (col("budget") - zeroifnull(preceding_capacity)) / remaining_weight
    )
    return with_rate.withColumn(
        "budget", least(capacity, weight * F.max("rate").over(full_window))
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, leaf_budgets: SideTable, mixture: Mixture
) -> DataFrame:
    """Find the sampling hash at which each leaf's partial epoch ends.

    Hashes are uniform, so equal-width ranges split a leaf of n documents into buckets of about
    sqrt(n) documents.
    """
    leaf, path_cols = col("leaf"), mixture.path
    sample_hash = _sampling_hash(mixture, leaf.whole_epochs)
    tokens_by_hash = (
        leaf_budgets.attach(
            doc_sizes, "leaf", "inner", **{name: col(name) for name in path_cols}
        )
        .filter(leaf.rest > 0)
        .withColumns(
            {
                "draw": sample_hash,
                "piece": floor(sample_hash / 2.0**64 * sqrt(leaf.rows)),
            }
        )
        .groupBy(*path_cols, "piece", "draw")
        .agg(F.sum("tokens").alias("tokens"), F.max(leaf.rest).alias("rest"))
    )
    return (
        with_running_total(tokens_by_hash, path_cols, "draw", col("piece"), "tokens")
        .filter(2 * col("running") - col("tokens") <= 2 * col("rest"))
        .groupBy(*path_cols)
        .agg(F.max("draw").alias("last_draw"))
    )
