"""Quality filtering with a short-circuiting rule cascade, using only Spark expressions.

Each rule's cost and rejection rate are profiled on a sample. Rules then run in descending order of
rejections per unit cost, and evaluation stops at the first rule that rejects a document. The sample
only determines that order: every document is evaluated, and any order keeps the same documents.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    java_method,
    lit,
    lower,
    posexplode,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from adledger.llm.abusive_stems import WORD_END
from adledger.llm.columns import let, with_fields
from adledger.llm.text_measures import TextMetrics, evaluate_with_metrics

SAMPLE_ROWS = 2000

# Common English terms of personal abuse.
INSULTS = tuple(
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron"
    " pathetic scum scumbag stupid trash worthless".split()
)


class Rule(NamedTuple):
    """A named rejection predicate over text metrics. A null result does not reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


class RuleProfile(NamedTuple):
    """A rule's mean cost per document and its rejection rate when applied in isolation."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def make_blocked_words_rule(
    name: str, blocklist: Sequence[str], words_per_hit: int = 500
) -> Rule:
    """Build a rule that rejects texts with too many words from a lowercase blocklist.

    Rejection requires at least two distinct matches and more than one per ``words_per_hit`` words.
    """

    def rejects(metrics: TextMetrics) -> Column:
        matches = array_intersect(
            split(lower(metrics.text), r"\P{L}+"), lit(list(blocklist))
        )
        return size(matches) > greatest(lit(1), metrics["n_words"] / words_per_hit)

    return Rule(name, rejects)


def make_blocked_stems_rule(
    name: str, stems: Sequence[str], words_per_hit: int = 300
) -> Rule:
    """Build a rule that rejects texts with too many words starting with a blocked stem.

    Rejection requires at least two matches and more than one per ``words_per_hit`` words. Stems
    must be lowercase, and a stem ending in ``WORD_END`` matches only as a whole word.
    """
    alternatives = "|".join(map(re.escape, stems)).replace(
        re.escape(WORD_END), r"(?!\p{L})"
    )
    pattern = rf"(?<!\p{{L}})(?:{alternatives or '(?!)'})"

    def rejects(metrics: TextMetrics) -> Column:
        hits = regexp_count(lower(metrics.text), lit(pattern))
        return hits > greatest(lit(1), metrics["n_words"] / words_per_hit)

    return Rule(name, rejects)


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule(
        "few_distinct_words", lambda m: m["n_distinct_words"] < 2 * sqrt(m["n_words"])
    ),
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule(
        "word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 20),
    ),
    make_blocked_words_rule("abuse", INSULTS),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile rules on about ``sample_rows`` texts, sorted by descending rejections per unit cost.

    The JVM clock is read around each rule on every row, so a single job times all rules and
    excludes scan and scheduling overhead. Metrics in ``report`` are precomputed and are not timed.
    """

    def time_rules(metrics: TextMetrics) -> Column:
        clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        steps = ((clock, rule.rejects(metrics).cast("long"), clock) for rule in rules)
        return array(*(array(*step) for step in steps))

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    timings = sample.select(
        evaluate_with_metrics(col("text"), report, time_rules).alias("steps")
    )
    start_ns, rejected, end_ns = (col("col")[pos] for pos in range(3))
    # Smooth with half a rejection per rule so that rules with no rejections are ranked by cost.
    rate = (count_if(rejected == 1) + 0.5) / (count("*") + 1)
    stats_df = (
        timings.select(posexplode("steps"))
        .groupBy("pos")
        .agg(avg(end_ns - start_ns), rate)
    )
    stats = {pos: (max(cost, 1.0), rate) for pos, cost, rate in stats_df.collect()}
    profiles = [
        RuleProfile(rule, *stats.get(i, (1.0, 0.0))) for i, rule in enumerate(rules)
    ]
    return sorted(
        profiles, key=lambda profile: -profile.rejected_share / profile.nanoseconds
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the metrics named in ``report``, a ``kept`` flag, and the ``rejected_by`` rule name.

    If several rules would reject a text, the one reported depends on the profiled order. Each row
    is evaluated independently on its full ``text``, so duplicate rows get the same result and nulls
    in other columns have no effect. Null text is treated as empty, and empty input gives empty
    output. Other columns are preserved unless an output column has the same name.
    """
    return with_fields(docs, _evaluate_rules(docs, rules, report, sample_rows))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the schema unchanged."""
    return docs.filter(_evaluate_rules(docs, rules, (), sample_rows).kept)


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str], sample_rows: int
) -> Column:
    if not rules:
        raise ValueError("at least one rule is needed")
    cascade = [
        profile.rule for profile in profile_rules(docs, rules, report, sample_rows)
    ]

    def apply_rules(metrics: TextMetrics) -> Column:
        first_rejection = coalesce(
            *(when(rule.rejects(metrics), rule.name) for rule in cascade)
        )
        report_cols = [metrics[name].alias(name) for name in report]
        return let(
            first_rejection,
            lambda reason: struct(
                *report_cols, reason.isNull().alias("kept"), reason.alias("rejected_by")
            ),
        )

    return evaluate_with_metrics(col("text"), report, apply_rules)
