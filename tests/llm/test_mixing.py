"""Tests for weighted token budgets, shortfall redistribution among siblings and seeded sampling."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from adledger.llm import queries, recipe, side_table
from adledger.llm.columns import word_count
from adledger.llm.mixing import MixtureLevel, Mixture, mix_sources
from tests.comparing import row_multiset
from tests.llm import corpus

SCHEMA = "doc_id long, domain string, lang string, source string, n long"
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 3}),
    MixtureLevel("lang"),
    MixtureLevel("source"),
)


def count_samples_per_source(spark, docs_per_leaf, **options):
    leaves = [leaf for leaf, count in docs_per_leaf.items() for _ in range(count)]
    docs = corpus.table(
        spark, [(id_, *leaf, 1) for id_, leaf in enumerate(leaves)], SCHEMA
    )
    mixture = Mixture(**{"levels": MIXTURE_LEVELS, "max_epochs": 1, **options})
    return Counter(row.source for row in mix_sources(docs, mixture, col("n")).collect())


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ((500, 500, 500, 500), (75, 75, 150, 100)),
        ((10, 500, 500, 500), (10, 140, 150, 100)),
        ((10, 20, 500, 500), (10, 20, 270, 100)),
        ((10, 20, 30, 500), (10, 20, 30, 340)),
        ((10, 20, 30, 40), (10, 20, 30, 40)),
    ],
)
def test_shortfall_propagates_to_parent_only_when_all_siblings_are_exhausted(
    spark, supply, expected
):
    leaves = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "c"),
        ("books", "en", "d"),
    ]
    actual = count_samples_per_source(spark, dict(zip(leaves, supply)), tokens=400)
    assert actual == dict(zip("abcd", expected))


def test_handles_null_nodes_zero_weights_and_fractional_epochs(spark):
    docs_per_leaf = {
        (None, None, None): 10,
        (None, "en", "b"): 900,
        (None, "xx", "c"): 900,
    }
    levels = (
        MixtureLevel("domain"),
        MixtureLevel("lang", {"xx": 0}),
        MixtureLevel("source"),
    )
    actual = count_samples_per_source(
        spark, docs_per_leaf, levels=levels, tokens=100, max_epochs=2.5
    )
    assert actual == {None: 25, "b": 75}


@pytest.mark.parametrize(("seed", "broadcast_bytes"), [(1, 2**20), (2, -1)])
def test_leaf_sample_is_the_shuffled_prefix_closest_to_budget(
    spark, monkeypatch, seed, broadcast_bytes
):
    monkeypatch.setattr(side_table, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(id_, "web", "en", "a", 1 + id_ % 17) for id_ in range(2000)]
    docs = corpus.table(spark, rows, SCHEMA).repartition(seed + 2)
    epoch_docs = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    ordered_rows = epoch_docs.orderBy(
        "epoch", xxhash64(lit(seed), "epoch", "doc_id")
    ).collect()
    budget_errors = [
        abs(total - 40_000) for total in accumulate(row.n for row in ordered_rows)
    ]
    expected = ordered_rows[
        : len(budget_errors) - budget_errors[::-1].index(min(budget_errors))
    ]
    result = mix_sources(
        docs, Mixture(MIXTURE_LEVELS, 40_000, max_epochs=3, seed=seed), col("n")
    )
    assert result.orderBy("epoch", "draw").drop("draw").collect() == expected


def test_handles_edge_case_rows_colliding_columns_and_empty_input(spark):
    rows = [
        (None, "a"),
        (1, "a b"),
        (1, "a b"),
        (2, "x " * 500_000),
        (3, None),
        (4, " "),
    ]
    docs = corpus.with_colliding_columns(corpus.table(spark, rows)).withColumn(
        "epoch", lit("old")
    )
    mixture = Mixture([MixtureLevel("row")], share=2)
    n_words = word_count(col("text"))
    result = mix_sources(docs, mixture, n_words)
    assert row_multiset(result, "doc_id") == {(None,): 2, (1,): 4, (2,): 2}
    corpus.assert_colliding_columns_preserved(result)
    assert mix_sources(docs.limit(0), mixture, n_words).isEmpty()


def test_query_matches_target_weights_without_python_udfs(spark, large_dir):
    df = queries.source_mixture(spark, large_dir)
    token_counts = Counter()
    domain_by_source = {
        source: domain
        for domain, sources in recipe.CURATED_SOURCES.items()
        for source in sources
    }
    for row in df.collect():
        for name in ("all", row.lang, domain_by_source.get(row.source, "web")):
            token_counts[name] += row.n_tokens
    input_rows = corpus.stored(large_dir, "documents", "text")
    available_tokens = sum(len(corpus.words(text)) for (text,) in input_rows)
    for name, weight in {
        "all": 1,
        **recipe.DOMAIN_WEIGHTS,
        **recipe.LANGUAGE_WEIGHTS,
    }.items():
        assert token_counts[name] == pytest.approx(
            weight * recipe.BUDGET_SHARE * available_tokens, rel=0.02
        )
    assert "Python" not in corpus.get_physical_plan(df)
