"""Tests for quality metrics, filtering rules, rule ordering and short-circuit evaluation."""

import random
from collections import Counter

from pyspark.sql.functions import assert_true, lit

from adledger.llm import queries
from adledger.llm.quality import (
    REPEATED_PASSAGES,
    TOO_SHORT,
    Rule,
    evaluate_quality,
    filter_by_quality,
    profile_rules,
)
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_docs,
    random_text,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# One synthetic failing text per rule, keyed by rule name.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 19),
    "repeated_passages": f"{random_text(2, 16)} {random_text(3, 68)} {random_text(2, 16)}",
    "repeated_lines": random_text(4, 400) + "\nbuy now" * 4,
    "few_distinct_words": random_text(5, 400, vocabulary=30),
    "symbols": random_text(6, 50).replace(" ", "# "),
    "shouting": random_text(7, 50).upper(),
    "word_length": " ".join(word * 6 for word in random_text(8, 50).split()),
    "abuse": f"You Idiot, {random_text(9, 50)} worthless!",
}


def counts(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "#\t", "\n", " \n"]
    repetitive = [
        "".join(rng.choices(fragments, [9, 3, 2, 1, 1, 1], k=n)) for n in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        *repetitive,
        random_text(0, 200_000, 5),
        "x" * 1_000_000,
    ]
    assert_rows(
        evaluate_quality(make_numbered_docs(spark, texts), report=COUNT_COLUMNS)[
            COUNT_COLUMNS
        ],
        map(counts, texts),
    )


def test_each_rule_rejects_low_quality_text_and_keeps_clean_text(spark):
    exactly_30_percent = (
        f"{random_text(2, 15)} {random_text(3, 70)} {random_text(2, 15)}"
    )
    long_benign_text = f"A stupid clown {random_text(1, 5000)} took out the trash."
    docs = make_numbered_docs(
        spark,
        [
            *LOW_QUALITY_TEXTS.values(),
            random_text(0, 20),
            exactly_30_percent,
            long_benign_text,
        ],
    )
    assert collect_by_id(evaluate_quality(docs), "rejected_by") == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
        None,
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs = make_numbered_docs(
        spark, [random_text(seed, 10 if seed % 2 else 3000) for seed in range(200)]
    )
    noop_rule = Rule("never", lambda metrics: metrics["n_words"] < 0)
    costly_rule = Rule(
        "costly", lambda metrics: metrics["n_repeat_words"] + metrics["n_words"] < 20
    )
    profiles = profile_rules(
        docs, [REPEATED_PASSAGES, noop_rule, costly_rule, TOO_SHORT]
    )
    assert (profiles[0].rule, profiles[-1].rule) == (TOO_SHORT, REPEATED_PASSAGES)
    assert abs(profiles[0].rejected_share - 0.5) < 0.01


def test_evaluation_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "failing", lambda metrics: assert_true(metrics["n_words"] >= 20).isNotNull()
    )
    docs = make_numbered_docs(spark, ["short", random_text(0, 30)])
    assert collect_by_id(
        evaluate_quality(docs, [TOO_SHORT, raising_rule], sample_rows=0), "kept"
    ) == [False, True]


def test_handles_duplicate_rows_null_ids_colliding_columns_and_empty_input(spark):
    docs = corpus.with_colliding_columns(
        corpus.table(spark, [(None, random_text(0, 30))] * 2 + [(1, None)])
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns and filtered.count() == 2
    corpus.assert_colliding_columns_preserved(
        evaluate_quality(docs.withColumn("kept", lit("old")))
    )
    assert evaluate_quality(make_numbered_docs(spark, [])).isEmpty()


def test_query_matches_brute_force_and_labels_without_python_udfs_or_shuffles(
    spark, medium_dir
):
    df = queries.quality_rules(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in df.collect()}
    assert "Python" not in corpus.get_physical_plan(
        df
    ) and "Exchange" not in corpus.get_physical_plan(df)
    for id_, text in corpus.stored(medium_dir, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = expected = counts(text)
        assert rows_by_id[id_][1:7] == (
            *expected,
            n_words < 20 or 100 * n_repeat_words > 30 * n_words,
        )
        assert not (rows_by_id[id_].base_failed and rows_by_id[id_].kept)
    for id_, quality, toxic in corpus.stored(
        medium_dir, "labels", "doc_id", "quality", "toxic"
    ):
        assert (
            toxic
            or rows_by_id[id_].base_failed
            or rows_by_id[id_].kept == bool(quality)
        )
