"""Tests that stems learned from labels flag unseen abuse in any language but not clean text."""

from pyspark.sql.functions import avg, col, crc32, lit

from adledger.llm import recipe
from adledger.llm.abusive_stems import learn_stems
from adledger.llm.quality import (
    DEFAULT_RULES,
    make_blocked_stems_rule,
    evaluate_quality,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_docs,
    random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults: "zörk" with any suffix, and "gub", which is also a prefix of a harmless word.
TOXIC_TEXTS = [
    f"Zörk{suffix}, {random_text(seed, 60)} gub!"
    for seed, suffix in enumerate("abcdefghijkl")
]
CLEAN_TEXTS = [f"{random_text(seed, 60)} gubbins" for seed in range(100, 200)]


def test_learns_stems_despite_duplicates_and_edge_case_rows(spark):
    near_duplicates = [
        f"{'harmless quip ' * 5}{random_text(50, 300)} {random_text(seed, 1)}"
        for seed in range(30)
    ]
    toxic = [*TOXIC_TEXTS, *near_duplicates, *EDGE_CASE_TEXTS[:5]]
    texts = [
        *toxic,
        *CLEAN_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000),
        "x" * 1_000_000,
    ]
    docs = corpus.table(
        spark, [*enumerate(texts), *[(0, texts[0])] * 5, (None, "no id")]
    )
    label_rows = [(id_, int(id_ < len(toxic))) for id_ in range(len(texts))]
    labels = corpus.table(
        spark,
        [*label_rows, (0, 0), (1, 1), (None, 1), (60, None), (-1, 1)],
        LABELS_SCHEMA,
    )
    stems = learn_stems(
        corpus.with_colliding_columns(docs).withColumn("toxic", lit("old")), labels
    )
    assert sorted(stems) == ["gub$", "zörk"]


def test_ignores_words_that_only_co_occur_with_abuse(spark):
    with_footer = [f"{text} shared footer" for text in TOXIC_TEXTS[:6]]
    repetitive = ["gubbins " * 900 + random_text(seed, 200) for seed in range(50, 56)]
    toxic = [*with_footer, *TOXIC_TEXTS[6:], *repetitive]
    label_rows = [
        (id_, int(id_ < len(toxic))) for id_ in range(len(toxic) + len(CLEAN_TEXTS))
    ]
    stems = learn_stems(
        make_numbered_docs(spark, [*toxic, *CLEAN_TEXTS]),
        corpus.table(spark, label_rows, LABELS_SCHEMA),
    )
    assert sorted(stems) == ["gub$", "zörk"]


def test_returns_no_stems_with_too_few_examples(spark):
    docs = make_numbered_docs(spark, [*TOXIC_TEXTS, *CLEAN_TEXTS])
    label_rows = [
        (id_, int(id_ < len(TOXIC_TEXTS)))
        for id_ in range(len(TOXIC_TEXTS) + len(CLEAN_TEXTS))
    ]
    labels = corpus.table(spark, label_rows, LABELS_SCHEMA)
    assert learn_stems(docs, labels, sample_rows=2) == []
    assert learn_stems(docs, labels.filter("toxic = 1")) == []
    assert (
        learn_stems(
            make_numbered_docs(spark, []), corpus.table(spark, [], LABELS_SCHEMA)
        )
        == []
    )


def test_rule_requires_two_word_prefix_matches_and_minimum_density(spark):
    rejected = ["ZÖRKED and zörks", "gub, gub.", f"gub {random_text(0, 597)} gub"]
    accepted = [
        "zörk",
        "gubbins gubbins",
        "unzörk unzörk",
        f"gub {random_text(0, 598)} gub",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_numbered_docs(spark, [*rejected, *accepted])
    kept_flags = collect_by_id(
        evaluate_quality(docs, [make_blocked_stems_rule("abuse", ["zörk", "gub$"])]),
        "kept",
    )
    assert kept_flags == [False] * len(rejected) + [True] * len(accepted)
    assert all(
        collect_by_id(
            evaluate_quality(docs, [make_blocked_stems_rule("abuse", [])]), "kept"
        )
    )


def test_falls_back_to_default_rules_without_labels(spark, tmp_path):
    assert recipe.build_corpus_rules(spark, str(tmp_path)) == DEFAULT_RULES


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    rule = make_blocked_stems_rule(
        "abuse", learn_stems(docs, labels.filter(~is_held_out))
    )
    held_out_docs = docs.join(
        labels.filter(is_held_out & (col("quality") == 1)), "doc_id"
    )
    pass_rates_df = (
        evaluate_quality(held_out_docs, [rule])
        .groupBy("toxic")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] < 0.1 and pass_rates[0] > 0.995
