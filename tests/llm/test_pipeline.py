"""End-to-end tests that run each pipeline stage on the previous stage's output."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from adledger.llm import recipe
from adledger.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(100, 60)

# Synthetic documents by ID: clean texts, three sharing a passage, duplicates and low-quality texts.
TEXTS = {
    **{id_: random_text(id_, 100) for id_ in range(20)},
    **{id_: f"{random_text(id_, 100)}\n{PASSAGE}" for id_ in (20, 21, 22)},
    23: random_text(23, 60_000),
    30: random_text(0, 100),
    31: random_text(1, 103),
    40: random_text(40, 100).upper(),
    **dict(enumerate(EDGE_CASE_TEXTS, 41)),
    None: random_text(99, 100),
}


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [
        (id_, text, None, None, None) for id_, text in [*TEXTS.items(), (5, TEXTS[5])]
    ]
    docs = corpus.with_colliding_columns(corpus.table(spark, rows, SCHEMA))
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, ""), name)
    return stage_outputs


def texts(df):
    return {row.doc_id: row.text for row in df.collect()}


def test_all_stages_except_last_preserve_schema(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        corpus.assert_colliding_columns_preserved(outputs[name])


def test_quality_rules_remove_low_quality_documents(outputs):
    assert texts(outputs["quality_rules"]).keys() == {*range(24), 30, 31, None}


def test_line_dedup_keeps_shared_passage_in_one_document(outputs):
    expected = texts(outputs["quality_rules"]) | {
        20: random_text(20, 100),
        21: random_text(21, 100),
    }
    assert texts(outputs["line_dedup"]) == expected
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"].collect())


def test_keeps_one_document_per_duplicate_cluster(outputs):
    deduplicated = outputs["near_duplicates"]
    assert (
        texts(deduplicated).keys() == {*range(24), None} and deduplicated.count() == 25
    )


def test_encodes_sampled_documents(outputs):
    tokenizer = SentencePieceProcessor(
        model_file=recipe.tokenizer_path(recipe.PIECE_MODEL)
    )
    sampled = texts(outputs["source_mixture"])
    encoded = outputs["piece_encoding"].collect()
    assert sampled.items() < texts(outputs["near_duplicates"]).items()
    expected = {id_: tokenizer.encode(text) for id_, text in sampled.items()}
    assert {row.doc_id: row.ids for row in encoded} == expected
    assert all(row.is_lossless for row in encoded)


def test_handles_empty_input(spark, tmp_path):
    corpus.table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
