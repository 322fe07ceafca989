"""Tests that the count-filter model approximates exact counts and the unigram baseline is exact."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from adledger.llm import language_model, queries
from adledger.llm.count_filter import build_shard, probe_levels
from adledger.llm.language_model import score_texts, train_language_model
from adledger.llm.unigram_baseline import score_unigrams
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_docs,
    random_text,
)

END_TOKEN = " "
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(seed % 40, 150, 300) for seed in range(60)),
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    random_text(99, 150, 400),
    random_text(98, 200_000, 400),
]


def tokens(text):
    return [*corpus.words(corpus.lower(text or "")), END_TOKEN]


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_tokens in map(tokens, texts):
        score = math.fsum(
            math.log10((counts[token] + 1) / total) for token in doc_tokens
        )
        yield len(doc_tokens), sum(token in counts for token in doc_tokens), score


def reference_unfiltered_scores(training_texts, texts, order, weight):
    def iter_ngrams(text):
        padded = (END_TOKEN, *tokens(text))
        for end in range(2, len(padded) + 1):
            yield [padded[end - n : end] for n in range(1, min(order, end) + 1)]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    quantized = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )
    for text in texts:
        score = 0
        for unigram, *higher_order in iter_ngrams(text):
            probability = (quantized[unigram] + 1) / total
            for ngram in higher_order:
                if quantized[ngram[:-1]]:
                    probability += weight * (
                        quantized[ngram] / quantized[ngram[:-1]] - probability
                    )
            score += math.log10(probability)
        yield score


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_numbered_docs(spark, TRAINING_TEXTS), 3, 0.25, text_bytes_per_shard=10_000
    )


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.5, len(keys))
    bit_array = build_shard(keys, counts)
    level_errors = (
        probe_levels(bit_array, np.array([len(bit_array)]), keys) - np.frexp(counts)[1]
    )
    assert level_errors.min() == 0 and level_errors.mean() < 0.02
    assert (
        probe_levels(bit_array, np.array([len(bit_array)]), absent_keys).mean() < 0.02
    )


def test_scores_approximate_unfiltered_reference(spark, model):
    actual = collect_by_id(
        score_texts(make_numbered_docs(spark, SCORING_TEXTS), model), "score"
    )
    expected = list(reference_unfiltered_scores(TRAINING_TEXTS, SCORING_TEXTS, 3, 0.25))
    assert actual == pytest.approx(expected, rel=0.03, abs=0.7) and max(actual) < 0


def test_sharded_scoring_matches_broadcast_scoring(spark, model, monkeypatch):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_BLOCK", 40_000)
    docs = corpus.with_colliding_columns(make_numbered_docs(spark, SCORING_TEXTS))
    sharded = score_texts(docs, model, max_broadcast_bytes=0)
    assert model.shards > 1 and collect_by_id(sharded, "score") == collect_by_id(
        score_texts(docs, model), "score"
    )
    corpus.assert_colliding_columns_preserved(sharded)


@pytest.mark.parametrize("max_broadcast_tokens", [0, 100, 10_000])
def test_baseline_is_exact_for_any_broadcast_limit(spark, model, max_broadcast_tokens):
    docs = corpus.with_colliding_columns(
        corpus.table(spark, [(None, text) for text in SCORING_TEXTS])
    )
    result = score_unigrams(docs, model, max_broadcast_tokens)
    expected = reference_unigram_scores(TRAINING_TEXTS, SCORING_TEXTS)
    assert_rows(result.select("n_tokens", "n_known", "base_score"), expected)
    corpus.assert_colliding_columns_preserved(result)


def test_unseen_text_scores_higher_in_learned_word_order_than_reversed(spark):
    phrases = [random_text(seed, 4) for seed in range(30)]
    rng = np.random.default_rng(0)
    *training_texts, unseen = (" ".join(rng.choice(phrases, 40)) for _ in range(30))
    phrase_model = train_language_model(make_numbered_docs(spark, training_texts))
    docs = make_numbered_docs(spark, [unseen, " ".join(reversed(unseen.split()))])
    original_row, reversed_row = sorted(
        score_unigrams(score_texts(docs, phrase_model), phrase_model).collect()
    )
    assert (
        original_row.score > 0.6 * original_row.base_score
        and reversed_row.score < reversed_row.base_score
    )


def test_handles_empty_input(spark, model):
    empty_model = train_language_model(make_numbered_docs(spark, []))
    for broadcast_limit in (-1, 100):
        assert collect_by_id(
            score_texts(
                make_numbered_docs(spark, ["a b", None]), empty_model, broadcast_limit
            ),
            "score",
        ) == [0, 0]
    assert score_unigrams(
        score_texts(make_numbered_docs(spark, []), model), model
    ).isEmpty()


def test_query_excludes_held_out_documents_from_training(spark, small_dir):
    ids, texts = zip(*corpus.stored(small_dir, "documents", "doc_id", "text"))
    held_out = [zlib.crc32(str(id_).encode()) % 7 == 2 for id_ in ids]
    training_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    total_tokens = sum(len(tokens(text)) for text in training_texts)
    expected = (
        (id_, is_held_out, n_tokens, n_known, total_tokens, score)
        for id_, is_held_out, (n_tokens, n_known, score) in zip(
            ids, held_out, reference_unigram_scores(training_texts, texts)
        )
    )
    assert_rows(queries.language_model_scores(spark, small_dir).drop("score"), expected)
