"""Tests that token counts match tokenizing the full text, regardless of chunking."""

import random
import sys

import pytest
from tokenizers import Tokenizer

from adledger.llm import queries, recipe
from adledger.llm.token_counts import count_tokens
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_docs,
    random_text,
)

WHITESPACE_CHARS = [
    char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *(
        "<|endoftext|>",
        "<|endof",
        "'s",
        "'ll",
        "'",
        "   ",
        " ",
        " ",
        "\n\n",
        "the",
        "ing",
        "12",
    ),
    *(
        "...",
        "a,",
        "!",
        "?b",
        "é",
        "😀",
        "日本",
        "\u180e",
        "\u200b",
        "\ufeff",
        "aaaaaaaaaaaa",
    ),
]


def make_edge_case_texts(n_texts, n_fragments):
    rng = random.Random(n_fragments)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=n_fragments)) for _ in range(n_texts)]


def reference_token_counts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [len(encoding) for encoding in encodings]


@pytest.fixture(scope="module")
def file():
    return recipe.tokenizer_path(recipe.COUNTING_TOKENIZER)


def test_counts_match_tokenizer_on_short_and_very_long_texts(spark, file):
    texts = [*EDGE_CASE_TEXTS, *make_edge_case_texts(3000, 12), random_text(0, 100_000)]
    result = count_tokens(make_numbered_docs(spark, texts), file)
    assert collect_by_id(result, "n_tokens") == reference_token_counts(file, texts)


@pytest.mark.parametrize("name", [recipe.COUNTING_TOKENIZER, "word_bpe_49k.json"])
def test_counts_are_exact_with_small_chunks(spark, name):
    tokenizer_path = recipe.tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, *make_edge_case_texts(300, 300)]
    result = count_tokens(
        make_numbered_docs(spark, texts),
        tokenizer_path,
        chunk_chars=90,
        overlap_chars=80,
    )
    assert collect_by_id(result, "n_tokens") == reference_token_counts(
        tokenizer_path, texts
    )


def test_overlap_expands_to_include_a_boundary_or_the_full_text(spark, file):
    texts = [
        "a" * 3001,
        " " * 2000 + "x",
        f"{random_text(0, 300)} {'ab' * 200} {random_text(1, 300)}",
    ]
    result = count_tokens(
        make_numbered_docs(spark, texts), file, chunk_chars=100, overlap_chars=60
    )
    assert collect_by_id(result, "n_tokens") == reference_token_counts(file, texts)


def test_handles_duplicate_rows_null_ids_colliding_columns_and_empty_input(spark, file):
    text = random_text(0, 500)
    docs = corpus.with_colliding_columns(
        corpus.table(spark, [(None, text), (1, text), (1, text)])
    )
    result = count_tokens(docs, file, chunk_chars=1000)
    assert [row.n_tokens for row in result.collect()] == reference_token_counts(
        file, [text] * 3
    )
    corpus.assert_colliding_columns_preserved(result)
    assert count_tokens(make_numbered_docs(spark, []), file).isEmpty()


def test_query_matches_reference_tokenizer(spark, file, medium_dir):
    ids, texts = zip(*corpus.stored(medium_dir, "documents", "doc_id", "text"))
    docs_with_counts = zip(ids, texts, reference_token_counts(file, texts))
    expected = [
        (id_, len(text.encode()), count, count > 1024)
        for id_, text, count in docs_with_counts
    ]
    assert_rows(queries.token_counts(spark, medium_dir), expected)
