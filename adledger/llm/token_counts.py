"""Exact token counts for a ``tokenizers`` file, with long texts distributed across tasks.

A long text is split into overlapping chunks, which are encoded independently, with offsets.
Adjacent chunks are merged at a shared pre-token boundary well inside their overlap. This is safe:

- The left chunk is correct up to the boundary. It was correct at its previous merge point, and its
  truncated end is beyond the pre-tokenizer's lookahead.
- The right chunk is correct from the boundary on, because the pre-tokenizer has no lookbehind and
  no token merge crosses a pre-token boundary.

If an overlap has no such boundary, the text is retried with larger overlaps. In the worst case a
single chunk covers the whole text, so the count is always exact.
"""

import re
from collections.abc import Callable, Iterable
from itertools import takewhile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    every,
    isnull,
    lead,
    length,
    map_keys,
    posexplode,
    sha2,
    when,
)
from tokenizers import Encoding, Tokenizer, pre_tokenizers

from adledger.llm.batches import broadcast_with_worker_cache, sliced_udf, streaming_udf
from adledger.llm.columns import unique_column_name
from adledger.llm.side_table import SideTable
from adledger.llm.word_memory import WordEncodingCache
from adledger.operators.frames import union_all
from adledger.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8
_LOOKAHEAD_CHARS = 3

# The byte-level pattern always ends a pre-token before whitespace, and between a letter and a
# punctuation mark, so words are split there. Only Python treats U+001C to U+001F as whitespace.
_SPACED_WORD = re.compile(
    r"[^\S\x1c-\x1f]*+(?:[^\s.,;:!?]++(?<=[A-Za-z])|[\S\x1c-\x1f]+)|\s+"
)
_WORD_BREAK = re.compile(r"\s|[A-Za-z][.,;:!?]")

_BOUNDARIES_TYPE = pa.map_(pa.int32(), pa.int64())
_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without adding special tokens.

    Truncation and padding are disabled. Null or empty texts have zero tokens. Texts longer than
    ``chunk_chars`` code points are deduplicated and encoded in chunks. All rows are returned,
    including duplicates, and empty input gives empty output. An existing ``n_tokens`` is replaced;
    other columns pass through unchanged. The file is read on the machine that builds the plan.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_counter = broadcast_with_worker_cache(
        docs.sparkSession, _Counter, tokenizer_json
    )
    text = col("text")
    is_long = length(text) > chunk_chars
    digest = when(is_long, sha2(text, 256))

    long_texts = docs.filter(is_long).select(digest.alias("digest"), "text")
    chunked_counts = SideTable(
        _count_in_chunks(long_texts, get_counter, chunk_chars, overlap_chars),
        "token-counts",
    )
    lookup_col = unique_column_name(docs, "spliced")
    count_udf = sliced_udf(lambda texts: get_counter().count(texts), "long")
    n_tokens = coalesce(col(lookup_col).n_tokens, count_udf(when(~is_long, text)))
    return (
        chunked_counts.attach(docs, lookup_col, digest=digest)
        .withColumn("n_tokens", n_tokens)
        .drop(lookup_col)
    )


def _count_in_chunks(
    texts: DataFrame, get_counter: Callable[[], "_Counter"], stride: int, overlap: int
) -> DataFrame:
    aligned_counts = []
    while True:
        chunks = _encode_chunks(texts, get_counter, max(stride, overlap), overlap)
        counts = materialize(_merge_chunk_counts(chunks), "spliced-counts")
        aligned_counts.append(counts.filter("aligned").select("digest", "n_tokens"))
        unaligned = counts.filter("not aligned").select("digest")
        if unaligned.isEmpty():
            return union_all(aligned_counts)
        texts = texts.join(
            SideTable(unaligned, "unaligned").hinted(), "digest", "left_semi"
        )
        texts = materialize(texts, "unaligned-texts")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    texts: DataFrame, get_counter: Callable[[], "_Counter"], stride: int, overlap: int
) -> DataFrame:
    """Encode texts in chunks that start every ``stride`` characters and overlap by ``overlap``."""

    def split_text(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap, 1), stride)
        return [text[start : start + stride + overlap] for start in starts]

    split_udf = streaming_udf(
        lambda batch: pa.array(map(split_text, batch.to_pylist())), "array<string>"
    )
    encode_udf = streaming_udf(
        lambda chunks: get_counter().describe(chunks, stride, overlap),
        "struct<n_tokens: long, head: map<int, long>, tail: map<int, long>>",
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.select("digest", split_udf("text").alias("chunks"))
        .select("digest", posexplode("chunks").alias("number", "chunk"))
        .dropDuplicates(["digest", "number"])
        # AQE coalesces partitions by byte size, which leaves too few for CPU-bound tokenization.
        .repartition(num_partitions, "number", "digest")
        .select("digest", "number", encode_udf("chunk").alias("encoded"))
        .select("digest", "number", "encoded.*")
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each chunk's tokens before its merge point, minus the next chunk's tokens before it."""
    next_head = lead("head").over(Window.partitionBy("digest").orderBy("number"))
    merge_offset = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = when(isnull("next_head"), col("n_tokens")).otherwise(
        col("tail")[merge_offset] - col("next_head")[merge_offset]
    )
    return (
        chunks.withColumn("next_head", next_head)
        .groupBy("digest")
        .agg(
            F.sum(net_tokens).alias("n_tokens"),
            every(net_tokens.isNotNull()).alias("aligned"),
        )
    )


class _Counter:
    """Per-worker tokenizer with a cache of token counts by word."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._margin = (
            max((len(token.content) for token in added_tokens), default=0)
            + _LOOKAHEAD_CHARS
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        self._words_stand_alone = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.rstrip or token.single_word for token in added_tokens)
            and not any(_WORD_BREAK.search(token.content) for token in added_tokens)
        )
        self._memory = WordEncodingCache(self._count_whole)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Intended for texts that need no chunking."""
        count_fn = (
            self._count_by_words if self._words_stand_alone else self._count_whole
        )
        return pa.array(map(count_fn, texts.fill_null("").to_pylist()), pa.int64())

    def describe(self, chunks: pa.Array, stride: int, overlap: int) -> pa.Array:
        """Return each chunk's token count and the boundaries in its head and tail overlaps."""
        summaries = []
        for chunk in chunks.to_pylist():
            encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
            tokens, char_span = range(len(encoding)), encoding.token_to_chars
            head_tokens = takewhile(lambda token: char_span(token)[0] < overlap, tokens)
            tail_tokens = takewhile(
                lambda token: char_span(token)[0] >= stride, reversed(tokens)
            )
            head = self._boundaries(encoding, head_tokens, 0, overlap)
            summaries.append(
                (
                    len(tokens),
                    head,
                    self._boundaries(encoding, tail_tokens, stride, overlap),
                )
            )
        return pa.array(summaries, _CHUNK_TYPE)

    def _boundaries(
        self,
        encoding: Encoding,
        tokens: Iterable[int],
        overlap_start: int,
        overlap: int,
    ) -> dict[int, int]:
        """Map each pre-token's start offset in the overlap to the number of preceding tokens."""
        word_index = encoding.token_to_word
        word_starts = (
            token
            for token in tokens
            if token and word_index(token) != word_index(token - 1)
        )
        boundaries = {
            encoding.token_to_chars(token)[0] - overlap_start: token
            for token in sorted(word_starts)
        }
        safe_offsets = range(self._margin, overlap - self._margin)
        return {
            offset: token
            for offset, token in boundaries.items()
            if offset in safe_offsets
        }

    def _count_by_words(self, text: str) -> int:
        return sum(map(self._memory.__getitem__, _SPACED_WORD.findall(text)))

    def _count_whole(self, text: str) -> int:
        """Count the tokens in one text. Avoids batch encoding, which starts a thread per core."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))
