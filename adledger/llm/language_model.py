"""An n-gram language model with counts stored in a log-frequency Bloom filter.

All training n-grams are counted, without pruning. The filter is sharded, with each shard sized to
its contents, so the error rate stays constant as the corpus grows. Scoring broadcasts the filter
to avoid shuffling the texts. If the filter exceeds the broadcast limit, lookup keys are shuffled
to its shards instead, which produces the same scores.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from adledger.llm.batches import (
    list_array,
    materialize_in_small_batches,
    list_array_from_lengths,
    sliced_udf,
    iter_slices,
)
from adledger.llm.columns import index_sequence, empty_if_null, unique_column_name
from adledger.llm.count_filter import build_shard, probe_levels, shard_of
from adledger.llm.ngrams import MAX_ORDER, Grams, Smoothing, is_unigram
from adledger.scratch import materialize

MAX_BROADCAST_BYTES = 256 * 2**20
TEXT_BYTES_PER_SHARD = 6 * 2**20

_TEXT_BYTES_PER_BLOCK = 3 * 2**20
_MAX_UNMERGED_KEYS = 2**20


class LanguageModel(NamedTuple):
    """A trained model. ``parts`` is a materialized table with one row per non-empty shard."""

    smoothing: Smoothing
    shards: int
    filter_bytes: int
    parts: DataFrame

    def token_counts(self) -> DataFrame:
        """Return the ``key`` and exact ``count`` of each training token."""
        return self.parts.select(inline(arrays_zip("tokens", "counts"))).toDF(
            "key", "count"
        )


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    weight: float = 0.25,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Train a model by counting n-grams of up to ``order`` tokens in each full ``text``.

    Tokens are the words, with A-Z lowercased, plus an end token; null or empty texts have only the
    end token. Duplicate rows are each counted, and other columns are ignored. ``weight`` is the
    interpolation weight of each longer context against the shorter ones. A model trained on empty
    input contains only the unknown token, so it assigns probability 1 to every text.
    """
    if not (1 <= order <= MAX_ORDER and 0 <= weight < 1):
        raise ValueError(
            f"the order must be 1 to {MAX_ORDER}, and the weight from 0 to below 1"
        )
    n_shards = _estimate_partition_count(docs, text_bytes_per_shard / max(order - 1, 1))

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["text"], _TEXT_BYTES_PER_BLOCK):
                keys, counts = np.unique(
                    Grams.of(texts, order).occurrences(), return_counts=True
                )
                yield _pack_by_shard(keys, n_shards, counts=counts)

    shards = materialize_in_small_batches(
        docs.select("text")
        .mapInArrow(
            count_partition_ngrams, "shard long, keys array<long>, counts array<long>"
        )
        .groupBy("shard")
        .applyInArrow(
            _build_filter_shard,
            "shard long, words array<long>, tokens array<long>, counts array<long>, total long",
        ),
        "count-filter",
    )
    totals = shards.agg(
        F.sum("total"), F.sum(size("tokens")), F.sum(size("words"))
    ).first()
    train_tokens, distinct_tokens, n_filter_words = (value or 0 for value in totals)
    smoothing = Smoothing(order, weight, train_tokens, distinct_tokens)
    return LanguageModel(smoothing, n_shards, 8 * n_filter_words, shards)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of the full ``text``, treating null as empty.

    Scores are always finite and at most 0. They depend only on the text, so duplicate rows get the
    same score. Empty input returns no rows. An existing ``score`` column is overwritten; all other
    columns are preserved, including nulls.
    """
    if model.filter_bytes > max_broadcast_bytes:
        return _score_with_shard_lookup(docs, model)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_collect_filter(model))
    smoothing = model.smoothing

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = smoothing.log_probabilities(
            texts, lambda keys: probe_levels(*broadcast_filter.value, keys)
        )
        return pa.array(scores)

    return docs.withColumn("score", sliced_udf(score_batch, "double")("text"))


def _estimate_partition_count(docs: DataFrame, bytes_per_partition: float) -> int:
    total_bytes = docs.agg(F.sum(octet_length(empty_if_null("text")) + 1)).first()[0]
    return math.ceil((total_bytes or 1) / bytes_per_partition)


def _pack_by_shard(
    keys: np.ndarray, n_shards: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and their values into one row per shard to reduce shuffle size."""
    shard_ids, lengths = np.unique(shard_of(keys, n_shards), return_counts=True)
    columns = {"keys": keys.view(np.int64), **values}
    packed = {
        name: list_array_from_lengths(pa.array(column), lengths)
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shard_ids, **packed})


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _sum_counts_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[group_starts], np.add.reduceat(counts[sort_indices], group_starts)


def _build_filter_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one shard, merging counts incrementally so repeated n-grams use no extra memory."""
    keys, counts = [], []
    for batch in batches:
        if sum(map(len, keys[1:])) > _MAX_UNMERGED_KEYS:
            keys, counts = ([merged] for merged in _sum_counts_by_key(keys, counts))
        keys.append(_flatten_to_numpy(batch["keys"]).view(np.uint64))
        counts.append(_flatten_to_numpy(batch["counts"]))
    keys, counts = _sum_counts_by_key(keys, counts)
    unigram_mask = is_unigram(keys)
    columns = {
        "words": build_shard(keys, counts),
        "tokens": keys[unigram_mask],
        "counts": counts[unigram_mask],
    }
    packed = {name: list_array([values], np.int64) for name, values in columns.items()}
    yield pa.record_batch(
        {"shard": batch["shard"][:1], **packed, "total": [counts[unigram_mask].sum()]}
    )


def _collect_filter(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    shards = [np.zeros(1, np.int64)] * model.shards
    shard_table = model.parts.select("shard", "words").toArrow()
    for shard_id, words in zip(
        shard_table["shard"].to_pylist(), shard_table["words"], strict=True
    ):
        shards[shard_id] = words.values.to_numpy()
    return np.concatenate(shards).view(np.uint64), np.array(
        [len(words) for words in shards]
    )


def _score_with_shard_lookup(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling each block's distinct keys to the shards to look up count levels."""
    smoothing = model.smoothing
    n_shards = model.shards

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.unique(
            Grams.of(block["text"].combine_chunks(), smoothing.order).occurrences()
        )
        requests = pa.table(_pack_by_shard(keys, n_shards))
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        words = (
            _flatten_to_numpy(shard["words"]).view(np.uint64)
            if len(shard)
            else np.zeros(1, np.uint64)
        )
        levels = probe_levels(
            words,
            np.array([len(words)]),
            _flatten_to_numpy(requests["keys"]).view(np.uint64),
        )
        packed = list_array_from_lengths(
            pa.array(levels), pc.list_value_length(requests["keys"]).to_numpy()
        )
        return requests.select(["block", "keys"]).append_column("levels", packed)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = _flatten_to_numpy(responses["keys"]).view(np.uint64)
        levels = _flatten_to_numpy(responses["levels"])
        scores = smoothing.log_probabilities(
            block["text"].combine_chunks(),
            lambda lookup_keys: levels[
                pc.index_in(lookup_keys, pa.array(keys)).to_numpy()
            ],
        )
        return pa.table({"number": block["number"], "score": scores})

    # Hash-partition by the materialized row id so that heavily duplicated texts do not cause skew.
    row_id_col = unique_column_name(docs, "number")
    score_col = unique_column_name(docs, "score")
    numbered_docs = materialize(
        docs.withColumn(row_id_col, monotonically_increasing_id()), "texts"
    )
    n_blocks = _estimate_partition_count(numbered_docs, _TEXT_BYTES_PER_BLOCK)
    block_id = pmod(xxhash64(row_id_col), n_blocks)
    blocks = numbered_docs.select(
        block_id.alias("block"), col(row_id_col).alias("number"), "text"
    )
    # Replicate shards to spread the lookups when the input is much larger than the training set.
    n_replicas = lit(math.ceil(n_blocks / n_shards)).cast("long")
    shard_replicas = model.parts.select(
        "shard", "words", explode(index_sequence(n_replicas)).alias("copy")
    )
    responses = materialize(
        blocks.groupBy("block")
        .applyInArrow(build_requests, "shard long, keys array<long>, block long")
        .withColumn("copy", col("block") % n_replicas)
        .groupBy("shard", "copy")
        .cogroup(shard_replicas.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "block long, keys array<long>, levels array<byte>"),
        "levels",
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, "number long, score double")
        .toDF(row_id_col, score_col)
    )
    return (
        numbered_docs.join(scores, row_id_col)
        .withColumn("score", col(score_col))
        .drop(row_id_col, score_col)
    )
