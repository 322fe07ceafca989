"""Exact unigram scores with add-one smoothing, as a baseline for language model scores.

The vocabulary is unbounded, but at most n tokens can have a training frequency of 1/n or more. Only
those are broadcast. The rest are looked up with a join, which receives about the same share of
tokens at any corpus size. Excluding common tokens also removes the training data's hot join keys.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from adledger.llm.batches import (
    materialize_in_small_batches,
    list_array_from_lengths,
    sliced_udf,
    struct_array,
)
from adledger.llm.columns import unique_column_name
from adledger.llm.language_model import LanguageModel
from adledger.llm.ngrams import Grams
from adledger.operators.hot_keys import look_up

MAX_BROADCAST_TOKENS = 2_000_000


def score_unigrams(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``.

    The score sums ``log10((c + 1) / (N + V + 1))`` over the tokens, where c is a token's count in N
    training tokens and V is the vocabulary size. Rows and other columns follow ``score_texts``.
    """
    counts = model.token_counts()
    is_common = (
        col("count") * float(max_broadcast_tokens) >= model.smoothing.train_tokens
    )
    common_counts = counts.filter(is_common).toArrow().sort_by("key")
    # Append a sentinel that matches no token, so searchsorted always returns a valid index.
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (
            np.append(common_counts["key"].to_numpy(), 2**63 - 1),
            np.append(common_counts["count"].to_numpy(), 0),
        )
    )

    def score_common_tokens(texts: pa.Array) -> pa.Array:
        known_keys, known_counts = broadcast_counts.value
        tokens, (keys,), _ = Grams.of(texts, 1)
        encoded = pa.array(keys.view(np.int64)).dictionary_encode()
        unique_keys = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        positions = np.searchsorted(known_keys, unique_keys)
        log_counts = np.log10(
            known_counts[positions] * (known_keys[positions] == unique_keys) + 1
        )[codes]
        n_known = tokens.totals(log_counts > 0).astype(np.int64)
        unmatched_keys = list_array_from_lengths(
            pa.array(unique_keys[codes[log_counts == 0]]), tokens.lengths - n_known
        )
        return struct_array(
            n_tokens=tokens.lengths,
            n_known=n_known,
            logs=tokens.totals(log_counts),
            others=unmatched_keys,
        )

    id_col, common_col, rare_col = (
        unique_column_name(docs, name) for name in ("number", "common", "rare")
    )
    score_udf = sliced_udf(
        score_common_tokens,
        "n_tokens long, n_known long, logs double, others array<long>",
    )
    new_columns = {common_col: score_udf("text"), id_col: monotonically_increasing_id()}
    scored_docs = materialize_in_small_batches(
        docs.withColumns(new_columns).drop("text"), "token-tallies"
    )

    unmatched_tokens = scored_docs.select(
        col(id_col).alias("number"), explode(col(common_col).others).alias("key")
    )
    # Sum as decimals so the result does not depend on row order.
    log_count_sum = F.sum(log10(col("count") + 1).cast("decimal(18,15)")).cast("double")
    rare_scores = (
        look_up(unmatched_tokens, counts.filter(~is_common), ["key"], "inner")
        .groupBy(col("number").alias(id_col))
        .agg(
            struct(count("*").alias("n_known"), log_count_sum.alias("logs")).alias(
                rare_col
            )
        )
    )
    common, rare = col(common_col), col(rare_col)
    log_total = math.log10(
        model.smoothing.train_tokens + model.smoothing.distinct_tokens + 1
    )
    output_columns = {
        "n_tokens": common.n_tokens,
        "n_known": common.n_known + zeroifnull(rare.n_known),
        "base_score": common.logs + zeroifnull(rare.logs) - common.n_tokens * log_total,
    }
    return (
        scored_docs.join(rare_scores, id_col, "left")
        .withColumns(output_columns)
        .drop(id_col, common_col, rare_col)
    )
