"""N-gram extraction and probability smoothing for the language model."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adledger.llm.count_filter import expected_counts
from adledger.llm.hashing import HashSequences, extend_ngram_hashes, hash_words

# The low bits of an n-gram's key encode n - 1.
MAX_ORDER = 8
_END_TOKEN_HASH = np.uint64(0x243F6A8885A308D3)


class Grams(NamedTuple):
    """Keys and validity masks for the n-grams ending at each token, for each n starting at 1.

    A text is tokenized into its words followed by an end token. The end token also serves as the
    context before the first word, and no n-gram extends further back than that.
    """

    tokens: HashSequences
    keys: list[np.ndarray]
    exist: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        """Extract n-grams of up to ``order`` tokens from ``texts``."""
        words = hash_words(texts)
        token_hashes = np.insert(
            words.hashes, np.cumsum(words.lengths), _END_TOKEN_HASH
        )
        tokens = HashSequences(token_hashes, words.lengths + 1)
        ngram_hashes = [token_hashes]
        positions = tokens.places()
        for _ in range(1, order):
            ngram_hashes.append(
                extend_ngram_hashes(np.roll(ngram_hashes[-1], 1), token_hashes)
            )
        keys = [
            hashes // MAX_ORDER * MAX_ORDER + n for n, hashes in enumerate(ngram_hashes)
        ]
        return cls(tokens, keys, [positions >= n - 1 for n in range(order)])

    def occurrences(self) -> np.ndarray:
        """Return the keys of all n-grams, one per occurrence."""
        return np.concatenate(
            [keys[valid_mask] for keys, valid_mask in zip(self.keys, self.exist)]
        )


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unigram keys."""
    return keys % MAX_ORDER == 0


class Smoothing(NamedTuple):
    """Jelinek-Mercer interpolation down to add-one unigrams, with one out-of-vocabulary token."""

    order: int
    weight: float
    train_tokens: int
    distinct_tokens: int

    def log_probabilities(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each text's log10 probability. ``lookup_levels`` maps keys to count levels."""
        ngrams = Grams.of(texts, self.order)

        def lookup_deduplicated(keys: np.ndarray) -> np.ndarray:
            encoded = pa.array(keys).dictionary_encode()
            return lookup_levels(encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]

        levels = lookup_deduplicated(ngrams.keys[0])
        probs = (expected_counts(levels) + 1) / (
            self.train_tokens + self.distinct_tokens + 1
        )
        for keys, valid_mask in zip(ngrams.keys[1:], ngrams.exist[1:]):
            # An n-gram cannot be more frequent than its prefix or suffix, which eliminates most
            # Bloom filter false positives.
            context_levels = np.roll(levels, 1) * valid_mask
            levels = np.minimum(levels, context_levels)
            candidate_mask = levels > 0
            levels[candidate_mask] = np.minimum(
                levels[candidate_mask], lookup_deduplicated(keys[candidate_mask])
            )
            conditional_probs = expected_counts(levels) / np.maximum(
                expected_counts(context_levels), 1
            )
            probs += self.weight * (context_levels > 0) * (conditional_probs - probs)
        return ngrams.tokens.totals(np.log10(probs))
