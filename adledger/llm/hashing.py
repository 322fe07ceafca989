"""64-bit hashing of words and word n-grams for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class HashSequences(NamedTuple):
    """The concatenated hashes of several texts, with the number of hashes per text."""

    hashes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each hash within its text."""
        offsets = np.cumsum(self.lengths) - self.lengths
        return np.arange(len(self.hashes)) - np.repeat(offsets, self.lengths)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per hash) by text."""
        return np.bincount(self.owners(), values, len(self.lengths))


def hash_words(texts: pa.Array) -> HashSequences:
    """Lowercase A-Z, split on ASCII whitespace and hash each word. Null texts yield no hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return HashSequences(
        hashes[codes[is_word]], np.bincount(text_indices, minlength=len(texts))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all outputs."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by its next word."""
    return mix64(ngram_hashes * 0x9E3779B97F4A7C15 + next_word_hashes)
