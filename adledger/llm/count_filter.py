"""A log-frequency Bloom filter: approximate counts of 64-bit keys in a few bits each.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A count c is quantized
to level ``1 + floor(log2(c))``, and its key is inserted once for every level up to that. A lookup
probes successive levels until one misses, so it never underestimates the level. All bits of an
entry are in one 64-bit word, which makes each probe a single memory access.
"""

import numpy as np

from adledger.llm.hashing import extend_ngram_hashes

# These settings give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
_BITS_SET_PER_ENTRY = 5
_MAX_LEVEL = 63


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key. Sorted keys yield sorted shard ids."""
    return ((keys >> 32) * num_shards >> 32).astype(np.int64)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard of 64-bit words, sized for the given distinct keys and positive counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        indices, masks = _word_indices_and_masks(keys, level, len(words))
        np.bitwise_or.at(words, indices, masks)
    return words


def probe_levels(words: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level (0 if absent) in concatenated shards of the given sizes."""
    shard_ids = shard_of(keys, len(sizes))
    offsets = (np.cumsum(sizes) - sizes)[shard_ids]
    sizes = sizes.astype(np.uint64)[shard_ids]
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        indices, masks = _word_indices_and_masks(keys[active], level, sizes[active])
        active = active[words[offsets[active] + indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    midpoints = 0.75 * 2.0 ** np.arange(_MAX_LEVEL + 1) - 0.5
    midpoints[0] = 0
    return midpoints[levels]


def _word_indices_and_masks(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = extend_ngram_hashes(keys, np.uint64(level))
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_SET_PER_ENTRY):
        masks |= 1 << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * sizes >> 32).view(np.int64), masks
