"""Word shingle sets, range-partitioned into fragments by shingle hash."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from adledger.llm.batches import list_array, list_array_from_lengths, struct_array
from adledger.llm.hashing import extend_ngram_hashes, hash_words

SKETCH_SCHEMA = "size long, fingerprint binary, cuts array<struct<needed: int, digests: array<long>>>"
PROFILE_SCHEMA = "size long, parities binary, segments array<array<long>>"
PAIRS_SCHEMA = "array<struct<node: long, other: long>>"

# Minimum parity bitmap size, in total and per differing shingle that it must detect.
_MIN_PARITY_BITS = 1024
_BITS_PER_DIFFERENCE = 16


class Shingling(NamedTuple):
    """The shingle ``width`` in words and the minimum Jaccard similarity for two sets to match."""

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text with at least one word but fewer than ``width`` yields a single shingle.
        """
        words = hash_words(texts)
        positions = words.places()
        remaining = np.repeat(words.lengths, words.lengths) - positions
        hashes = words.hashes
        for offset in range(1, self.width):
            hashes = np.where(
                remaining > offset,
                extend_ngram_hashes(hashes, np.roll(words.hashes, -offset)),
                hashes,
            )
        counts = np.maximum(
            words.lengths - self.width + 1, np.minimum(words.lengths, 1)
        )
        shingles = hashes[(remaining >= self.width) | (positions == 0)]
        return [
            _deduplicate_sorted(part)
            for part in np.split(shingles, np.cumsum(counts)[:-1])
        ]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, fingerprint, and fragment digests per partition scheme."""
        sets = self.sets(texts)
        schemes_per_set = [list(self.cuts(len(shingles))) for shingles in sets]
        digests = [
            _fragment_digests(s, num_fragments)
            for s, schemes in zip(sets, schemes_per_set)
            for num_fragments, _ in schemes
        ]
        flat_schemes = struct_array(
            needed=pa.array(
                [
                    min_matches
                    for schemes in schemes_per_set
                    for _, min_matches in schemes
                ],
                pa.int32(),
            ),
            digests=list_array(digests, np.int64),
        )
        return struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            cuts=list_array_from_lengths(
                flat_schemes, [len(schemes) for schemes in schemes_per_set]
            ),
        )

    def profile(self, texts: pa.Array, num_fragments: int) -> pa.Array:
        """Return each shingle set's size, parity bitmap, and hashes grouped by fragment."""
        sets = self.sets(texts)
        lengths = np.concatenate(
            [
                np.diff(_fragment_boundaries(shingles, num_fragments))
                for shingles in sets
            ]
        )
        segments = list_array_from_lengths(
            pa.array(np.concatenate(sets).view(np.int64)), lengths
        )
        return struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            parities=pa.array(map(self._parities, sets), pa.binary()),
            segments=list_array_from_lengths(segments, [num_fragments] * len(sets)),
        )

    def cuts(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield a set's partition schemes as (fragment count, minimum matching fragments).

        Each shingle in the symmetric difference of two sets changes at most one fragment. Two sets
        are compared under the first scheme in a fixed sequence that tolerates the larger set's
        maximum difference, so a set uses its own scheme and those of larger sets it could match.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        max_size = size * denominator // numerator
        same_size_diff = self.differences(2 * size)
        max_diff = self.differences(2 * max_size)
        allowed_diff = 0
        growth_factor = max((denominator / numerator) ** 2, 1.4)
        while size:
            if allowed_diff >= same_size_diff:
                num_fragments = allowed_diff + allowed_diff // 10 + 2
                yield num_fragments, num_fragments - min(
                    allowed_diff, self.differences(size + max_size)
                )
            if allowed_diff >= max_diff:
                return
            allowed_diff = max(
                math.floor(allowed_diff * growth_factor), allowed_diff + 1
            )

    def differences(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given their total size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def plausible_pairs(self, tiles: pa.ListArray) -> pa.Array:
        """Return each tile's cross-component probe-target pairs that pass the bitmap filter.

        The Hamming distance of two parity bitmaps is a lower bound on the size of their sets'
        symmetric difference.
        """
        members = tiles.flatten()
        fields = {
            field.name: column for field, column in zip(members.type, members.flatten())
        }
        fields = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in fields.items()
        }
        pairs = [
            list(
                self._pairs_in_tile(
                    **{name: values[start:stop] for name, values in fields.items()}
                )
            )
            for start, stop in pairwise(
                accumulate(tiles.value_lengths().tolist(), initial=0)
            )
        ]
        return pa.array(
            pairs, pa.list_(pa.struct({"node": pa.int64(), "other": pa.int64()}))
        )

    def _pairs_in_tile(self, **tile: np.ndarray) -> Iterator[tuple[int, int]]:
        node = tile["node"]
        root = tile["root"]
        size = tile["size"]
        # XOR-folding a bitmap gives the same set's parity bitmap at a smaller width.
        width = min(map(len, tile["parities"])) // 8
        chunked = (
            np.frombuffer(bitmap, np.uint64).reshape(-1, width)
            for bitmap in tile["parities"]
        )
        parities = np.stack([np.bitwise_xor.reduce(bitmap) for bitmap in chunked])
        targets = np.flatnonzero(tile["is_target"])
        for probe in np.flatnonzero(tile["is_probe"]):
            should_compare = tile["in_largest"][targets] | (node[targets] < node[probe])
            others = targets[should_compare & (root[targets] != root[probe])]
            min_diff = np.bitwise_count(parities[others] ^ parities[probe]).sum(
                1, np.int64
            )
            min_diff = np.maximum(min_diff, np.abs(size[others] - size[probe]))
            candidates = others[
                min_diff <= self.differences(size[others] + size[probe])
            ]
            yield from ((node[probe], other) for other in node[candidates])

    def _parities(self, shingles: np.ndarray) -> bytes:
        required_bits = _BITS_PER_DIFFERENCE * self.differences(2 * len(shingles))
        num_bits = max(_MIN_PARITY_BITS, 2 ** required_bits.bit_length())
        bitmap = np.zeros(num_bits // 64, np.uint64)
        positions = shingles % num_bits
        np.bitwise_xor.at(bitmap, positions // 64, 1 << positions % 64)
        return bitmap.tobytes()


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _fragment_boundaries(shingles: np.ndarray, num_fragments: int) -> np.ndarray:
    """Return the offsets that split a sorted shingle set into equal-width hash ranges."""
    return np.searchsorted(
        (shingles >> 32) * num_fragments >> 32, _arange_uint64(num_fragments + 1)
    )


def _fragment_digests(shingles: np.ndarray, num_fragments: int) -> np.ndarray:
    """Hash each fragment's shingles together with its index and the fragment count."""
    prefix_sums = np.cumulative_sum(shingles, include_initial=True)[
        _fragment_boundaries(shingles, num_fragments)
    ]
    return extend_ngram_hashes(
        prefix_sums[1:] - prefix_sums[:-1],
        _arange_uint64(num_fragments) + (num_fragments << 32),
    )


def _arange_uint64(count: int) -> np.ndarray:
    return np.arange(count, dtype=np.uint64)
