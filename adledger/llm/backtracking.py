"""Left-to-right byte-pair encoding (BPE) that backtracks instead of applying merges.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair re-encodes
to the same two pieces. That sequence is unique, so the encoder tries the longest piece at each
position, falls back to shorter ones, and backtracks when none is compatible. Dead-end positions
are marked and never retried, which keeps the running time linear.
"""

from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

_NONE = -1
_PAIR_CACHE_SIZE = 2**18


class BacktrackingEncoder:
    """BPE encoder that merges by highest score, then leftmost. Every character must be a piece."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        self._scores = scores
        # A piece that does not encode to itself can never appear in any encoding.
        vocab = {
            piece: id_ for piece, id_ in ids.items() if self._merged(piece) == [piece]
        }
        self._pieces = {id_: piece for piece, id_ in vocab.items()}
        self._lengths = [0] * (max(ids.values()) + 1)
        self._shorter = [_NONE] * len(self._lengths)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, id_ in vocab.items():
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._shorter[id_] = next((vocab[p] for p in prefixes if p in vocab), _NONE)
            self._lengths[id_] = len(piece)
            self._matcher.add_word(piece, id_)
        self._matcher.make_automaton()
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._are_compatible)

    def encode(self, text: str) -> list[int]:
        """Encode the text as a list of piece ids."""
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._fits
        size = len(text)
        longest_match = [_NONE] * (size + 1)
        for last_pos, id_ in self._matcher.iter(text):
            longest_match[last_pos + 1 - lengths[id_]] = id_

        ids: list[int] = []
        failed = bytearray(size // 8 + 1)
        pos, id_ = 0, longest_match[0]
        while pos < size:
            if id_ == _NONE:
                failed[pos >> 3] |= 1 << (pos & 7)
                id_ = ids.pop()
                pos -= lengths[id_]
            else:
                end = pos + lengths[id_]
                if not failed[end >> 3] >> (end & 7) & 1 and (
                    not ids or compatible(ids[-1], id_)
                ):
                    ids.append(id_)
                    pos, id_ = end, longest_match[end]
                    continue
            id_ = prefix_ids[id_]
        return ids

    def _are_compatible(self, left: int, right: int) -> bool:
        pair = [self._pieces[left], self._pieces[right]]
        return self._merged("".join(pair)) == pair

    def _merged(self, text: str) -> list[str]:
        """Apply naive BPE merging. Intended for strings of one or two pieces."""
        parts = list(text)
        get_score = self._scores.get
        neg_inf = float("-inf")
        while len(parts) > 1:
            scores = [
                get_score(left + right, neg_inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == neg_inf:
                break
            pos = scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
        return parts
