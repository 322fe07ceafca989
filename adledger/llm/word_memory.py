"""Cache of word encodings, since most words in a text repeat recently seen ones."""

from collections.abc import Callable

# An entry's weight is its length in characters plus this allowance for Python object overhead.
_ENTRY_OVERHEAD = 50
_MAX_CACHE_WEIGHT = 40_000_000


class WordEncodingCache(dict):
    """Size-bounded cache that encodes each word on first access.

    When full, it evicts the newer half, since common words tend to be inserted first.
    """

    def __init__(self, encode: Callable[[str], object]):
        super().__init__()
        self._encode, self._weight = encode, 0

    def __missing__(self, word: str) -> object:
        if self._weight > _MAX_CACHE_WEIGHT:
            while self._weight > _MAX_CACHE_WEIGHT // 2:
                self._weight -= len(self.popitem()[0]) + _ENTRY_OVERHEAD
        self._weight += len(word) + _ENTRY_OVERHEAD
        self[word] = encoding = self._encode(word)
        return encoding
