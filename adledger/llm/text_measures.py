"""Text metrics as Spark expressions that are evaluated only where they are used."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from adledger.llm import columns
from adledger.llm.columns import let

SYMBOLS = "#*$%&|<>"

_SPANS = (1, 2, 4)
REPEAT_WINDOW_WORDS = 2 * _SPANS[-1]


class TextMetrics:
    """The metrics of one text, accessed by name. ``precomputed`` holds those already evaluated."""

    def __init__(
        self, text: Column, words: Column, precomputed: dict[str, Column] | None = None
    ):
        self.text = text
        self.words = words
        self._known = precomputed or {}

    def __getitem__(self, name: str) -> Column:
        return (
            self._known[name]
            if name in self._known
            else _MEASURES[name](self).cast("long")
        )


def evaluate_with_metrics(
    text: Column, eager_metrics: Sequence[str], func: Callable[[TextMetrics], Column]
) -> Column:
    """Apply ``func`` to a text's metrics, computing its words and ``eager_metrics`` only once."""
    text = columns.empty_if_null(text)

    def evaluate_with_words(words: Column) -> Column:
        metrics = TextMetrics(text, words)
        return let(
            struct(*(metrics[name].alias(name) for name in eager_metrics)),
            lambda precomputed: func(
                TextMetrics(
                    text, words, {name: precomputed[name] for name in eager_metrics}
                )
            ),
        )

    return let(columns.words(text), evaluate_with_words)


def _count_symbols(text: Column) -> Column:
    """Count symbols by literal replacement, which works on bytes; a regex would decode the text."""
    return octet_length(text) - octet_length(reduce(replace, map(lit, SYMBOLS), text))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(columns.split_lines(text), lambda line: line.rlike(columns.WORD))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    def count_if_repeated(hashes: Column) -> Column:
        return when(_count_duplicates(hashes) > 0, _count_covered_words(hashes))

    has_two_windows = size(words) > REPEAT_WINDOW_WORDS
    return coalesce(
        when(has_two_windows, let(_window_hashes(words), count_if_repeated)), lit(0)
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words, with a pairwise collision probability of 1 in 2**57.

    Each word is hashed once, then hashes are combined over doubling spans up to the window size.
    """

    def double_span(hashes: Column, span: int) -> Column:
        def combine(left: Column, right: Column) -> Column:
            return shiftleft(left, span).bitwiseXOR(right)

        return let(
            hashes,
            lambda arr: zip_with(arr, F.slice(arr, span + 1, size(arr)), combine),
        )

    hashes = reduce(double_span, _SPANS, transform(words, lambda word: xxhash64(word)))
    return F.slice(hashes, 1, size(words) - REPEAT_WINDOW_WORDS + 1)


def _count_covered_words(hashes: Column) -> Column:
    """Count the words covered by at least one repeated window.

    Sorting by hash makes duplicate windows adjacent. In text order, each repeated window then
    contributes only the words that do not overlap the previous one.
    """

    def find_repeated_starts(ranked: Column) -> Column:
        def has_duplicate(entry: Column, rank: Column) -> Column:
            return entry.window.isin(
                get(ranked, rank - 1).window, get(ranked, rank + 1).window
            )

        return sort_array(F.filter(ranked, has_duplicate).start)

    def compute_union_length(starts: Column) -> Column:
        window_size = lit(REPEAT_WINDOW_WORDS)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), window_size)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        hashes, lambda h, i: struct(h.alias("window"), i.alias("start"))
    )
    return let(let(sort_array(entries), find_repeated_starts), compute_union_length)


_MEASURES: dict[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda m: size(m.words),
    "n_distinct_words": lambda m: size(array_distinct(m.words)),
    "word_chars": lambda m: length(array_join(m.words, "")),
    "n_symbols": lambda m: _count_symbols(m.text),
    "n_capitals": lambda m: regexp_count(m.text, lit(r"\p{Lu}")),
    "n_lines": lambda m: size(_non_blank_lines(m.text)),
    "n_dup_lines": lambda m: let(_non_blank_lines(m.text), _count_duplicates),
    "n_repeat_words": lambda m: _count_words_in_repeated_windows(m.words),
}
