"""Text quality signals, implemented as Spark column expressions over non-null text."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.llm.columns import WHITESPACE_CHARS, let, extract_matches, total

# N-gram length in words. Must be a power of two, because each hashing pass doubles the n-gram length.
REPEAT_WINDOW = 8

# Common English insults. For other languages, use ``learn_blocklist`` on labelled documents.
DEFAULT_BLOCKLIST = (
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


class TokenizedText(NamedTuple):
    """The full text (``whole``) and its ``words`` array, tokenized once and shared by all signals."""

    whole: Column
    words: Column


def count_chars_in_class(text: Column, character_class: str) -> Column:
    """Count the code points in ``text`` that match a regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def extract_alpha_tokens(text: Column) -> Column:
    """Extract each sequence of consecutive letters as a lowercase token."""
    return extract_matches(F.lower(text), r"\p{L}+")


def count_listed_words(text: Column, words: Sequence[str]) -> Column:
    """Count the tokens from ``extract_alpha_tokens`` that appear in ``words``."""
    return F.size(
        F.filter(extract_alpha_tokens(text), lambda token: token.isin(*words))
    )


def get_non_blank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character."""
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        get_non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that occur more than once.

    Most texts have no duplicate n-gram hashes and short-circuit to zero. Otherwise, n-grams that share a hash
    are compared word for word, so the count is exact and takes O(n log n) time.
    """

    def get_ngram(start: Column) -> Column:
        return _keyed(
            F.concat_ws(
                " ", *[F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]
            ),
            start,
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_repeated_ngram_starts(F.transform(hashes, _keyed))
        confirmed = F.sort_array(
            _find_repeated_ngram_starts(F.transform(candidates, get_ngram))
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(confirmed, _count_covered_words)
        )

    return let(_hash_ngrams(words), count_from_hashes)


def _hash_ngrams(words: Column) -> Column:
    """Return a hash for each n-gram. Words are hashed once, and each subsequent pass doubles the n-gram length."""

    def double_width(prev_hashes: Column, width: int) -> Column:
        def combine(left: Column, right: Column) -> Column:
            return F.shiftleft(left, 4 * width).bitwiseXOR(right)

        return let(
            prev_hashes,
            lambda hashes: F.zip_with(
                hashes, F.slice(hashes, width + 1, F.size(hashes)), combine
            ),
        )

    widths = [2**step for step in range(REPEAT_WINDOW.bit_length() - 1)]
    hashes = reduce(
        double_width,
        widths,
        F.transform(words, lambda word: F.crc32(word.cast("binary"))),
    )
    return F.slice(hashes, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0)))


def _keyed(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _find_repeated_ngram_starts(keyed_ngrams: Column) -> Column:
    def find_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: (ngram.key == F.get(ngrams, i - 1).key)
            | (ngram.key == F.get(ngrams, i + 1).key),
        )

    return let(F.sort_array(keyed_ngrams), find_duplicates).start


def _count_covered_words(starts: Column) -> Column:
    return total(
        F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
    )


SIGNALS: dict[str, Callable[[TokenizedText], Column]] = {
    "n_words": lambda text: F.size(text.words),
    "word_chars": lambda text: F.length(F.array_join(text.words, "")),
    "n_symbols": lambda text: count_chars_in_class(text.whole, "[#*$%&|<>]"),
    "n_capitals": lambda text: count_chars_in_class(text.whole, r"\p{Lu}"),
    "n_digits": lambda text: count_chars_in_class(text.whole, "[0-9]"),
    "n_lines": lambda text: F.size(get_non_blank_lines(text.whole)),
    "n_dup_lines": lambda text: duplicate_lines(text.whole),
    "n_repeat_words": lambda text: count_repeated_words(text.words),
}
