"""Detect benchmark contamination in documents using approximate matching.

An item may differ from a passage by up to k word insertions, deletions or substitutions. If it is split into
k + 1 pieces, at least one must match exactly (pigeonhole principle). Documents are therefore searched for exact
piece matches, and only the window around each hit is verified, using the bit-parallel edit distance from Myers,
"A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). No match within the edit budget is missed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import packed, text_or_empty
from careledger.llm.hashing import hash_shingles, hash_words
from careledger.operators.joins import lookup_join, union_tables
from careledger.runtime.scratch import materialize, create_scratch_folder

ERROR_PERCENT = 20
MIN_ITEM_WORDS = 5

# Approximate benchmark block size in characters. A block's index uses about two bytes per character.
BLOCK_CHARS = 16_000_000

# Words are alphanumeric sequences. Kana and Han are written without spaces, so each character counts as a word.
_CJK_RANGES = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in ((0x3040, 0x30FF), (0x3400, 0x9FFF))
)
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

LEAKS_TYPE = "array<struct<item_id: long, edits: int, start: long, end: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("edits", pa.int32()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_words: int = MIN_ITEM_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``leaks``: the ``benchmark`` items (``item_id``, ``text``) found in each full text, sorted by item id.

    Matching ignores case and punctuation, and allows edits up to ``error_percent`` of an item's word count, rounded
    down. Each leak has the minimum edit distance (``edits``) and the ``start`` and ``end`` code point offsets of the
    first passage at that distance. Null and empty texts have no leaks, and duplicate rows get identical results.
    Benchmark items are deduplicated. Items that are empty or shorter than ``min_item_words`` are skipped to avoid
    false positives. Either table may be empty or contain null ids. An existing ``leaks`` column is overwritten.

    A single-block benchmark is searched without a shuffle. Larger benchmarks need one sequential scan per block
    plus one join, so ``block_chars`` bounds memory usage regardless of benchmark size.
    """
    packed_df = packed(docs, ("leaks",), text=text_or_empty())
    return _with_leaks(
        packed_df, benchmark, error_percent, min_item_words, block_chars
    ).select("row.*", "leaks")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_words: int = MIN_ITEM_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, leaving the columns unchanged."""
    df = _with_leaks(
        packed(docs, (), text=text_or_empty()),
        benchmark,
        error_percent,
        min_item_words,
        block_chars,
    )
    return df.filter(F.size("leaks") == 0).select("row.*")


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``.

    ``vp`` and ``vn`` encode the positive and negative vertical deltas of the distance matrix, one bit per pattern
    position. ``hp`` and ``hn`` encode the horizontal deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = ((hn << 1) | ~(diagonal | (hp << 1))) & full_mask
        vn = (hp << 1) & diagonal & full_mask
        best = min(best, (distance, end))
    return best


def _with_leaks(
    df: DataFrame,
    benchmark: DataFrame,
    error_percent: int,
    min_item_words: int,
    block_chars: int,
) -> DataFrame:
    if not 0 <= error_percent < 100 or min_item_words < 1:
        raise ValueError(
            "The error budget must be from 0 to 99 percent, and an item must have a word"
        )
    items_df = benchmark.select("item_id", "text").filter(F.isnotnull("text"))
    n_blocks = (
        items_df.distinct().agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_chars + 1

    def search_block(block: int) -> Column:
        items = (
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
            )
            .distinct()
            .collect()
        )
        index = _PieceIndex(items, error_percent, min_item_words)

        @F.arrow_udf(LEAKS_TYPE)
        def search(batch: pa.Array) -> pa.Array:
            return pa.array(
                [index.leaks(text.as_py()) for text in batch], _LEAKS_ARROW_TYPE
            )

        return search("text")

    if n_blocks == 1:
        return df.withColumn("leaks", F.sort_array(search_block(0)))
    keyed_df = df.withColumn("digest", F.sha2("text", 256))
    joined_df = lookup_join(
        keyed_df.drop("text"),
        _find_leaks_by_digest(keyed_df, map(search_block, range(n_blocks))),
        ["digest"],
    )
    return joined_df.withColumn(
        "leaks", F.coalesce("leaks", F.array().cast(LEAKS_TYPE))
    )


def _find_leaks_by_digest(df: DataFrame, search_exprs: Iterator[Column]) -> DataFrame:
    """Aggregate leaks by digest, materializing one block at a time so indexes do not accumulate in memory."""
    with create_scratch_folder(df.sparkSession, "leaks") as scratch:
        block_dfs = [
            materialize(
                df.select("digest", F.explode(search_expr).alias("leak")),
                f"block-{block}",
                scratch,
            )
            for block, search_expr in enumerate(search_exprs)
        ]
        leaks = F.sort_array(F.collect_set("leak")).alias("leaks")
        return materialize(
            union_tables(*block_dfs).groupBy("digest").agg(leaks), "leaks"
        )


def _tokenize_and_hash(text: str) -> np.ndarray:
    return hash_words(" ".join(_WORD_PATTERN.findall(text)).casefold().encode().split())


class _PieceIndex:
    """Hash-sorted index of the item pieces in one block, with a bitmap prefilter that rejects most non-matches."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        error_percent: int,
        min_item_words: int,
    ):
        hashed_items = ((item_id, _tokenize_and_hash(text)) for item_id, text in items)
        self.items = [
            (item_id, words, len(words) * error_percent // 100)
            for item_id, words in hashed_items
            if len(words) >= min_item_words
        ]
        dtype = [
            ("hash", np.uint64),
            ("item", np.int32),
            ("offset", np.int32),
            ("width", np.int32),
        ]
        self.pieces = np.sort(np.fromiter(self._cut(), dtype), order="hash")
        self.hashes = np.ascontiguousarray(self.pieces["hash"])
        self.widths = np.unique(self.pieces["width"]).tolist()
        self.sieve = np.zeros(1 << max(16 * len(self.pieces), 2**18).bit_length(), bool)
        self.sieve[self._cells(self.hashes)] = True

    def leaks(self, text: str) -> list[tuple[int | None, int, int, int]]:
        words = _tokenize_and_hash(text)
        matches = [
            leak
            for idx, starts in self._hits(words).items()
            if (leak := self._verify(idx, starts, words))
        ]
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if matches else []
        )
        return [
            (item_id, edits, spans[start][0], spans[end - 1][1])
            for item_id, edits, start, end in matches
        ]

    def _cut(self) -> Iterator[tuple[int, int, int, int]]:
        for item_idx, (_, words, max_edits) in enumerate(self.items):
            for start, end in pairwise(
                len(words) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ):
                yield hash_shingles(words[start:end], end - start)[
                    0
                ], item_idx, start, end - start

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.sieve) - 1)

    def _hits(self, words: np.ndarray) -> dict[int, set[int]]:
        """Map each item with a matching piece to its candidate start offsets in ``words``, assuming no edits."""
        hits = defaultdict(set)
        for width in self.widths:
            shingles = hash_shingles(words, width)
            for i in np.flatnonzero(self.sieve[self._cells(shingles)]).tolist():
                hit_range = slice(
                    self.hashes.searchsorted(shingles[i]),
                    self.hashes.searchsorted(shingles[i], "right"),
                )
                for _, item_idx, offset, _ in self.pieces[hit_range].tolist():
                    hits[item_idx].add(i - offset)
        return hits

    def _verify(
        self, item_idx: int, starts: set[int], words: np.ndarray
    ) -> tuple[int | None, int, int, int] | None:
        item_id, pattern, max_edits = self.items[item_idx]
        pattern = pattern.tolist()
        windows = []
        for start in sorted(starts):
            begin, end = max(start - max_edits, 0), start + len(pattern) + max_edits
            if windows and begin <= windows[-1][1]:
                begin = windows.pop()[0]
            windows.append((begin, end))
        matches = [
            (find_best_match(pattern, words[begin:end].tolist()), begin)
            for begin, end in windows
        ]
        edits, end, begin = min(
            (edits, begin + length, begin) for (edits, length), begin in matches
        )
        if edits > max_edits:
            return None
        _, length = find_best_match(pattern[::-1], words[begin:end][::-1].tolist())
        return item_id, edits, end - length, end
