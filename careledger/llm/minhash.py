"""Shingling, MinHash signatures and Jaccard similarity matching within a bounded block."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.llm.hashing import hash_shingles, hash_words

# Hash shingles in batches so the working set fits in the CPU cache regardless of text length.
_SHINGLE_BATCH_SIZE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative bound for near-duplicate detection.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with A-Z lowercased; a shorter text
    is a single shingle. Two texts match if their Jaccard similarity is at least ``percent`` percent. For a pair exactly
    at the threshold, LSH banding and the signature filter each have a false negative probability below ``miss``.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    miss: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self._banding_miss(1) > self.miss
        ):
            raise ValueError(f"No banding can meet {self}")

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``miss``, which minimises false positives."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if self._banding_miss(rows) <= self.miss
        )

    @property
    def min_agreement(self) -> int:
        """The number of signature positions that must match before the full shingle sets are compared."""
        threshold, n = self.percent / 100, self.hashes
        probabilities = (
            comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n + 1)
        )
        return sum(cumulative <= self.miss for cumulative in accumulate(probabilities))

    def _banding_miss(self, rows: int) -> float:
        return (1 - (self.percent / 100) ** rows) ** (self.hashes // rows)


def sketch(
    text: Column, similarity: SimilarityConfig, with_shingles: bool = False
) -> Column:
    """Return a text's sketch as a struct of ``n_shingles``, ``fingerprint``, ``signature`` and ``shingles``.

    The fingerprint is a 128-bit hash of the shingle set. The signature stores two bytes of the minimum under each
    multiply-add hash function. Shingles are 64-bit hashes and are null unless ``with_shingles`` is set.
    """
    fields = {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.binary(),
        "shingles": pa.binary(),
    }
    factors = hash_words(
        [b"factor %d" % i for i in range(similarity.hashes)]
    ) | np.uint64(1)
    offsets = hash_words([b"offset %d" % i for i in range(similarity.hashes)])

    def sketch_text(content: bytes) -> tuple[int, bytes, bytes, bytes | None]:
        words = hash_words(content.lower().split())
        sorted_hashes = np.sort(
            hash_shingles(words, min(similarity.shingle_words, len(words)) or 1)
        )
        shingles = np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )
        min_hashes = np.full(similarity.hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashed = shingles[start : start + _SHINGLE_BATCH_SIZE, None] * factors
            hashed += offsets
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        # The high bits of a minimum are zero, so use lower bits to distinguish shingles.
        signature = (min_hashes >> np.uint64(20)).astype(np.uint16).tobytes()
        shingle_bytes = shingles.tobytes()
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingle_bytes),
            signature,
            shingle_bytes if with_shingles else None,
        )

    @F.arrow_udf(
        "struct<n_shingles: long, fingerprint: binary, signature: binary, shingles: binary>"
    )
    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sketch_text(content.as_py() or b"") for content in texts],
            pa.struct(fields),
        )

    return sketch_batch(text.cast("binary"))


def buckets(signature: Column, similarity: SimilarityConfig) -> Column:
    """Return an array of LSH bucket ids for a signature, one per band."""
    width = 2 * similarity.band_rows
    bands = range(similarity.hashes // similarity.band_rows)
    return F.array(
        *[
            F.xxhash64(F.lit(band), F.substring(signature, band * width + 1, width))
            for band in bands
        ]
    )


def merge_connected_groups(
    block: pa.Table, percent: int, min_agreement: int
) -> pa.Table:
    """Merge a block's components that have matching rows, returning a ``label`` to ``merged_into`` mapping.

    Each input row is a sketch with the ``label`` of its current component. Probe rows (``asks``) are compared with
    build rows (``answers``) by size, then by signature, then by exact Jaccard similarity. Rows already in the same
    component are skipped, so duplicates that all match the first row take a single pass.
    """
    block = block.sort_by([("answers", "ascending"), ("centrality", "descending")])
    is_probe, is_build, sizes, old_labels = (
        block[name].to_numpy() for name in ("asks", "answers", "n_shingles", "label")
    )
    signatures = np.frombuffer(
        b"".join(block["signature"].to_pylist()), np.uint16
    ).reshape(len(block), -1)
    shingles = np.frombuffer(b"".join(block["shingles"].to_pylist()), np.uint64)
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    probe_mask = np.zeros(len(vocabulary), np.int32)

    labels = old_labels.copy()
    is_pending = is_build.copy()
    for row in np.flatnonzero(is_probe):
        is_pending[row] = False
        close_in_size = 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(
            sizes, sizes[row]
        )
        candidates = np.flatnonzero(
            is_pending & (labels != labels[row]) & close_in_size
        )
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1, dtype=np.int32)
            >= min_agreement
        ]
        if len(candidates):
            probe_mask[shingle_sets[row]] = 1
            hits = probe_mask[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            probe_mask[shingle_sets[row]] = 0
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            matched = labels[
                [
                    row,
                    *candidates[
                        100 * overlap
                        >= percent * (sizes[row] + sizes[candidates] - overlap)
                    ],
                ]
            ]
            labels[np.isin(labels, matched)] = matched.min()
    merged_labels, first_indices = np.unique(
        old_labels[labels != old_labels], return_index=True
    )
    return pa.table(
        {
            "label": merged_labels,
            "merged_into": labels[labels != old_labels][first_indices],
        }
    )
