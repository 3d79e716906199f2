"""Word n-gram hashing, MinHash banding, and exact pairwise Jaccard similarity for small batches of sets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 8192


def hash_ngrams(text: str, n: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word n-grams, after lowercasing and splitting on whitespace.

    A text with fewer than ``n`` words, including an empty one, yields a single n-gram.
    """
    words = text.lower().encode().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(n, len(words))
    ngrams = np.ones(len(words) - width + 1, np.uint64)
    for offset in range(width):
        ngrams = (
            ngrams + word_hashes[offset : offset + len(ngrams)]
        ) * _HASH_MULTIPLIER
    ngrams.sort()
    return ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]


@dataclass(frozen=True)
class MinHashBanding:
    """LSH banding of ``bands * rows`` MinHash values. Two sets are candidates if all rows of any band match."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int
    ) -> MinHashBanding:
        """Return the most selective banding that finds a pair at ``threshold`` with probability at least ``recall``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit hash per band. Each band uses its own multipliers to avoid cross-band collisions."""
        permutations, multipliers = self._constants
        values = (ngrams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        signature = np.full(len(permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _NGRAM_BATCH_SIZE):
            signature = np.minimum(
                signature,
                (values[start : start + _NGRAM_BATCH_SIZE, None] * permutations).min(
                    axis=0
                ),
            )
        return (
            (signature * multipliers)
            .reshape(self.bands, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _constants(self) -> tuple[np.ndarray, np.ndarray]:
        n_hashes = self.bands * self.rows
        odd_values = np.array(
            [
                xxhash.xxh3_64_intdigest(b"minhash", seed) | 1
                for seed in range(2 * n_hashes)
            ],
            np.uint64,
        )
        return odd_values[:n_hashes].astype(np.uint32), odd_values[n_hashes:]


def pairwise_jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of ``sets[left[i]]`` and ``sets[right[i]]``. The two indices must differ.

    Each n-gram that occurs in multiple sets is encoded as one bit, so a pair compares 64 n-grams per operation.
    """
    sizes = np.array([len(ngrams) for ngrams in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    ngrams, set_ids = ngrams[order], np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.concatenate([[False], ngrams[1:] == ngrams[:-1]])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros(len(left), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, 64 * math.ceil((n_columns - start) / 64))
        batch = slice(*np.searchsorted(columns, [start, start + width]))
        bitmap = np.zeros((len(sets), width), bool)
        bitmap[set_ids[batch], columns[batch] - start] = True
        for bits in np.packbits(bitmap, axis=1).view(np.uint64).T.copy():
            intersection_sizes += np.bitwise_count(bits[left] & bits[right])
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
