"""Numeric features for lines of text that are topic-independent and work for most languages."""

from __future__ import annotations

import string
from itertools import batched

import numpy as np

from cohortkit.llm.chain_crf import chain_positions
from cohortkit.llm.stop_words import STOP_WORDS

# ASCII character classes: uppercase letters, digits, punctuation, emphasis, separators and other symbols.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "|/\\_=\t",
    "#$%&*+<>@[]^`{}~",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (index for index, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_OTHER_BYTES = bytes(
    byte for byte in range(256) if _BYTE_TO_CHAR_CLASS[byte] == len(_CHAR_CLASSES)
)

N_COUNTS = 4 + len(_CHAR_CLASSES)
# Count distinct words per chunk, since even good prose repeats most of its words over a long enough text.
_CHUNK_WORDS = 64


def line_counts(line: str) -> tuple[int, ...]:
    """Count the characters, words, distinct words, stop words and characters per class in a non-blank line."""
    line = line.strip()
    words = line.lower().split()
    char_class_ids = line.encode().translate(_BYTE_TO_CHAR_CLASS, _OTHER_BYTES)
    n_stop_words = sum(map(STOP_WORDS.__contains__, words))
    n_distinct = sum(map(len, map(set, batched(words, _CHUNK_WORDS))))
    return (
        len(line),
        len(words),
        n_distinct,
        n_stop_words,
        *map(char_class_ids.count, range(len(_CHAR_CLASSES))),
    )


def compute_line_features(counts: np.ndarray) -> np.ndarray:
    """Compute length and ratio features, plus their interactions, since longer lines are stronger evidence."""
    n_chars, n_words = counts[:, :1], counts[:, 1:2]
    repeat_ratio = 1 - counts[:, 2:3] / n_words
    stop_word_ratio = counts[:, 3:4] / n_words
    ratios = np.hstack(
        [
            repeat_ratio,
            repeat_ratio**2,
            stop_word_ratio,
            n_words / n_chars,
            counts[:, 4:] / n_chars,
        ]
    )
    scaled_length = n_words / (n_words + 10)
    return np.hstack([scaled_length, ratios, ratios * scaled_length])


def with_neighbor_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, flags for whether those lines exist, and a bias term.

    Neighbor features are bounded with tanh, so an outlier cannot override an adjacent line's own features.
    """
    bounded = np.tanh(features)
    has_previous = (chain_positions(lengths) > 0)[:, None]
    has_next = np.roll(has_previous, -1, axis=0)
    prev_features = np.roll(bounded, 1, axis=0) * has_previous
    next_features = np.roll(bounded, -1, axis=0) * has_next
    return np.hstack(
        [
            features,
            prev_features,
            next_features,
            has_previous,
            has_next,
            np.ones_like(has_next),
        ]
    )
