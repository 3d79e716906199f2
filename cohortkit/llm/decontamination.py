"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Matching therefore ignores ASCII case, punctuation and whitespace.

Indexing all overlapping windows would store each benchmark word thirteen times. Instead, the
automaton indexes anchors: short n-grams spaced so that every window contains one. When an anchor
matches, the surrounding windows are verified.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import Any

import ahocorasick
import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from cohortkit.llm.columns import (
    named,
    unique_column_name,
    whole_text,
    with_struct_fields,
)
from cohortkit.llm.workers import WorkerSingleton, list_udf
from cohortkit.runtime import staged

ANCHOR_WORDS = 5

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_MATCH_SCHEMA = """struct<
    n_words: long, n_hit: long, items: array<string>,
    spans: array<struct<start: long, end: long, first_word: long, end_word: long>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 2**23,
) -> DataFrame:
    """Flag every word covered by an n-gram of ``window`` words that also occurs in a benchmark text.

    ``item_texts`` lists the benchmark's text columns, such as question and answer. A benchmark text
    shorter than ``window`` is a single window, and one with no words matches nothing. Adds these columns:

    - ``n_words`` and ``n_hit``: total and matched word counts.
    - ``items``: distinct keys of the matched items, sorted as strings. Null keys are omitted.
    - ``spans``: matched ranges, as code point offsets in the original text and as word offsets, end-exclusive.
    - ``contaminated``: true if any words match and the matched fraction is at least ``min_share``.

    Null or empty text has no words and is never flagged, and an empty benchmark flags nothing. All rows
    are preserved, existing columns with these names are overwritten, and documents are not shuffled.

    The benchmark's size is measured before it is broadcast. Each automaton covers ``automaton_bytes`` of
    text and uses about 30 times that much memory per worker. A larger benchmark is sharded across
    several automata that scan sequentially and produce the same result.
    """
    items = benchmark.select(
        named(item_key).cast("string").alias("item"),
        explode(array(*map(whole_text, item_texts))).alias("text"),
    ).distinct()
    benchmark_bytes = items.select(
        F.sum(octet_length(concat_ws(" ", "item", "text")))
    ).first()[0]
    n_shards = math.ceil((benchmark_bytes or 1) / automaton_bytes)

    matches_col = unique_column_name(docs, "hits")
    scanned_df = docs.withColumn(matches_col, lit(None).cast(_MATCH_SCHEMA))
    for shard_id in range(n_shards):
        shard_df = items.filter(pmod(xxhash64("item", "text"), n_shards) == shard_id)
        scanned_df = staged(scanned_df) if shard_id else scanned_df
        scanned_df = scanned_df.withColumn(
            matches_col,
            _match_windows(shard_df, window, whole_text(text), col(matches_col)),
        )
    is_contaminated = (col("n_hit") > 0) & (try_divide("n_hit", "n_words") >= min_share)
    return (
        with_struct_fields(scanned_df, col(matches_col))
        .drop(matches_col)
        .withColumn("contaminated", is_contaminated)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options: Any
) -> DataFrame:
    """Drop rows flagged by ``find_contamination`` with the given ``options``, preserving the input columns."""
    nested_df = docs.select(struct("*").alias("document"), named(text).alias("text"))
    return (
        find_contamination(nested_df, benchmark, **options)
        .filter("NOT contaminated")
        .select("document.*")
    )


def _match_windows(
    items: DataFrame, window: int, text: Column, previous_matches: Column
) -> Column:
    matcher = WorkerSingleton(
        items.sparkSession, WindowMatcher, list(map(tuple, items.collect())), window
    )
    return list_udf(lambda *columns: map(matcher.get().scan, *columns), _MATCH_SCHEMA)(
        text, previous_matches
    )


class WindowMatcher:
    """Match text against (key, text) items using an anchor automaton and a sorted index of window digests."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int) -> None:
        self._window = window
        self._anchor = min(window, ANCHOR_WORDS)
        self._keys = [key for key, _ in items]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        digest_buffer, window_counts = bytearray(), []
        for _, text in items:
            words = _normalize_words(text)
            window_starts = range(max(len(words) - window + 1, 1) if words else 0)
            digest_buffer += b"".join(
                _digest(words[start : start + window]) for start in window_starts
            )
            window_counts.append(len(window_starts))
            for anchor in self._anchors(words):
                self._automaton.add_word(_join_padded_words(anchor), len(anchor))
        self._automaton.make_automaton()
        digests = np.frombuffer(digest_buffer, "S16")
        order = np.argsort(digests)
        self._digests = digests[order]
        self._owners = np.repeat(np.arange(len(items), dtype=np.int32), window_counts)[
            order
        ]

    def scan(self, text: str, previous_matches: dict | None = None) -> tuple:
        """Find matches in ``text`` and merge them with ``previous_matches`` from earlier shards."""
        words = _normalize_words(text)
        word_ranges, item_keys = self._confirmed(
            words, list(set(self._candidates(words)))
        )
        if previous_matches:
            word_ranges += [
                (span["first_word"], span["end_word"])
                for span in previous_matches["spans"]
            ]
            item_keys.update(previous_matches["items"])

        word_ranges = _merged(word_ranges)
        char_offsets = (
            [word.span() for word in _WORD.finditer(text)] if word_ranges else []
        )
        spans = [
            (char_offsets[start][0], char_offsets[end - 1][1], start, end)
            for start, end in word_ranges
        ]
        return (
            len(words),
            sum(end - start for start, end in word_ranges),
            sorted(item_keys),
            spans,
        )

    def _anchors(self, words: list[bytes]) -> list[list[bytes]]:
        """Return anchor n-grams spaced so every window contains one. A short item is its own anchor."""
        if len(words) < self._window:
            return [words] if words else []
        stride = self._window - self._anchor + 1
        return [
            words[end - self._anchor : end]
            for end in range(self._window, len(words) + 1, stride)
        ]

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (start, end) word ranges for each matched anchor and its enclosing windows, in a single pass."""
        normalized_text = _join_padded_words(words)
        position = end = 0
        for match_end, n_words in (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        ):
            end += normalized_text.count(" ", position, match_end)
            position = match_end
            yield end - n_words, end
            if n_words == self._anchor:
                for start in range(
                    max(end - self._window, 0),
                    min(end - n_words, len(words) - self._window) + 1,
                ):
                    yield start, start + self._window

    def _confirmed(
        self, words: list[bytes], candidates: list[tuple[int, int]]
    ) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the candidate ranges that match a benchmark window, and the keys of the matching items."""
        if not candidates:
            return [], set()
        digests = np.array(
            [_digest(words[start:end]) for start, end in candidates], "S16"
        )
        lows, highs = (
            self._digests.searchsorted(digests, side).tolist()
            for side in ("left", "right")
        )
        keys = {
            self._keys[item_idx]
            for low, high in set(zip(lows, highs))
            for item_idx in self._owners[low:high].tolist()
        }
        return [
            candidate
            for candidate, low, high in zip(candidates, lows, highs)
            if low < high
        ], keys - {None}


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _normalize_words(text: str) -> list[bytes]:
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
