"""Detect credentials in text using regex patterns and the characters-per-token ratio.

Prose and code tokenize at three or more characters per token. A vocabulary has no long tokens
for random strings, so keys of any format fall below two.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import tiktoken
from pyspark.sql import DataFrame

from cohortkit.llm.columns import whole_text
from cohortkit.llm.vocabulary import read_vocabulary
from cohortkit.llm.workers import WorkerSingleton, list_udf

type Span = tuple[str, int, int]

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
MIN_ASSIGNED_CHARS = 6

# Pre-tokenization pattern for byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile(r"[0-9a-f]{24,}")

_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )  # MD5, SHA
    | (?: md5 | sha1 | sha256 | sha384 | sha512 ) - .+                  # subresource integrity
    | Qm [1-9A-HJ-NP-Za-km-z]{44}                                       # content identifier
    | [0-7] [0-9A-HJKMNP-TV-Z]{25}                                      # ULID
    | [a-z]*+ (?: [A-Z][a-z]{2,}+ )++ [0-9]{0,4}                        # camel-case name
    """,
    re.VERBOSE,
)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_SEPARATOR = re.compile(r"[-_/+=]")
_WORD_OR_NUMBER = re.compile(r"(?:[A-Z]?[a-z]*|[A-Z]+)[0-9]*|[0-9]+T[0-9]+Z?")
_ALLOWLIST_PREFIX = re.compile(
    r"(?:md5|sha-?\d+|checksum|digest|etag|commit|;base64)\W{1,4}\Z", re.IGNORECASE
)
_PREFIX_CHARS = 16
# BPE merging takes quadratic time, so very long strings are encoded in chunks.
_CHUNK_CHARS = 1024


def scan_secrets(
    docs: DataFrame,
    ranks_file: str,
    max_chars_per_token: float = 2.0,
    min_chars: int = 20,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``: spans with ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start.

    The kinds "assign" (a password, token or key assignment), "access" (a cloud access key) and
    "hex" are matched by regex. They may overlap, and ties on start are broken in that order.
    "random" is any other run of at least ``min_chars`` key characters that tokenizes below
    ``max_chars_per_token`` with the tiktoken ``ranks_file`` and is not a known digest or identifier.

    Null or empty text has no spans, and long text is scanned in full. All rows are preserved, an
    existing ``secrets`` column is overwritten, and no shuffle is required.
    """
    scanner = WorkerSingleton(
        docs.sparkSession,
        SecretScanner,
        read_vocabulary(ranks_file),
        max_chars_per_token,
        min_chars,
    )
    scan_udf = list_udf(
        lambda texts: map(scanner.get().scan, texts),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("secrets", scan_udf(whole_text(text)))


class SecretScanner:
    def __init__(self, ranks: str, max_chars_per_token: float, min_chars: int) -> None:
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        self._max_chars_per_token = max_chars_per_token
        self._candidate = re.compile(
            rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}"
        )

    def scan(self, text: str) -> list[Span]:
        pattern_spans = sorted(_find_pattern_spans(text), key=_start)
        return sorted(
            [*pattern_spans, *self._random_spans(text, pattern_spans)], key=_start
        )

    def chars_per_token(self, string: str) -> float:
        chunks = (
            string[start : start + _CHUNK_CHARS]
            for start in range(0, len(string), _CHUNK_CHARS)
        )
        return len(string) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _random_spans(self, text: str, pattern_spans: list[Span]) -> Iterator[Span]:
        running_max_ends = list(
            accumulate((end for _, _, end in pattern_spans), max, initial=0)
        )
        for match in self._candidate.finditer(text):
            start, end = match.span()
            if end <= running_max_ends[
                bisect_right(pattern_spans, start, key=_start)
            ] or _is_allowlisted(match):
                continue
            if self.chars_per_token(match[0]) < self._max_chars_per_token:
                yield RANDOM_KIND, start, end


def _find_pattern_spans(text: str) -> Iterator[Span]:
    if "=" in text or ":" in text:
        for match in _ASSIGNMENT.finditer(text):
            if len(match[2]) >= MIN_ASSIGNED_CHARS:
                yield "assign", *match.span()
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_RUN)):
        for match in pattern.finditer(text):
            yield kind, *match.span()


def _is_allowlisted(match: re.Match) -> bool:
    """Return whether a match is a digest (by format or prefix), or a name or path of words, numbers and UUIDs."""
    return bool(
        _ALLOWLIST_PATTERN.fullmatch(match[0])
        or _ALLOWLIST_PREFIX.search(
            match.string, max(match.start() - _PREFIX_CHARS, 0), match.start()
        )
        or all(
            map(_WORD_OR_NUMBER.fullmatch, _SEPARATOR.split(_UUID.sub("", match[0])))
        )
    )


def _start(span: Span) -> int:
    return span[1]
