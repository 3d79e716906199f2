"""Load tokenizer files and cache tokenization results per distinct word."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MEMO_BYTES = 2**24
CHUNK_BYTES = 2**23

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\xc2\x9a\x80\x81"


def read_vocabulary(file: str, folder: str | None = None) -> str:
    """Read a tokenizer file. Relative paths resolve against ``folder``, defaulting to ``TOKENIZER_DIR``.

    The content is broadcast, so executors do not need the file.
    """
    path = (
        Path(file)
        if os.path.isabs(file)
        else Path(folder or os.environ["TOKENIZER_DIR"], file)
    )
    return path.read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes a text and splits it into pre-tokens."""
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [pre_token for pre_token, _ in splitter.pre_tokenize_str(text)]
        )

    return pre_tokenize


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slice ``texts`` into chunks of about ``CHUNK_BYTES``, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    chunk_starts = np.unique(ends // CHUNK_BYTES, return_index=True)[1]
    return (texts[start:end] for start, end in pairwise([*chunk_starts, len(texts)]))


class WordCache:
    """Splits texts into words that can be tokenized independently, and caches a computed value per word.

    ``compute`` is called only for cache misses. The most recently used words are kept, up to
    ``MEMO_BYTES`` in total. If the tokenizer can merge across word boundaries, each text is treated as one word.
    """

    def __init__(
        self, tokenizer: Tokenizer, compute: Callable[[list[str]], pa.Array]
    ) -> None:
        self._compute = compute
        self._may_cut = _respects_word_boundaries(tokenizer)
        self._words = pa.array([], pa.large_string())
        self._values = compute([])

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of all words in order, and the ``len(texts) + 1`` offsets that delimit each text."""
        texts = texts.cast(pa.large_string())
        words, text_offsets = (
            _split_into_words(texts)
            if self._may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        encoded = words.dictionary_encode()
        codes = pc.index_in(self._words, encoded.dictionary)
        is_hit = codes.is_valid()
        hit_codes = codes.drop_null().to_numpy()
        is_miss = np.ones(len(encoded.dictionary), bool)
        is_miss[hit_codes] = False
        new_words = encoded.dictionary.filter(is_miss)

        words, values = (
            pa.concat_arrays(
                [cached.filter(is_hit), new, cached.filter(pc.invert(is_hit))]
            )
            for cached, new in (
                (self._words, new_words),
                (self._values, self._compute(new_words.to_pylist())),
            )
        )
        n_retained = np.searchsorted(
            np.cumsum(pc.binary_length(words).to_numpy()), MEMO_BYTES
        )
        self._words, self._values = words[:n_retained], values[:n_retained]
        index_by_code = np.empty(len(is_miss), np.int32)
        index_by_code[np.concatenate([hit_codes, np.flatnonzero(is_miss)])] = np.arange(
            len(index_by_code)
        )
        return values.take(index_by_code[encoded.indices.to_numpy()]), text_offsets


def _split_into_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of whitespace and between a letter and a period or comma, reusing the data buffer."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data_buffer = data_buffer[offsets[0] : offsets[-1]]
    data = np.frombuffer(data_buffer, np.uint8)
    offsets = offsets - offsets[0]

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(byte in byte_set for byte in range(256))),
            bool,
        )

    is_space = match_bytes(string.whitespace.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        is_space[2:] & ~is_space[1:-1] & ~match_bytes(_UNICODE_SPACE_BYTES)[:-2]
    )
    is_boundary[1:-1] |= (
        match_bytes(b".,")[1:] & match_bytes(string.ascii_letters.encode())[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), boundaries.searchsorted(offsets)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check that word splitting preserves pre-tokens on all 4-grams of sample characters and breaks no added token."""
    pre_tokenize = pre_tokenizer(tokenizer)
    sample_text = "".join(
        chain.from_iterable(
            product(["s", "É", "1", ".", "'", " ", "\n", "\xa0"], repeat=4)
        )
    )
    words, _ = _split_into_words(pa.array([sample_text], pa.large_string()))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or token.single_word or re.search(r"[\s.,]", token.content)
        for token in added_tokens
    ):
        return False
    return list(
        chain.from_iterable(map(pre_tokenize, words.to_pylist()))
    ) == pre_tokenize(sample_text)
