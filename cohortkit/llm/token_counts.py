"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cohortkit.llm.columns import whole_text
from cohortkit.llm.vocabulary import (
    WordCache,
    chunks,
    load_tokenizer,
    pre_tokenizer,
    read_vocabulary,
)
from cohortkit.llm.workers import WorkerSingleton, array_udf


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: the text's token count under the ``tokenizers`` library, without adding special tokens.

    A special token within the text counts as one. Null or empty text has zero tokens, and long text is never
    truncated. All rows are preserved, an existing ``n_tokens`` column is overwritten, and no shuffle is required.
    """
    definition = read_vocabulary(tokenizer_file)
    counter = WorkerSingleton(
        docs.sparkSession,
        TokenCounter,
        definition,
        find_single_token_strings(load_tokenizer(definition)),
    )
    count_udf = array_udf(lambda texts: map(counter.get().count, chunks(texts)), "long")
    return docs.withColumn("n_tokens", count_udf(whole_text(text)))


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode as a single token, verified by tokenizing each one.

    Vocabulary membership is not enough, since an earlier merge can prevent a later one.
    """
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    strings = {
        token.removesuffix(suffix)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(string for string in strings if len(model.tokenize(string)) == 1)


class TokenCounter:
    """Counts each pre-token in ``whole`` as one token and runs BPE merges only on the rest."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        tokenizer = load_tokenizer(definition)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenize = pre_tokenizer(tokenizer)
        tokenize = tokenizer.model.tokenize

        def count_word_tokens(word: str) -> int:
            if any(map(word.__contains__, added_tokens)):
                return len(tokenizer.encode(word, add_special_tokens=False))
            return sum(
                1 if pre_token in whole else len(tokenize(pre_token))
                for pre_token in pre_tokenize(word)
            )

        self._memo = WordCache(
            tokenizer, lambda words: pa.array(map(count_word_tokens, words), pa.int64())
        )

    def count(self, texts: pa.Array) -> pa.Array:
        counts, text_offsets = self._memo.look_up(texts)
        return pa.array(
            np.diff(
                np.cumulative_sum(counts.to_numpy(), include_initial=True)[text_offsets]
            )
        )
