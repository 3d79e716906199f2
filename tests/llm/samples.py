"""Synthetic texts and helpers shared by the corpus operator tests."""

import random

import pyarrow.parquet as pq

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "word",
    "It's  two   spaces,\n\n\nthree breaks \n and a tail  ",
    "Ünïcödé ΟΔΟΣ İstanbul straße 漢字かな 🙂👍🏽",
    "loose accents: e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "wide\xa0 \N{EM SPACE} spaces\N{IDEOGRAPHIC SPACE}\n\x85 and \x1c controls\x00 here",
    "before  <|endoftext|>  after<|startoftext|>.",
    "x" * 5_000,
    "one long line of many words, " * 8_000,
    "short line.\n" * 8_000,
]


def documents(spark, texts):
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def load_sample_texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def generate_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_prose(n_words, seed):
    """Generate sentences of random words mixed with English stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice("the of and to in is was that with for".split())
            if rng.random() < 0.35
            else word
        )
        for word in generate_words(n_words, seed)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
