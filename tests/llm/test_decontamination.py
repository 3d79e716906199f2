import hashlib
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import jobs
from cohortkit.llm.decontamination import (
    WindowMatcher,
    drop_contaminated,
    find_contamination,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_words,
    load_sample_texts,
)
from tests.support import column, table

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = generate_words(30, seed=1)
SMALL_VOCAB_TEXT_STRATEGY = st.text("ab", max_size=40).map(" ".join) | st.text(
    "ab", min_size=20, max_size=60
).map(" ".join)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(texts, items, window=13):
    ngram_index = {}
    for item_id, item in items:
        words = words_of(item)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
        yield len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def test_job_matches_brute_force(spark, medium_dir):
    texts = load_sample_texts(medium_dir)
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{medium_dir}/benchmark.parquet").to_pylist()
    ]
    actual = collect_by_key(jobs.document_contamination(spark, medium_dir))
    for doc_id, (n_words, n_hit, item_ids, contaminated) in zip(
        texts, brute_force_contamination(texts.values(), items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc_id][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )
    assert any(row.contaminated for row in actual.values())


def test_single_and_multiple_automata_agree_on_edge_cases(spark):
    items = [
        (9, " ".join(PASSAGE)),
        (10, ", ".join(PASSAGE[5:20]).upper()),
        (10, "three breaks"),
        (11, "ΟΔΟΣ"),
        (12, "οδοσ"),
        (None, "word"),
        (13, None),
        (14, "?!"),
        (15, "ord"),
        (16, "line short line"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(PASSAGE[:12]),
        "\n".join(PASSAGE[3:22]),
        " ".join(PASSAGE[:13] + ["filler"] * 247),
        " ".join(PASSAGE[:13] + ["filler"] * 248),
    ]
    docs = documents(spark, texts)
    benchmark = table(spark, ITEMS_SCHEMA, items + items)
    single_automaton_rows = find_contamination(docs, benchmark).collect()
    actual = [
        (row.n_words, row.n_hit, row["items"], row.contaminated)
        for row in single_automaton_rows
    ]
    assert actual == list(brute_force_contamination(texts, items))
    assert [row.contaminated for row in single_automaton_rows[-4:]] == [
        False,
        True,
        True,
        False,
    ]
    assert (
        find_contamination(docs, benchmark, automaton_bytes=150)
        .orderBy("doc_id")
        .collect()
        == single_automaton_rows
    )


def test_matches_item_spans_regardless_of_anchor_position():
    item = generate_words(45, seed=2)
    matcher = WindowMatcher([("item", " ".join(item))], 13)
    for start in range(len(item)):
        for end in range(start, len(item) + 1):
            n_hit = matcher.scan(" ".join(["before", *item[start:end], "after"]))[1]
            assert n_hit == (end - start if end - start >= 13 else 0)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(SMALL_VOCAB_TEXT_STRATEGY, max_size=4),
    SMALL_VOCAB_TEXT_STRATEGY,
    st.integers(1, 13),
)
def test_overlapping_and_nested_matches_agree_with_brute_force(items, text, window):
    items = [(str(i), item) for i, item in enumerate(items)]
    assert (
        WindowMatcher(items, window).scan(text)[:3]
        == next(brute_force_contamination([text], items, window))[:3]
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = table(
        spark,
        "item_id string, question string, answer string",
        [("q", "what is ß?", "sharp s")],
    )
    text = "🙂 ... WHAT -- is\n\nß!  It is a  (Sharp)   S, they say."
    actual = find_contamination(
        documents(spark, [text]), benchmark, item_texts=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in actual.spans] == [
        "WHAT -- is\n\nß",
        "Sharp)   S",
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = table(
        spark,
        "text string, contaminated int, document int",
        [("a b", 1, 2), (None, 3, 4), (None, 3, 4)],
    )
    assert (
        drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [(1, "A B")])).collect()
        == [(None, 3, 4)] * 2
    )
    assert column(
        drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [])), "contaminated"
    ) == [1, 3, 3]
