"""Check token counts and token files against the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortkit.llm import jobs
from cohortkit.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from cohortkit.llm.token_files import (
    TokenEncoder,
    SequenceFile,
    read_token_files,
    write_token_files,
)
from cohortkit.llm.vocabulary import chunks, load_tokenizer, read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    load_sample_texts,
)
from tests.support import column, table

CHARACTERS = "aB7é.,'!<\n\t \xa0\x85\x1c\N{EM SPACE}\N{COMBINING ACUTE ACCENT}Σ漢"
FRAGMENTS = [*CHARACTERS, "'s", "  ", "the", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=5,
)


def reference_token_ids(file, texts):
    tokenizer = load_tokenizer(read_vocabulary(file))
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(
    scope="module", params=[jobs.COUNTING_TOKENIZER, jobs.TRAINING_TOKENIZER]
)
def tools(request):
    definition = read_vocabulary(request.param)
    tokenizer = load_tokenizer(definition)
    return (
        tokenizer,
        TokenCounter(definition, find_single_token_strings(tokenizer)),
        TokenEncoder(definition, 1),
    )


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_per_word_tokenization_matches_reference(tools, texts):
    tokenizer, counter, encoder = tools
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == [len(ids) for ids in expected]
    assert [
        np.frombuffer(ids, np.uint16).tolist()[:-1]
        for ids in encoder.encode(pa.array(texts))
    ] == expected


def test_full_cache_and_small_chunks_do_not_affect_counts(
    tools, small_dir, monkeypatch
):
    tokenizer, counter, _ = tools
    monkeypatch.setattr("cohortkit.llm.vocabulary.MEMO_BYTES", 500)
    monkeypatch.setattr("cohortkit.llm.vocabulary.CHUNK_BYTES", 4_000)
    texts = list(load_sample_texts(small_dir).values())[:40]
    actual = [
        count
        for chunk in chunks(pa.array(texts))
        for count in counter.count(chunk).to_pylist()
    ]
    assert actual == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert find_single_token_strings(tokenizer) == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(tokenizer.to_str(), find_single_token_strings(tokenizer)).count(
        pa.array(["abc bc"])
    ).to_pylist() == [3]


def test_text_is_not_split_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    assert TokenCounter(tokenizer.to_str(), find_single_token_strings(tokenizer)).count(
        pa.array(["aa a a"])
    ).to_pylist() == [4]


def test_edge_case_token_counts_match_reference(spark):
    counted = count_tokens(documents(spark, EDGE_CASE_TEXTS), jobs.COUNTING_TOKENIZER)
    assert column(counted, "n_tokens") == [
        len(ids)
        for ids in reference_token_ids(jobs.COUNTING_TOKENIZER, EDGE_CASE_TEXTS)
    ]


def test_document_token_counts_match_reference(spark, small_dir):
    texts = load_sample_texts(small_dir)
    expected = {
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(
            texts.items(), reference_token_ids(jobs.COUNTING_TOKENIZER, texts.values())
        )
    }
    assert (
        set(map(tuple, jobs.document_token_counts(spark, small_dir).collect()))
        == expected
    )


def test_document_token_files_match_reference(spark, small_dir, as_if_large):
    doc_ids, texts = zip(*sorted(load_sample_texts(small_dir).items()))
    ids = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(jobs.TRAINING_TOKENIZER, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(
        map(tuple, jobs.document_token_files(spark, small_dir).collect())
    ) == list(expected)


def test_files_store_fixed_length_masked_sequences_with_zero_copy_reads(
    spark, tmp_path
):
    folder = tmp_path / "token files"
    docs = documents(spark, EDGE_CASE_TEXTS).repartition(3)
    manifest = write_token_files(
        docs,
        str(folder),
        jobs.TRAINING_TOKENIZER,
        1,
        sequence_length=16,
        file_tokens=20_000,
    )
    stream = []
    for entry in manifest.orderBy("start").collect():
        schema = pa.ipc.open_stream(folder / entry.file).schema
        assert schema.types[:2] == [pa.list_(pa.uint16(), 16), pa.list_(pa.bool_(), 16)]
        allocated = pa.total_allocated_bytes()
        file = SequenceFile(str(folder / entry.file))
        sequences = [file[index] for index in reversed(range(len(file)))][::-1]
        assert (
            pa.total_allocated_bytes() <= allocated
            and not sequences[0][0].flags.writeable
        )
        assert (entry.start, entry.n_sequences) == (len(stream), len(sequences))
        assert all(mask.true_count == 16 for _, mask in sequences[:-1])
        stream += [token for ids, mask in sequences for token in ids[mask.to_pylist()]]
    assert manifest.count() > 1
    assert stream == [
        token
        for ids in reference_token_ids(jobs.TRAINING_TOKENIZER, EDGE_CASE_TEXTS)
        for token in [*ids, 1]
    ]


def test_handles_null_and_duplicate_keys_uint32_ids_and_orphan_files(spark, tmp_path):
    rows = [
        (2, "a", "mine"),
        (None, "a b", "mine"),
        (2, "a", "mine"),
        (-5, None, "mine"),
    ]
    docs = table(spark, "doc_id long, text string, origin string", rows)
    write_token_files(docs, str(tmp_path), jobs.TRAINING_TOKENIZER, end_id=70_000)
    (tmp_path / "part-of-a-lost-task.arrows").write_bytes(b"half written")
    actual = collect_by_key(read_token_files(spark, str(tmp_path)), "start")
    assert {start: row.doc_id for start, row in actual.items()} == {
        0: None,
        3: -5,
        4: 2,
        6: 2,
    }
    assert np.frombuffer(actual[3].ids, "<u4").tolist() == [70_000]


def test_empty_table_writes_no_token_files(spark, tmp_path):
    assert jobs.export_tokens(documents(spark, []), str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("*.arrows"))
