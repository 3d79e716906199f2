"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
import string

import pytest

from cohortkit.llm import jobs
from cohortkit.llm.secret_scan import SecretScanner
from cohortkit.llm.vocabulary import read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    load_sample_texts,
)

AWKWARD = [
    "🙂 PassWord : 'abcdef' api_key=\"12345\" apikey=123456 token=token=abcdefgh",
    "secret=token: abcdefgh to\N{KELVIN SIGN}en=abcdefgh",
    f"AKIA{'A' * 15} xAKIA{'B1' * 8}z AKIAAKIA{'C' * 12} akia{'D' * 20}",
    f"{'a' * 23} {'0f' * 12}G{'e' * 30} token={'ab12' * 8}",
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(
        read_vocabulary(jobs.SECRET_SCAN_RANKS_FILE),
        max_chars_per_token=2.0,
        min_chars=20,
    )


def find_spans_by_pattern(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_document_secrets_matches_regex_reference(spark, small_dir, tmp_path):
    texts = [
        *AWKWARD,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + "passwd=hunter22",
        *load_sample_texts(small_dir).values(),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_key(jobs.document_secrets(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row, expected = actual[doc_id], find_spans_by_pattern(text or "")
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
    assert not any(
        "random" in actual[doc_id].spans for doc_id in range(len(AWKWARD), len(texts))
    )


@pytest.mark.parametrize("symbols", ["", "+/", "_-"])
def test_detects_random_keys_without_known_pattern(scanner, symbols):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits + symbols
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(500)]
    detected = [
        scanner.scan(f"é use {key} now") == [("random", 6, 6 + len(key))]
        for key in keys
    ]
    assert sum(detected) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "123e4567-e89b-12d3-a456-426614174000",
        "/orders/123E4567-E89B-12D3-A456-426614174000/items",
        hashlib.sha256(b"file").hexdigest().upper(),
        "sha384-Zq3xV9kPw7LmT2rB8nYc4HdJ6fGs1uAe5oKi0XvN",
        "checksum: Zq3xV9kPw7LmT2rB8nYc4HdJ6fGs1uAe",
        "data:image/png;base64,Zq3xV9kPw7LmT2rB8nYc4HdJ6fGs1uAe==",
        "getXmlHttpRequestFactoryBean2",
        "x86_64-w64-mingw32-gcc-v12_2",
        "41908237465019283746501",
        "Donaudampfschifffahrtsgesellschaft",
    ],
)
def test_digests_and_identifiers_are_not_flagged(scanner, harmless):
    assert scanner.scan(f"see {harmless} here") == []


def test_random_value_matching_known_pattern_is_reported_once(scanner):
    assert scanner.scan("token = Zq3xV9kPw7LmT2rB8nYc4HdJ") == [("assign", 0, 32)]


def test_very_long_random_string_is_reported_as_one_span(scanner):
    assert scanner.scan(
        "".join(random.Random(1).choices(string.ascii_letters, k=10**6))
    ) == [("random", 0, 10**6)]
