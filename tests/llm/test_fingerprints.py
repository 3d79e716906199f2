import hashlib
import random
from collections import Counter

import pytest

from cohortkit.llm.fingerprints import compare_trees, fingerprint, merkle_tree
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import column, table


def compare_text_pairs(spark, pairs):
    pairs_df = table(spark, "old string, new string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            compare_trees(merkle_tree("old"), merkle_tree("new"))
        ).collect()
    ]


def extract_spans(text, spans):
    return [text[span.start : span.end] for span in spans]


def test_merkle_root_combines_section_and_paragraph_hashes(spark):
    def digest(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest()[:32]

    sections = [["é", "b"], ["", "c"], ["## d"]]
    root = digest(
        "sections",
        *[
            digest("paragraphs", *[digest("text", line) for line in lines])
            for lines in sections
        ],
    )
    assert column(
        fingerprint(documents(spark, ["é\nb\n\nc\n## d"])), "fingerprint"
    ) == [root]


def test_merkle_roots_are_equal_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + ".",
        "\n",
        "\n\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\r\nb",
        "a\nb\n",
        "ab",
        "a\nb",
    ]
    roots = column(fingerprint(documents(spark, texts)), "fingerprint")
    assert (
        len(set(roots))
        == len({(text or "", root) for text, root in zip(texts, roots)})
        == len(texts) - 2
    )


def test_tree_diff_locates_edits(spark):
    old = "🙂 one\ntwo\n\nthree\nfour\n# five\nsix"
    cases = [
        (old, [], []),
        (old.replace("four", "4"), ["four"], ["4"]),
        (old.replace("two\n", "two\nnew\nnewer\n"), [], ["new\nnewer"]),
        (old.replace("🙂 one\n", "").replace("six", "6"), ["🙂 one", "six"], ["6"]),
        ("six\n" + old.removesuffix("\nsix"), ["six"], ["six"]),
    ]
    for diff, (new, removed, added) in zip(
        compare_text_pairs(spark, [(old, new) for new, _, _ in cases]), cases
    ):
        assert (extract_spans(old, diff.removed), extract_spans(new, diff.added)) == (
            removed,
            added,
        )


def test_locates_single_edit_among_identical_lines(spark):
    lines = ["same"] * 20_000
    new = "\n".join([*lines[:7_000], "other", *lines[7_001:]])
    (diff,) = compare_text_pairs(spark, [("\n".join(lines), new)])
    assert [tuple(span) for span in diff.removed + diff.added] == [
        (35_000, 35_004),
        (35_000, 35_005),
    ]


def test_similarity_and_edits_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(
            rng.choices(["", "a", "bb", "ccc", "# d", "éé"], k=rng.randint(1, 12))
        )
        for _ in range(400)
    ]
    pairs = [(old, new) for old, new in zip(texts, texts[1:]) if (old + new).strip()]

    def get_unchanged_lines(text, spans):
        offsets = [0, *[i + 1 for i, char in enumerate(text) if char == "\n"]]
        return [
            line
            for offset, line in zip(offsets, text.split("\n"))
            if not any(s.start <= offset <= s.end for s in spans)
        ]

    for diff, (old, new) in zip(compare_text_pairs(spark, pairs), pairs):
        common = Counter(old.split("\n")) & Counter(new.split("\n"))
        assert diff.likeness == pytest.approx(
            2 * len("".join(common.elements())) / len((old + new).replace("\n", ""))
        )
        assert get_unchanged_lines(old, diff.removed) == get_unchanged_lines(
            new, diff.added
        )
