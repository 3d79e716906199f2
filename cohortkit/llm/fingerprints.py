"""Merkle trees over paragraphs and sections: equal roots mean equal texts, and differing branches locate edits.

Each line is a paragraph. A section ends before a blank line or a Markdown heading. Trees are built
in the JVM and compared by digest, so a stored tree can be diffed without its original text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    sha2,
    split,
    struct,
    substring,
    transform,
)

from cohortkit.llm.columns import named, whole_text
from cohortkit.llm.workers import list_udf

DIGEST_DIGITS = 32

_SECTION_END = r"\n(?=\r?\n|#{1,6} )"


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tree`` (the text's Merkle tree) and ``fingerprint`` (its root digest) columns.

    Null text has the same fingerprint as an empty string. Any edit changes the fingerprint, regardless of
    text length. All rows are preserved, existing columns with these names are overwritten, and nothing is shuffled.
    """
    return docs.withColumn("tree", merkle_tree(text)).withColumn(
        "fingerprint", col("tree.digest")
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a Merkle tree struct: ``{digest, sections: [{digest, paragraphs: [{digest, n_chars}]}]}``."""

    def build_leaf(paragraph: Column) -> Column:
        return struct(
            _digest("text", paragraph).alias("digest"),
            F.length(paragraph).alias("n_chars"),
        )

    def build_section(section: Column) -> Column:
        return _build_parent_node("paragraphs", split(section, "\n"), build_leaf)

    return _build_parent_node(
        "sections", split(whole_text(text), _SECTION_END), build_section
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees, returning a struct of ``likeness``, ``removed`` and ``added``, or null if either is null.

    ``likeness`` is the fraction of characters across both texts that belong to shared paragraphs.
    ``removed`` and ``added`` list the paragraph ranges deleted from the old text and inserted into the new,
    as ``start`` and exclusive ``end`` code point offsets. A moved paragraph appears in both.
    """
    spans_type = "array<struct<start: long, end: long>>"
    compare_udf = list_udf(
        lambda *trees: map(_compare_tree_pair, *trees),
        f"likeness double, removed {spans_type}, added {spans_type}",
    )
    return compare_udf(named(old), named(new))


def _digest(node_type: str, content: Column) -> Column:
    """Hash content with a node type prefix (domain separation), so text cannot collide with a list of digests."""
    return substring(
        sha2(concat_ws(":", lit(node_type), content), 256), 1, DIGEST_DIGITS
    )


def _build_parent_node(
    field_name: str, parts: Column, build_child: Callable[[Column], Column]
) -> Column:
    # Wrap the children in a single-element array so they are evaluated once despite being referenced twice.
    return transform(
        array(transform(parts, build_child)),
        lambda children: struct(
            _digest(field_name, children["digest"]).alias("digest"),
            children.alias(field_name),
        ),
    )[0]


class _MerkleNode(NamedTuple):
    digest: str
    start: int
    end: int
    leaves: Sequence[_MerkleNode] = ()


def _compare_tree_pair(old: dict | None, new: dict | None) -> tuple | None:
    if old is None or new is None:
        return None
    if old["digest"] == new["digest"]:
        return 1.0, [], []
    sections = _parse_sections(old), _parse_sections(new)
    unmatched = _find_unmatched_nodes(
        *map(_opened, sections, _find_unmatched_nodes(*sections))
    )
    removed, added = map(_opened, unmatched, unmatched)
    char_deltas = Counter()
    for sign, leaves in ((-1, removed), (1, added)):
        for leaf in leaves:
            char_deltas[leaf.digest] += sign * (leaf.end - leaf.start)
    total_chars = sum(
        leaf.end - leaf.start
        for side in sections
        for node in side
        for leaf in node.leaves
    )
    return (
        1 - sum(map(abs, char_deltas.values())) / max(total_chars, 1),
        _merge_leaf_ranges(removed),
        _merge_leaf_ranges(added),
    )


def _parse_sections(tree: dict) -> list[_MerkleNode]:
    sections, offset = [], 0
    for section in tree["sections"]:
        leaves = []
        for paragraph in section["paragraphs"]:
            leaves.append(
                _MerkleNode(paragraph["digest"], offset, offset + paragraph["n_chars"])
            )
            offset = leaves[-1].end + 1
        sections.append(
            _MerkleNode(section["digest"], leaves[0].start, leaves[-1].end, leaves)
        )
    return sections


def _opened(nodes: list[_MerkleNode], chosen: list[_MerkleNode]) -> list[_MerkleNode]:
    """Return ``nodes`` with the ``chosen`` sections expanded into their paragraphs."""
    starts = {node.start for node in chosen if node.leaves}
    return [
        part
        for node in nodes
        for part in (node.leaves if node.start in starts else [node])
    ]


def _find_unmatched_nodes(
    old: list[_MerkleNode], new: list[_MerkleNode]
) -> tuple[list[_MerkleNode], list[_MerkleNode]]:
    """Align nodes by digest, preserving order, and return the unmatched nodes on each side. Runs in O(n log n)."""
    for _ in ("from the front", "from the back"):
        prefix_length = next(
            (i for i, (a, b) in enumerate(zip(old, new)) if a.digest != b.digest),
            min(len(old), len(new)),
        )
        old, new = old[prefix_length:][::-1], new[prefix_length:][::-1]

    starts_by_digest = defaultdict(list)
    for node in reversed(old):
        starts_by_digest[node.digest].append(node.start)
    # Longest increasing subsequence: track the smallest tail per length as (old start, new start, previous pair).
    tails = []
    for node in new:
        if starts_by_digest[node.digest]:
            old_start = starts_by_digest[node.digest].pop()
            length = bisect_left(tails, old_start, key=lambda pair: pair[0])
            tails[length : length + 1] = [
                (old_start, node.start, tails[length - 1] if length else None)
            ]
    old_to_new, pair = {}, tails[-1] if tails else None
    while pair:
        old_to_new[pair[0]], pair = pair[1], pair[2]
    matched_new_starts = set(old_to_new.values())
    return [node for node in old if node.start not in old_to_new], [
        node for node in new if node.start not in matched_new_starts
    ]


def _merge_leaf_ranges(leaves: list[_MerkleNode]) -> list[tuple[int, int]]:
    ranges = []
    for leaf in leaves:
        is_adjacent = ranges and ranges[-1][1] + 1 == leaf.start
        ranges.append((ranges.pop()[0] if is_adjacent else leaf.start, leaf.end))
    return ranges
