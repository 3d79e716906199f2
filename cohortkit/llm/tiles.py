"""Verify the candidate pairs of a Jaccard similarity join on executors, one bounded-size tile at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortkit.llm.components import local_connected_components
from cohortkit.llm.minhash import pairwise_jaccard, hash_ngrams
from cohortkit.llm.workers import rows_of

LINK_SCHEMA = "node long, joins long, n_links long"
_OUTPUT_BATCH_ROWS = 10_000


class TileMember(NamedTuple):
    """A node in the tile that compares blocks ``low`` and ``high`` of the group keyed by ``hub``."""

    hub: int
    low: int
    high: int
    block: int
    node: int
    anchor: int
    copies: int
    hubs: list[int]
    text: str


def verify_tiles(
    batches: Iterable[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield, per tile and linked node, its component's minimum node (``joins``) and its linked row count."""
    tiles = groupby(
        map(TileMember._make, rows_of(batches)),
        lambda member: (member.hub, member.low, member.high),
    )
    for rows in batched(
        (
            row
            for _, members in tiles
            for row in _compute_tile_links(list(members), n, threshold)
        ),
        _OUTPUT_BATCH_ROWS,
    ):
        yield pa.record_batch(list(np.array(rows).T), ["node", "joins", "n_links"])


def _compute_tile_links(
    members: list[TileMember], n: int, threshold: float
) -> list[list[int]]:
    members.sort(key=lambda member: member.node)
    left, right = _tile_candidate_pairs(members)
    if not len(left):
        return []
    is_similar = (
        pairwise_jaccard(
            [hash_ngrams(member.text, n) for member in members], left, right
        )
        >= threshold
    )
    left, right = left[is_similar], right[is_similar]
    nodes, copy_counts = np.array(
        [(member.node, member.copies) for member in members]
    ).T
    n_links = np.zeros(len(members), np.int64)
    np.add.at(n_links, left, copy_counts[right])
    np.add.at(n_links, right, copy_counts[left])
    component_ids = nodes[local_connected_components(len(members), left, right)]
    return np.column_stack([nodes, component_ids, n_links])[n_links > 0].tolist()


def _tile_candidate_pairs(members: list[TileMember]) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs across a tile's blocks whose anchors differ and whose first shared bucket has the tile's hub."""
    tile = members[0]
    hubs = np.array([member.hubs for member in members])
    blocks, anchors = np.array([(member.block, member.anchor) for member in members]).T
    low_idx = np.flatnonzero(blocks == tile.low)
    high_idx = np.flatnonzero(blocks == tile.high)
    same_hub = hubs[low_idx, None, :] == hubs[None, high_idx, :]
    is_candidate = same_hub.any(axis=2) & (
        np.take_along_axis(hubs[low_idx], same_hub.argmax(axis=2), axis=1) == tile.hub
    )
    is_candidate &= anchors[low_idx, None] != anchors[None, high_idx]
    left, right = np.nonzero(
        np.triu(is_candidate, 1) if tile.low == tile.high else is_candidate
    )
    return low_idx[left], high_idx[right]
