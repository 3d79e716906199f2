"""Corpus self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Compute a digest of each text's n-gram set and one hash per band. Texts with the same set
   collapse into one node, so exact duplicates add no cost to later steps.
2. Shuffle the nodes by band hash. The minimum node ID in a bucket is its hub, and buckets with the
   same hub form a group, so near-duplicates that collide in many bands are only shuffled once.
3. Join the text only to nodes that belong to a group. In an oversized group, compare each node with
   the hub first. Sufficiently similar nodes are *anchored* to it and are not compared with each other.
4. Split each group into tiles of bounded size and verify the remaining pairs on their full n-gram
   sets. Each pair is assigned to the hub of the first band in which it collides, so it counts once.
   Tiles return counts and spanning trees, never individual pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from cohortkit.llm.columns import named, deduplicate_by_key, whole_text
from cohortkit.llm.components import connected_components
from cohortkit.llm.minhash import MinHashBanding, pairwise_jaccard, hash_ngrams
from cohortkit.llm.tiles import LINK_SCHEMA, TileMember, verify_tiles
from cohortkit.llm.workers import list_udf
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime import staged


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Every link is verified. A pair exactly at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. Buckets are never truncated: ``block_nodes`` and
    ``block_ngrams`` only control how much of a group a task processes at a time.

    Matching is case-insensitive. A text with fewer than ``n`` words is a single n-gram, so it only
    matches the same word sequence. Null, empty and blank texts are all duplicates of each other. Long
    texts are not truncated. Each row is a document, even if its key is null or duplicated, and other
    columns are ignored. Empty input produces an empty result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256
    block_nodes: int = 1_000
    block_ngrams: int = 1_000_000
    key: str = "doc_id"
    text: str = "text"

    @cached_property
    def banding(self) -> MinHashBanding:
        return MinHashBanding.for_recall(self.threshold, self.recall, self.max_hashes)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return the key, ``class_id`` and ``n_links`` for each row.

        ``class_id`` is the minimum key in the row's connected component, with nulls ordered first.
        ``n_links`` is the number of other rows that meet the threshold, including exact duplicates.
        """
        signatures = self._signatures(docs)
        # By the triangle inequality, nodes within half the maximum Jaccard distance of a hub all link with each other.
        nodes = self._linked_nodes(docs, signatures, anchor_at=(1 + self.threshold) / 2)
        class_ids = staged(
            nodes.groupBy("component").agg(F.min("row")["key"].alias("class_id"))
        )
        nodes = staged(
            lookup_join(nodes, class_ids, "component").select(
                "digest", "class_id", "n_links"
            )
        )
        rows = signatures.select(col("row.key").alias("key"), "digest")
        return lookup_join(rows, nodes, "digest").select(
            col("key").alias(self.key), "class_id", "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum key in each class, preserving all columns of ``docs``."""
        nodes = self._linked_nodes(
            docs, self._signatures(docs), anchor_at=self.threshold
        )
        representatives = (
            nodes.groupBy("component").agg(F.min("row").alias("row")).select("row")
        )
        rows = docs.select(self._row().alias("row"), struct("*").alias("document"))
        return (
            deduplicate_by_key(rows, "row")
            .join(representatives.hint("merge"), "row", "left_semi")
            .select("document.*")
        )

    def _row(self) -> Column:
        """Build a composite join key that identifies a row even if document keys are null or duplicated."""
        return struct(
            named(self.key).alias("key"), xxhash64(named(self.text)).alias("text_hash")
        )

    def _signatures(self, docs: DataFrame) -> DataFrame:
        banding, n = self.banding, self.n

        def compute_signature(text: str) -> tuple:
            ngrams = hash_ngrams(text, n)
            return (
                xxhash.xxh3_128_hexdigest(ngrams.tobytes()),
                len(ngrams),
                banding.band_hashes(ngrams),
            )

        signature_udf = list_udf(
            lambda texts: map(compute_signature, texts),
            "digest string, n_grams long, bands array<long>",
        )
        signatures = docs.select(
            self._row().alias("row"),
            signature_udf(whole_text(self.text)).alias("signature"),
        )
        return staged(signatures.select("row", "signature.*"))

    def _linked_nodes(
        self, docs: DataFrame, signatures: DataFrame, anchor_at: float
    ) -> DataFrame:
        """Return the ``digest``, minimum ``row``, ``component`` and ``n_links`` of each distinct n-gram set.

        Nodes with a similarity of at least ``anchor_at`` to the same hub are treated as linked.
        """
        distinct_sets = signatures.groupBy("digest", "n_grams", "bands").agg(
            F.min("row").alias("row"), count("*").alias("copies")
        )
        nodes = staged(distinct_sets.withColumn("node", monotonically_increasing_id()))
        members = self._members(docs, staged(self._candidates(nodes)), anchor_at)
        memberships = members.select("node", "anchor", "copies", "n_grams", "groups")
        verify = partial(verify_tiles, n=self.n, threshold=self.threshold)
        edges = staged(
            self._tiles(members, memberships)
            .mapInArrow(verify, LINK_SCHEMA)
            .union(_compute_anchor_links(memberships))
        )
        components = connected_components(edges.selectExpr("node AS a", "joins AS b"))
        link_counts = (
            edges.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(components, "node")
        )
        n_links_expr = "copies - 1 + coalesce(n_links, 0) AS n_links"
        linked_nodes = nodes.join(link_counts, "node", "left")
        return staged(
            linked_nodes.selectExpr(
                "digest", "row", "coalesce(component, node) AS component", n_links_expr
            )
        )

    def _candidates(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share a bucket, with their ``groups`` and ``hubs`` (one hub per band)."""
        band_entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
        buckets = band_entries.groupBy("bucket").agg(
            F.min("node").alias("hub"), count("*").alias("size")
        )
        collisions = lookup_join(
            band_entries,
            staged(buckets.filter("size > 1").drop("size")),
            "bucket",
            "inner",
        )
        hubs_by_band = collisions.groupBy("node").agg(
            map_from_entries(collect_list(struct("band", "hub"))).alias("hub_of")
        )
        return hubs_by_band.join(nodes, "node").selectExpr(
            "node",
            "row",
            "copies",
            "n_grams",
            "array_distinct(map_values(hub_of)) AS groups",
            f"transform(sequence(0, {self.banding.bands - 1}), band -> coalesce(hub_of[band], node)) AS hubs",
        )

    def _members(
        self, docs: DataFrame, candidates: DataFrame, anchor_at: float
    ) -> DataFrame:
        """Add ``text`` and ``anchor`` to each candidate. The anchor is a hub, or a unique negative ID if unanchored."""
        texts = docs.select(
            self._row().alias("row"), whole_text(self.text).alias("text")
        )
        # Deduplicate within each task before the shuffle, so that duplicate rows cannot skew the join or the tiles.
        unique_texts = deduplicate_by_key(texts, "row")
        memberships = candidates.select(
            "node", "n_grams", explode("groups").alias("hub")
        )
        oversized_groups = staged(
            memberships.groupBy("hub").agg(self._load()).filter("load > 1")
        )
        if oversized_groups.isEmpty():
            return staged(
                unique_texts.join(candidates.hint("merge"), "row").withColumn(
                    "anchor", -1 - col("node")
                )
            )

        hubs = candidates.join(oversized_groups, expr("node = hub")).selectExpr(
            "hub", "row AS hub_row", "row.text_hash"
        )
        hub_texts = lookup_join(
            texts.select("*", "row.text_hash"), staged(hubs), "text_hash", "inner"
        )
        hub_texts = (
            hub_texts.filter("row = hub_row")
            .select("hub", col("text").alias("hub_text"))
            .distinct()
        )
        primary_hubs = lookup_join(
            memberships, oversized_groups, "hub", "inner"
        ).groupBy("node")
        primary_hubs = primary_hubs.agg(
            F.max(struct("load", "hub"))["hub"].alias("hub")
        )
        with_hub = candidates.join(primary_hubs, "node", "left")
        members = lookup_join(
            unique_texts.join(with_hub.hint("merge"), "row"),
            staged(hub_texts),
            "hub",
            probe=with_hub,
        )
        is_anchored = (
            list_udf(partial(map, self._similarity), "double")("text", "hub_text")
            >= anchor_at
        )
        anchor = when(is_anchored, col("hub")).otherwise(-1 - col("node"))
        return staged(members.withColumn("anchor", anchor).drop("hub", "hub_text"))

    def _tiles(self, members: DataFrame, memberships: DataFrame) -> DataFrame:
        """Return ``TileMember`` rows, with each tile's rows contiguous within one partition.

        A group's first ``open`` blocks are paired with all of its ``blocks``. The remaining blocks hold
        the nodes of its highest-load anchor (``core``) and are paired only with the open blocks.
        """
        anchor_loads = (
            memberships.withColumn("hub", explode("groups"))
            .groupBy("hub", "anchor")
            .agg(self._load())
        )
        top_anchor = F.max(struct("load", "anchor")).alias("top")
        oversized_groups = (
            anchor_loads.groupBy("hub")
            .agg(top_anchor, F.sum("load").alias("load"))
            .filter("load > 1")
        )
        group_layouts = oversized_groups.selectExpr(
            "hub",
            "top.anchor AS core",
            "ceil(load - top.load) AS open",
            "open + ceil(top.load) AS blocks",
        )
        tile_rows = lookup_join(
            members.withColumn("hub", explode("groups")), staged(group_layouts), "hub"
        )
        tile_rows = (
            tile_rows.fillna(1, ["open", "blocks"])
            .filter("open > 0")
            .selectExpr(
                "*",
                "IF(anchor = core, open + pmod(xxhash64(node), blocks - open), pmod(xxhash64(node), open)) AS block",
                "explode(sequence(0, IF(anchor = core, open, blocks) - 1)) AS other",
            )
        )
        tile_rows = tile_rows.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        tile_keys = ["hub", "low", "high"]
        return (
            tile_rows.select(*TileMember._fields)
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys)
        )

    def _load(self) -> Column:
        """Return an aggregate expression for the fractional number of blocks that the nodes occupy."""
        block_fraction = greatest(
            lit(1 / self.block_nodes), col("n_grams") / self.block_ngrams
        )
        return F.sum(least(block_fraction, lit(1.0))).alias("load")

    def _similarity(self, text: str, other_text: str | None) -> float | None:
        if other_text is None:
            return None
        return pairwise_jaccard(
            [hash_ngrams(text, self.n), hash_ngrams(other_text, self.n)],
            np.array([0]),
            np.array([1]),
        )[0]


def _compute_anchor_links(memberships: DataFrame) -> DataFrame:
    """Derive the links between nodes that share an anchor from counts alone, in the tile output schema."""
    anchored = memberships.filter("anchor >= 0")
    totals = staged(anchored.groupBy("anchor").agg(F.sum("copies").alias("total")))
    return lookup_join(anchored, totals, "anchor").selectExpr(
        "node", "anchor AS joins", "total - copies AS n_links"
    )
