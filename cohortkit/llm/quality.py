"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Labels are per document, so each training line inherits its document's label. Every fourth document
is concatenated with the previous one to give the CRF examples of transitions between good and bad text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, size, xxhash64

from cohortkit.llm.chain_crf import ChainCrf
from cohortkit.llm.columns import named, whole_text, with_struct_fields
from cohortkit.llm.line_features import (
    N_COUNTS,
    line_counts,
    compute_line_features,
    with_neighbor_features,
)
from cohortkit.llm.workers import list_udf
from cohortkit.runtime import create_small_dataframe, staged

QUALITY_THRESHOLD = 0.5
SPLICE_INTERVAL = 4
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class QualityModel:
    field: ChainCrf
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 5_000,
        max_lines: int = 200_000,
        penalty: float = 0.01,
        iterations: int = 100,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> QualityModel:
        """Train on documents labeled 1 (good) or 0 (bad) in ``labels``, ignoring null and other labels.

        The CRF is fitted in a single process on a bounded sample: the ``max_documents`` labeled keys
        with the lowest hashes, limited to those whose full texts fit within ``max_lines`` in total. Only
        per-line counts are collected, and the texts are not shuffled. A key with both labels is treated
        as bad, and null keys never match. With no labeled lines, every non-blank text scores 0.5.
        """
        texts = docs.select(named(key).alias("key"), whole_text(text).alias("text"))
        doc_labels = labels.select(
            named(key).alias("key"), named(label).cast("int").alias("label")
        )
        sample = _sample_training_documents(
            texts, doc_labels.filter("label IN (0, 1)"), max_documents, max_lines
        )
        counts = sample["counts"].combine_chunks()
        lengths = counts.value_lengths().to_numpy()
        features = compute_line_features(
            counts.flatten().flatten().to_numpy().reshape(-1, N_COUNTS)
        )
        line_labels = np.repeat(sample["label"].to_numpy(), lengths)

        means = features.sum(axis=0) / max(len(features), 1)
        stddevs = np.sqrt(
            ((features - means) ** 2).sum(axis=0) / max(len(features), 1)
        ).clip(_MIN_STDDEV)
        chain_lengths = np.add.reduceat(
            lengths, np.flatnonzero(np.arange(len(lengths)) % SPLICE_INTERVAL != 1)
        )
        design_matrix = with_neighbor_features(
            (features - means) / stddevs, chain_lengths
        )
        return cls(
            ChainCrf.fit(
                design_matrix, line_labels, chain_lengths, penalty, iterations
            ),
            means,
            stddevs,
        )

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``line_scores`` and ``score`` columns, computed from the text only.

        ``line_scores`` holds each line's probability of being good, or null for a blank line. ``score``
        is their mean weighted by trimmed line length, or 0 for null, empty or blank text. Long texts
        are not truncated. Preserves all rows, overwrites existing columns with these names, and does
        not shuffle.
        """
        return with_struct_fields(docs, self._judged(text))

    def keep_good(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter to rows that score at least 0.5, leaving their columns unchanged."""
        return docs.filter(self._judged(text)["score"] >= QUALITY_THRESHOLD)

    def _judged(self, text: str) -> Column:
        return list_udf(self._judge, "score double, line_scores array<float>")(
            whole_text(text)
        )

    def _judge(self, texts: list[str]) -> Iterator[tuple[float, list[float | None]]]:
        counts_by_text = [_counts_per_line(text) for text in texts]
        counts = np.array(
            [line for lines in counts_by_text for line in lines], np.int64
        ).reshape(-1, N_COUNTS)
        lengths = np.array([len(lines) for lines in counts_by_text])
        design_matrix = with_neighbor_features(
            (compute_line_features(counts) - self.means) / self.deviations, lengths
        )
        marginals = self.field.marginals(design_matrix, lengths)
        text_ids = np.repeat(np.arange(len(texts)), lengths)
        good_chars, total_chars = (
            np.bincount(text_ids, weight * counts[:, 0], len(texts))
            for weight in (marginals, 1.0)
        )
        line_scores = iter(marginals.tolist())
        for text, score in zip(
            texts, (good_chars / total_chars.clip(1)).clip(0, 1).tolist()
        ):
            yield score, [
                next(line_scores) if line.strip() else None for line in text.split("\n")
            ]


def _counts_per_line(text: str) -> list[tuple[int, ...]]:
    return [line_counts(line) for line in text.split("\n") if line.strip()]


def _sample_training_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect the ``label`` and ``counts`` of the sampled documents, in an order independent of partitioning."""
    labeled_keys = (
        labels.groupBy("key")
        .agg(F.min("label").alias("label"))
        .join(texts.select("key"), "key", "left_semi")
    )
    sampled_keys = (
        labeled_keys.withColumn("draw", xxhash64("key"))
        .orderBy("draw")
        .limit(max_documents)
    )
    counts_udf = list_udf(
        lambda values: map(_counts_per_line, values), "array<array<int>>"
    )
    doc_counts = staged(
        texts.join(broadcast(sampled_keys), "key").select(
            "draw", "label", counts_udf("text").alias("counts")
        )
    )

    selected_hashes = []
    for key_hash, n_lines in sorted(
        doc_counts.groupBy("draw").agg(F.sum(size("counts"))).collect()
    ):
        if n_lines <= max_lines:
            selected_hashes.append((key_hash,))
            max_lines -= n_lines
    selected_df = broadcast(
        create_small_dataframe(texts.sparkSession, selected_hashes, "draw long")
    )
    sample = (
        doc_counts.filter("size(counts) > 0")
        .join(selected_df, "draw")
        .withColumn("tie", xxhash64("counts"))
    )
    return sample.toArrow().sort_by([("draw", "ascending"), ("tie", "ascending")])
