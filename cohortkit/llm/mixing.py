"""Weighted source mixing by hash-threshold sampling, using built-in functions and without sorting documents.

Each document's key is hashed. A source contributes as many full passes as fit within its target, plus
one extra copy of each document whose hash is below the source's threshold. The threshold is found by
summing sizes per hash bucket and repeatedly splitting only the bucket where the target is reached, until
it holds one document. A larger budget only raises thresholds, so its mix is a superset of smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cohortkit.llm.columns import named, whole_text
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ordering import CUMULATIVE_FRAME, number_rows, running_totals
from cohortkit.runtime import staged

HASH_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(whole_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_sizes(
    docs: DataFrame, size: Column | str, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Materialize each row's ``key``, ``source`` and ``size``, so that planning scans the texts only once."""
    size = coalesce(named(size).cast("long"), lit(0))
    return staged(
        docs.select(
            named(key).alias("key"), named(source).alias("source"), size.alias("size")
        )
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, with sources sorted by code point and nulls last."""
    sources = staged(sizes.select("source").distinct())
    numbered = number_rows(sources, [asc_nulls_last("source")], at_most=sources.count())
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing sources.

    ``quotas`` holds ``source_size``, ``target``, ``passes`` and ``threshold`` for each ``source`` and ``budget``.
    """

    quotas: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 3,
        seed: int = 0,
    ) -> Mix:
        """Allocate each budget, a multiple of the ``document_sizes`` total, across sources by ``weights``.

        Each target is capped at ``max_passes`` times the source's size, and the excess is redistributed
        to the other sources by weight. A source's sampled size is within half a document of its target.

        Null is treated as a regular source. Sources without a positive weight or size contribute nothing.
        Rows with the same key, including null, have the same hash, so within a source they are sampled
        together and count as one document. The result does not depend on partitioning.
        """
        quotas = _allocate_targets(sizes, weights, budgets, max_passes).selectExpr(
            "*",
            "monotonically_increasing_id() AS quota",
            "CAST(rint(target) AS LONG) DIV greatest(source_size, 1) AS passes",
            "CAST(rint(target) AS LONG) % greatest(source_size, 1) AS wanted",
        )
        quotas = staged(quotas)
        hashed = sizes.filter("size > 0").select(
            "source", "size", _sampling_hash(col("key"), seed).alias("hash")
        )
        remainders = quotas.filter("wanted > 0").select("source", "quota", "wanted")
        thresholds = _thresholds(
            lookup_join(hashed, remainders, "source", "inner", null_matches=True).drop(
                "source"
            )
        )
        quotas = quotas.join(thresholds, "quota", "left").fillna(0, "threshold")
        return cls(staged(quotas.drop("quota", "wanted")), seed)

    def assign(
        self, docs: DataFrame, key: str = "doc_id", source: str = "source"
    ) -> DataFrame:
        """For each row and budget, return the row as a ``document`` struct, its quota and the ``copies`` to sample."""
        key_hash = _sampling_hash(named(key), self.seed)
        rows = docs.select(
            struct("*").alias("document"),
            named(source).alias("source"),
            key_hash.alias("hash"),
        )
        return lookup_join(
            rows, self.quotas, "source", "inner", null_matches=True
        ).selectExpr(
            "document",
            "budget",
            "source_size",
            "target",
            "passes + if(hash < threshold, 1, 0) AS copies",
        )

    def take(
        self,
        docs: DataFrame,
        budget: float = 1.0,
        key: str = "doc_id",
        source: str = "source",
    ) -> DataFrame:
        """Sample ``docs`` for one of the planned budgets, emitting each row unchanged once per assigned copy."""
        sampled = self.assign(docs, key, source).filter(
            (col("budget") == budget) & (col("copies") > 0)
        )
        return sampled.select("document", explode(sequence(lit(1), "copies"))).select(
            "document.*"
        )


def _sampling_hash(key: Column, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - HASH_BITS)


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Return the ``source_size`` and ``target`` for each ``source`` and ``budget``.

    Sources reach their cap in order of size per unit weight. For each source, assuming that all earlier
    ones are capped gives a lower bound on the allocation per unit weight. The largest bound is exact.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy(col("source").alias("weighed"))
        .agg(F.max("weight").alias("weight"))
    )
    sources = source_sizes.join(weights, expr("source <=> weighed"), "left")
    sources = staged(
        sources.selectExpr(
            "source", "source_size", "coalesce(double(weight), 0) AS weight"
        )
    )

    order = [col("source_size") / col("weight"), "source"]
    cumulative = running_totals(
        sources.filter("weight > 0"),
        [],
        order,
        ["source_size", "weight"],
        sources.count(),
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    capped_size = max_passes * expr("running_source_size - source_size")
    uncapped_weight = expr("total_weight - running_weight + weight")
    rates = cumulative.agg(
        *[
            F.max((float(budget) * total - capped_size) / uncapped_weight)
            for budget in budgets
        ]
    ).first()
    rate_by_budget = map_from_arrays(
        lit([float(budget) for budget in budgets]), lit([rate or 0.0 for rate in rates])
    )
    return sources.select(
        "*", explode(rate_by_budget).alias("budget", "rate")
    ).selectExpr(
        "source",
        "source_size",
        "budget",
        f"least(rate * weight, double({max_passes} * source_size)) AS target",
    )


def _thresholds(rows: DataFrame) -> DataFrame:
    """For each ``quota``, find the hash ``threshold`` below which the total row size is closest to ``wanted``."""
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = staged(_find_boundary_buckets(rows, shift))
        resolved.append(boundaries.filter("low = high"))
        unresolved = boundaries.filter("low < high").drop("size")
        if unresolved.isEmpty():
            break
        bucket_rows = lookup_join(
            rows.drop("wanted"), unresolved, "quota", "inner"
        ).filter("hash BETWEEN low AND high")
        rows = staged(bucket_rows.drop("low", "high"))
    return reduce(DataFrame.union, resolved).selectExpr(
        "quota", "low + if(2 * wanted >= size, 1, 0) AS threshold"
    )


def _find_boundary_buckets(rows: DataFrame, shift: int) -> DataFrame:
    """Return the bucket where each quota is reached, with its hash range, size and the amount left to sample from it."""
    histogram = rows.groupBy(
        "quota", "wanted", shiftright("hash", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("quota").orderBy("bucket").rowsBetween(*CUMULATIVE_FRAME)
    ) - col("size")
    remaining = histogram.withColumn("wanted", col("wanted") - preceding_size)
    return remaining.filter("wanted >= 0 AND wanted < size").drop("bucket")
