import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from cohortkit.operators.joins import fits_broadcast, find_hot_keys, lookup_join
from cohortkit.operators.ordering import number_rows, running_totals, top_k
from tests.support import assert_same_rows, column, table


def largest_partition_fraction(df):
    sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_top_k_breaks_ties_by_secondary_sort_key(spark):
    df = table(spark, "k string, v int", [("b", 1), ("a", 1), ("c", 0)])
    assert list(map(tuple, top_k(df, [desc("v"), "k"], 1).collect())) == [(1, "a", 1)]


@pytest.mark.parametrize("count", [0, 1, 3, 5000])
def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large, count):
    values = random.Random(0).sample(range(count), count)
    numbered = number_rows(table(spark, "x int", values), [desc("x")])
    assert sorted(map(tuple, numbered.collect())) == list(
        enumerate(reversed(range(count)), start=1)
    )


def test_running_totals_span_partitions_and_split_skewed_group(spark, as_if_large):
    sizes = {None: 700, "dominant": 6000, "lone": 1, "small": 40}
    df = table(
        spark,
        "g string, x int",
        [(group, x) for group, size in sizes.items() for x in range(size)],
    )
    totals = running_totals(df, ["g"], ["x"], ["x"])
    expected = [
        (group, x, running_total, sum(range(size)))
        for group, size in sizes.items()
        for x, running_total in enumerate(accumulate(range(size)))
    ]
    assert_same_rows(totals.collect(), expected)
    assert (
        largest_partition_fraction(totals.filter("g = 'dominant' AND running_x >= 0"))
        < 0.6
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("null_matches", [False, True])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, null_matches):
    facts = table(
        spark,
        "k string, n int",
        [(key, n) for n in range(200) for key in ("hot", "stray", None, f"k{n}")],
    )
    lookup = table(
        spark, "k string, v int", [("hot", 1), (None, 2), ("k7", 3), ("unused", 4)]
    )
    join_condition = (
        facts.k.eqNullSafe(lookup.k) if null_matches else facts.k == lookup.k
    )
    expected = facts.join(lookup, join_condition, how).drop(lookup.k)
    assert_same_rows(
        lookup_join(facts, lookup, "k", how, null_matches).collect(), expected.collect()
    )


def test_hot_key_is_detected_and_split_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    facts = spark.range(0, 2_000_000, 1, 16).selectExpr("IF(id % 10 = 0, id, -1) AS k")
    assert find_hot_keys(facts, "k") == {-1: pytest.approx(1_800_000, rel=0.05)}
    joined = lookup_join(
        facts, spark.range(-1, 100).selectExpr("id AS k", "id AS v"), "k"
    )
    assert largest_partition_fraction(joined) < 0.5


def test_broadcast_check_uses_measured_size_in_bytes(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    assert fits_broadcast(table(spark, "x string", ["short"] * 100))
    assert not fits_broadcast(table(spark, "x string", ["long" * 100] * 100))
