"""Search all factor combinations for minimal frequent profiles with a high outcome rate."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortkit.functions.columns import sql_name, sql_string_array, sql_value
from cohortkit.operators.categories import leading_levels
from cohortkit.operators.cohorts import count_outcomes
from cohortkit.runtime import checkpoint, run_concurrently


def find_minimal_profiles(
    df: DataFrame,
    factors: Sequence[str],
    outcome: Column | str,
    min_support: Fraction,
    min_rate: Fraction,
) -> DataFrame:
    """Return ``profile``, ``factors``, ``rows`` and ``cases`` for qualifying profiles with no qualifying subprofile.

    A profile fixes the values of some factors, such as "sex=Male;ca=2". It qualifies if at least
    ``min_support`` of the rows with a known outcome match it, and at least ``min_rate`` of those are
    cases. The table is scanned once to count full combinations. An infrequent value cannot be part of
    a frequent profile (the Apriori property), so each factor contributes at most ``1 / min_support``
    values and the search space is independent of the table size.
    """
    combinations = checkpoint(
        count_outcomes(df, [sql_name(factor) for factor in factors], outcome)
    )
    min_rows, frequent_values = _find_frequent_values(
        combinations, factors, min_support
    )

    # An item is the 1-based index of a factor's value among its frequent values; 0 is a wildcard.
    items = {f"item{position}": factor for position, factor in enumerate(factors)}
    item_exprs = [
        f"array_position({frequent_values[f]}, CAST({sql_name(f)} AS STRING)) AS {item}"
        for item, f in items.items()
    ]
    qualifying_df = checkpoint(
        _explode_subprofiles(
            combinations.selectExpr(*item_exprs, "rows", "cases"), items
        )
        .groupBy(*items)
        .agg(F.sum("rows").alias("rows"), F.sum("cases").alias("cases"))
        .filter(f"{' + '.join(items)} > 0 AND rows >= {min_rows}")
        .filter(f"cases * {min_rate.denominator} >= rows * {min_rate.numerator}")
    )

    label_exprs = [
        f"{sql_value(f'{f}=')} || get({frequent_values[f]}, CAST({item} - 1 AS INT))"
        for item, f in items.items()
    ]
    profiles_df = qualifying_df.selectExpr(
        "*",
        f"struct({', '.join(items)}) AS whole",
        f"concat_ws(';', {', '.join(label_exprs)}) AS profile",
        f"{' + '.join(f'CAST({item} > 0 AS INT)' for item in items)} AS factors",
    )
    # The exploded subprofiles include the profile itself, so a minimal profile has exactly one qualifying match.
    return (
        _explode_subprofiles(profiles_df, items)
        .join(qualifying_df.select(*items), list(items), "left_semi")
        .groupBy("whole", "profile", "factors", "rows", "cases")
        .count()
        .filter("count = 1")
        .drop("whole", "count")
    )


def _find_frequent_values(
    combinations: DataFrame, factors: Sequence[str], min_support: Fraction
) -> tuple[int, dict[str, str]]:
    """Return the minimum support count and, for each factor, a SQL array of the values that meet it."""
    total_rows, levels = run_concurrently(
        combinations.sparkSession,
        [
            lambda: combinations.selectExpr("coalesce(sum(rows), 0)").first()[0],
            lambda: leading_levels(
                combinations, factors, limit=math.floor(1 / min_support), weight="rows"
            ),
        ],
    )
    min_rows = math.ceil(total_rows * min_support)
    return min_rows, {
        factor: sql_string_array(
            value for value, count in stats.counts.items() if count >= min_rows
        )
        for factor, stats in levels.items()
    }


def _explode_subprofiles(profiles: DataFrame, items: Iterable[str]) -> DataFrame:
    """Explode each profile into one row per subset of its factors, setting the others to the wildcard 0."""
    for item in items:
        profiles = profiles.withColumn(
            item, expr(f"explode(IF({item} = 0, array(0L), array(0L, {item})))")
        )
    return profiles
