"""Multi-column histograms and kernel density estimates for distribution plots."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit

from cohortkit.functions.values import hash_key
from cohortkit.operators.distributions import (
    Distribution,
    get_value_counts,
    quantiles,
    unpivot_usable_values,
)
from cohortkit.operators.moments import Moments, moments
from cohortkit.operators.reshape import (
    lookup_slot_number,
    lookup_slot_string,
    create_slot_table,
)

MAX_BINS = 1000
CURVE_POINTS = 200

# Truncation radius in bandwidths. At this distance, a Gaussian kernel is 5e-32 of its peak.
KERNEL_RADIUS = 12
# Binning values to 1/64 of a bandwidth changes their kernel sum by under 0.5% anywhere within the radius.
CELLS_PER_BANDWIDTH = 64


def choose_bin_count(stats: Moments, interquartile_range: float) -> int:
    """Return the larger of the Sturges (1926) and Freedman-Diaconis (1981) bin counts, capped at ``MAX_BINS``."""
    bins = math.log2(stats.usable) + 1
    if interquartile_range > 0:
        bins = max(
            bins,
            (stats.maximum - stats.minimum)
            * _cube_root(stats.usable)
            / (2 * interquartile_range),
        )
    return math.ceil(min(bins, MAX_BINS))


def histograms(
    df: DataFrame,
    distributions: Mapping[str, Distribution],
    bins: int | None = None,
    standardize: bool = False,
) -> DataFrame:
    """Compute an equal-width histogram for each column in ``distributions``.

    Returns ``measure``, ``bin``, ``lo``, ``hi`` and ``rows``. Empty bins are included, and a constant
    column has a single bin. If ``bins`` is omitted, the bin count is chosen from the data. With
    ``standardize``, the bin edges are z-scores.
    """
    distributions = {
        column: distribution
        for column, distribution in distributions.items()
        if distribution.usable
    }
    stats = {
        column: distribution.moments for column, distribution in distributions.items()
    }
    if bins is None:
        quartiles = quantiles(df, distributions, [0.25, 0.75])
        bin_counts = {
            column: choose_bin_count(stats[column], q3 - q1)
            for column, (q1, q3) in quartiles.items()
        }
    else:
        bin_counts = dict.fromkeys(stats, bins)
    bin_params = {
        "bins": lookup_slot_number(
            bin_counts[column] if m.varies else 1 for column, m in stats.items()
        ).cast("int"),
        "low": lookup_slot_number(m.minimum for m in stats.values()),
        "span": lookup_slot_number(m.maximum - m.minimum for m in stats.values()),
    }
    bin_expr = "CAST(IF(span = 0, 0, least(floor((value - low) * bins / span), bins - 1)) AS INT) AS bin"
    binned_df = (
        get_value_counts(df, distributions)
        .withColumns(bin_params)
        .selectExpr("slot", bin_expr, "rows")
    )
    all_bins_df = (
        create_slot_table(df, len(stats))
        .withColumns(bin_params)
        .selectExpr("slot", "explode(sequence(0, bins - 1)) AS bin")
    )
    return (
        binned_df.unionByName(all_bins_df.withColumn("rows", lit(0)))
        .groupBy("slot", "bin")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                **bin_params,
                **_axis_scaling(stats, standardize),
                "measure": lookup_slot_string(stats),
            }
        )
        .selectExpr(
            "measure",
            "bin",
            "(low + span * bin / bins - origin) / unit AS lo",
            "(low + span * (bin + 1) / bins - origin) / unit AS hi",
            "rows",
        )
    )


def kernel_densities(
    df: DataFrame,
    distributions: Mapping[str, Distribution],
    points: int = CURVE_POINTS,
    bandwidth: float | None = None,
    standardize: bool = False,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each non-constant column in ``distributions``.

    Returns ``measure``, ``point``, ``x`` and ``density`` on an evenly spaced grid from the minimum to
    the maximum. The bandwidth is in the column's units and defaults to Scott's (1992) rule. Duplicate
    values are aggregated first, then each distinct value contributes to the points within the kernel radius.
    """
    non_constant = {
        column: dist
        for column, dist in distributions.items()
        if dist.usable and dist.moments.varies
    }
    stats = {
        column: distribution.moments for column, distribution in non_constant.items()
    }
    weighted_df = (
        get_value_counts(df, non_constant)
        .groupBy("slot", "value", hash_key("value"))
        .agg(F.sum("rows").alias("rows"))
    )
    return _sum_kernels(
        weighted_df, stats, points, _bandwidths(stats, bandwidth), standardize
    )


def approx_kernel_densities(
    df: DataFrame,
    columns: Sequence[str],
    points: int = CURVE_POINTS,
    bandwidth: float | None = None,
) -> DataFrame:
    """Approximate ``kernel_densities`` by binning values, keeping the shuffle small even if all are distinct."""
    stats = {column: m for column, m in moments(df, columns).items() if m.varies}
    bandwidth_col = _bandwidths(stats, bandwidth)
    cell = floor(
        (col("value") - lookup_slot_number(m.minimum for m in stats.values()))
        / bandwidth_col
        * CELLS_PER_BANDWIDTH
    )
    grouped_by_cell = unpivot_usable_values(df, list(stats)).groupBy(
        "slot", cell.alias("cell")
    )
    weighted_df = grouped_by_cell.agg(
        avg("value").alias("value"), F.sum("rows").alias("rows")
    )
    return _sum_kernels(weighted_df, stats, points, bandwidth_col, standardize=False)


def _bandwidths(stats: Mapping[str, Moments], bandwidth: float | None) -> Column:
    return lookup_slot_number(
        bandwidth or m.deviation * m.usable**-0.2 for m in stats.values()
    )


def _sum_kernels(
    weighted_df: DataFrame,
    stats: Mapping[str, Moments],
    points: int,
    bandwidth_col: Column,
    standardize: bool,
) -> DataFrame:
    grid_params = {
        "low": lookup_slot_number(m.minimum for m in stats.values()),
        "step": lookup_slot_number(
            (m.maximum - m.minimum) / (points - 1) for m in stats.values()
        ),
        "width": bandwidth_col,
    }
    first_point = f"CAST(ceil(greatest((value - {KERNEL_RADIUS} * width - low) / step, 0)) AS INT)"
    last_point = f"CAST(floor(least((value + {KERNEL_RADIUS} * width - low) / step, {points - 1})) AS INT)"
    kernels_df = (
        weighted_df.withColumns(grid_params)
        .selectExpr(
            "*",
            f"explode(IF({first_point} <= {last_point}, sequence({first_point}, {last_point}), NULL)) AS point",
        )
        .selectExpr(
            "slot", "point", "rows", "(low + point * step - value) / width AS distance"
        )
        .selectExpr("slot", "point", "rows * exp(-distance * distance / 2) AS height")
    )
    grid_df = create_slot_table(weighted_df, len(stats)).selectExpr(
        "slot", f"explode(sequence(0, {points - 1})) AS point"
    )
    return (
        kernels_df.unionByName(grid_df.withColumn("height", lit(0.0)))
        .groupBy("slot", "point")
        .agg(F.sum("height").alias("height"))
        .withColumns(
            {
                **grid_params,
                **_axis_scaling(stats, standardize),
                "measure": lookup_slot_string(stats),
            }
        )
        .withColumn("usable", lookup_slot_number(m.usable for m in stats.values()))
        .selectExpr(
            "measure",
            "point",
            "(low + point * step - origin) / unit AS x",
            "height * unit / (usable * width * sqrt(2 * pi())) AS density",
        )
    )


def _axis_scaling(stats: Mapping[str, Moments], standardize: bool) -> dict[str, Column]:
    """Return the offset (``origin``) and scale (``unit``) of each slot's output axis."""
    return {
        "origin": lookup_slot_number(
            m.mean if standardize else 0 for m in stats.values()
        ),
        "unit": lookup_slot_number(
            m.deviation if standardize and m.deviation else 1 for m in stats.values()
        ),
    }


def _cube_root(count: int) -> float:
    """Return the cube root, exact for perfect cubes so floating-point error cannot affect a later ``ceil``."""
    root = math.cbrt(count)
    return round(root) if round(root) ** 3 == count else root
