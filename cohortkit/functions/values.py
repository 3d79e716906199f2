"""Column expressions for cleaning, binning, labelling and comparing scalar values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    when,
)

from cohortkit.functions.columns import sql_string_array


@dataclass(frozen=True)
class Bands:
    """Labelled bins with inclusive upper bounds. The last label covers values above the last bound."""

    upper_bounds: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.upper_bounds) + 1:
            raise ValueError("Bands need one more label than bounds.")
        if list(self.upper_bounds) != sorted(set(self.upper_bounds)):
            raise ValueError("The bounds of bands must rise.")


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Build a predicate that is false for NaN or +/-infinity and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def binarize(value: Column | str, threshold: float = 0) -> Column:
    """Return 1 if the value exceeds ``threshold`` and 0 otherwise, preserving nulls."""
    return (as_column(value) > threshold).cast("int")


def band(value: Column | str, bands: Bands) -> Column:
    """Return the label of the band containing the value, or null for null or NaN."""
    value = as_column(value)
    (first_bound, first_label), *remaining_bands = zip(
        (*bands.upper_bounds, math.inf), bands.labels
    )
    label_expr = when(value <= first_bound, first_label)
    for bound, label in remaining_bands:
        label_expr = label_expr.when(value <= bound, label)
    return label_expr


def decode(
    code: Column | str, labels: Sequence[str], default: str | None = None
) -> Column:
    """Map a zero-based ``code`` to its label. Null and out-of-range codes map to ``default``."""
    return coalesce(
        get(expr(sql_string_array(labels)), as_column(code).cast("int")), lit(default)
    )


def ordinal(value: Column | str, levels: Sequence[str]) -> Column:
    """Return the value's one-based position in ``levels``, or null if it is not listed."""
    return nullif(
        array_position(expr(sql_string_array(levels)), as_column(value)), lit(0)
    ).cast("int")


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``count`` as a percentage of ``total`` to 2 decimal places, or null if ``total`` is 0.

    Rounds half up using exact integer arithmetic: 23 of 160 is 14.38, whereas doubles would give 14.37.
    """
    count = as_column(count).cast("long")
    total = as_column(total).cast("long")
    return call_function("div", count * 20_000 + total, nullif(total * 2, lit(0))) / 100


def hash_key(value: Column | str) -> Column:
    """Return an extra grouping key that makes grouping by a double about twice as fast.

    Spark's first-level aggregation hash map hashes a double by its low bits. These are all zero for
    whole numbers, which therefore collide without this key.
    """
    return F.hash(value).alias("_hash")
