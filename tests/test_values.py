import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array

from cohortkit.functions.columns import (
    CATEGORICAL_TYPES,
    NUMERIC_TYPES,
    get_columns_by_type,
    conform_to_schema,
    sql_double,
    sql_value,
)
from cohortkit.functions.dates import utc_day, utc_month, utc_week
from cohortkit.functions.values import Bands, band, binarize, decode, ordinal, percent
from cohortkit.registry import AGE_BANDS, PAIN_LABELS
from tests.support import column, table


def test_band_upper_bounds_are_inclusive(spark):
    scores_df = table(
        spark, "z double", [-1.2, -0.6, 0.0, 0.6, 0.61, math.inf, math.nan, None]
    )
    assert column(scores_df, band("z", AGE_BANDS)) == [
        "<45",
        "45-50",
        "51-55",
        "56-60",
        "60+",
        "60+",
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("bounds", "labels"), [((1, 2), ("a", "b")), ((2, 1), ("a", "b", "c"))]
)
def test_bands_reject_wrong_label_count_or_unsorted_bounds(bounds, labels):
    with pytest.raises(ValueError):
        Bands(bounds, labels)


def test_binarize_preserves_null_severity(spark):
    assert column(table(spark, "num int", [-1, 0, 1, 4, None]), binarize("num")) == [
        0,
        0,
        1,
        1,
        None,
    ]


def test_percentages_are_rounded_from_exact_ratio(spark):
    counts_df = table(
        spark,
        "part bigint, whole bigint",
        [(23, 160), (1, 3), (10**13, 10**13), (0, 0)],
    )
    assert column(counts_df, percent("part", "whole")) == [14.38, 33.33, 100.0, None]


def test_decode_uses_default_for_unmapped_codes(spark):
    codes_df = table(spark, "cp double", [0.0, 4.0, -1.0, None])
    assert column(codes_df, decode("cp", PAIN_LABELS)) == [
        "Asymptomatic",
        None,
        None,
        None,
    ]
    assert column(codes_df, decode("cp", PAIN_LABELS, "Other")) == [
        "Asymptomatic",
        "Other",
        "Other",
        "Other",
    ]


def test_ordinal_is_null_for_undeclared_levels(spark):
    assert column(
        table(spark, "x string", ["b", "a", "A", None]), ordinal("x", ["a", "b"])
    ) == [2, 1, None, None]


def test_sql_literals_round_trip(spark):
    strings = [
        "",
        "'; DROP TABLE patients; --",
        "\\",
        "${spark.master}",
        "\0\n",
        "\U0001f600",
    ]
    numbers = [0.1, 5e-324, -1.7976931348623157e308, math.inf]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(sql_value, strings), *map(sql_double, numbers))
            .first()
        )
        == strings + numbers
    )


def test_selects_columns_by_type(spark):
    df = table(
        spark,
        "id bigint, d decimal(4,1), f float, s string, b boolean, t timestamp",
        [],
    )
    assert get_columns_by_type(df, NUMERIC_TYPES, exclude=["id"]) == ["d", "f"]
    assert get_columns_by_type(df, CATEGORICAL_TYPES) == ["s", "b"]


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(spark):
    conformed_df = conform_to_schema(
        table(spark, "b int, other string", [(1, "x")]), "a string, b double"
    )
    assert (conformed_df.dtypes, tuple(conformed_df.first())) == (
        [("a", "string"), ("b", "double")],
        (None, 1.0),
    )


def test_date_truncation_uses_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2025, 8, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    periods = array(utc_day("t"), utc_week("t"), utc_month("t"))
    assert column(table(spark, "t timestamp", timestamps), periods) == [
        [date(2025, 8, 31), date(2025, 8, 25), date(2025, 8, 1)],
        [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)],
    ]
