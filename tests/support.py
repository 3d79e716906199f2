"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

import math
import os

import duckdb
import numpy as np
import pyarrow as pa

from cohortkit.runtime import create_small_dataframe

TABLES = [
    "patients",
    "upload_lines",
    "admissions",
    "lab_panels",
    "screenings",
    "documents",
]


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def read_csv_files(data_dir):
    """Return the contents of each uploaded CSV file, keyed by file name."""
    uploads = run_sql(
        data_dir,
        "SELECT file_id, list(line ORDER BY line_no) FROM upload_lines GROUP BY 1 ORDER BY 1",
    )
    return {
        f"{file_id}.csv": "\n".join(lines) + "\n" for file_id, lines in _rows(uploads)
    }


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that the schema and rows match the SQL result, allowing for rounding error from summation order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(_rows(actual), _rows(expected), ordered)


def assert_same_rows(actual, expected, ordered=False):
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            tuple(actual_row), tuple(expected_row)
        ), f"{actual_row} is not {expected_row}"


def table(spark, schema, rows):
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    return create_small_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def column(df, name):
    return df.select(name).toArrow().column(0).to_pylist()


def pairwise_auc(scores, positive):
    """Return the fraction of positive-negative pairs where the positive scores higher, counting ties as 0.5."""
    scores, positive = np.asarray(scores, float), np.asarray(positive, bool)
    return float(
        np.mean(
            [
                np.mean(np.sign(score - scores[~positive]) + 1) / 2
                for score in scores[positive]
            ]
        )
    )


def fit_newton_logistic(features, outcome, penalty=0.0):
    """Fit a logistic regression with Newton's method and return the coefficients (intercept last) and mean log loss."""
    design = np.column_stack([features, np.ones(len(outcome))])
    outcome = np.asarray(outcome, float)
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T @ (
            design * (probability * (1 - probability))[:, None]
        ) + penalty * np.eye(design.shape[1])
        coefficients -= (
            np.linalg.solve(
                hessian, design.T @ (probability - outcome) + penalty * coefficients
            )
            / 2
        )
    margin = design @ coefficients
    return coefficients, float(np.mean(np.logaddexp(0, margin) - outcome * margin))


def _rows(table):
    return list(zip(*(values.to_pylist() for values in table.columns)))


def _normalize_type(data_type):
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row):
    """Build a sort key with exact values first, so that floating-point noise cannot change the row order."""
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact, [
        f"{round(value, 6) + 0.0}" for value in row if isinstance(value, float)
    ]


def _is_close(found, wanted):
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
