"""DuckDB SQL reference queries for the jobs in ``preparing``."""

from cohortkit.plans.common_sql import (
    CATEGORIES,
    CLINICAL,
    MEASURES,
    NUMERIC_COLUMNS,
    PREPROCESSING_CTES,
    finite_or_null,
    measured,
    percent,
    union_per_column,
)

_COUNTS = f"""
    SELECT '@' AS column_name, count(*) AS total_rows, count(*) - count(@) AS missing_count
    FROM {measured("patients")}"""

MISSING_VALUE_PROFILE = f"""
SELECT *, {percent("missing_count", "total_rows")} AS missing_percent, 2 * missing_count <= total_rows AS kept
FROM ({union_per_column(_COUNTS, CLINICAL)})"""

CLEAN_PATIENTS = f"WITH {PREPROCESSING_CTES} SELECT * FROM cleaned"

PREPARE_PATIENTS = f"WITH {PREPROCESSING_CTES} SELECT * FROM prepared"

VIEW_PREVIEW = f"{PREPARE_PATIENTS} ORDER BY id LIMIT 5"

_FILL = f"SELECT '@' AS column_name, quantile_disc({finite_or_null('@')}, 0.5)::DOUBLE AS fill_number FROM measured"
_SCALE = """
    SELECT '@' AS column_name, avg(@) AS mean, CASE WHEN min(@) = max(@) THEN 0 ELSE stddev_samp(@) END AS deviation
    FROM filled"""

FIT_PREPARATION_STATE = f"""
WITH {PREPROCESSING_CTES},
numbers AS (SELECT * FROM ({union_per_column(_FILL, NUMERIC_COLUMNS)}) LEFT JOIN ({union_per_column(_SCALE, MEASURES)}) USING (column_name)),
texts AS (
    SELECT column_name, coalesce(list(category ORDER BY code) FILTER (code NOT NULL), []) AS categories
    FROM (SELECT unnest({CATEGORIES}) AS column_name) LEFT JOIN dictionary USING (column_name) GROUP BY 1),
learned AS (SELECT *, true AS kept FROM (FROM numbers UNION ALL BY NAME FROM texts))
SELECT column_name, kept, fill_number, mean, deviation, categories[1] AS fill_text, categories
FROM ({MISSING_VALUE_PROFILE}) LEFT JOIN learned USING (column_name, kept)"""

PUBLISH_PREPARED_TABLE = f"""
WITH {PREPROCESSING_CTES}
SELECT age_group, count(*) AS patients, sum(target)::BIGINT AS disease_cases, min(id) AS min_id, max(id) AS max_id,
       avg(age) AS mean_age_scaled
FROM prepared GROUP BY age_group"""
