"""DuckDB reference queries for the jobs in ``exploration``."""

from cohortkit.plans.common_sql import (
    AGE_LABELS,
    CHOLESTEROL_LABELS,
    CLINICAL,
    MEASURES,
    PAIN_ORDER,
    PREPROCESSING_CTES,
    age_band,
    cholesterol_band,
    kernel_density_sql,
    render_per_column,
    histograms,
    percent,
    union_per_column,
)
from cohortkit.plans.preparing_sql import MISSING_VALUE_PROFILE

_FACTORS = ["sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal"]

MEASURE_HISTOGRAMS = f"""
WITH {PREPROCESSING_CTES}
SELECT measure, bin, coalesce((lo - mean) / deviation, 0) AS lo, coalesce((hi - mean) / deviation, 0) AS hi,
       found AS patients
FROM ({histograms(union_per_column("SELECT '@' AS measure, @::DOUBLE AS x FROM filled WHERE @ NOT NULL", MEASURES))})"""

MEASURE_DENSITIES = f"""
WITH {PREPROCESSING_CTES}
SELECT measure, point, x, CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density
FROM ({kernel_density_sql(union_per_column("SELECT '@' AS measure, @ AS x FROM scaled WHERE @ NOT NULL", MEASURES))})"""

CORRELATION_MATRIX = f"""
WITH {PREPROCESSING_CTES},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM scaled),
cells AS ({union_per_column("SELECT row_no, '@' AS column_name, @::DOUBLE AS x FROM numbered", CLINICAL)}),
kept AS (SELECT list(column_name) AS names FROM ({MISSING_VALUE_PROFILE}) WHERE kept)
SELECT column_a, column_b, correlation
FROM (SELECT column_a, unnest(names) AS column_b FROM (SELECT unnest(names) AS column_a, names FROM kept))
LEFT JOIN (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (row_no) GROUP BY ALL
) USING (column_a, column_b)"""


def _band_ranges_sql(measure: str, band_expr: str, labels: str) -> str:
    return f"""
        SELECT '{measure}' AS measure, {band_expr} AS band, list_position({labels}, band) AS band_order,
               min(filled.{measure}) AS lowest, max(filled.{measure}) AS highest, count(*) AS patients,
               count(*) - count(measured.{measure}) AS imputed
        FROM scaled JOIN filled USING (id) JOIN measured USING (id)
        WHERE filled.{measure} IS NOT NULL GROUP BY band"""


BAND_RANGES = f"""
WITH {PREPROCESSING_CTES}
{_band_ranges_sql("age", age_band("scaled.age"), AGE_LABELS)}
UNION ALL
{_band_ranges_sql("chol", cholesterol_band("scaled.chol"), CHOLESTEROL_LABELS)}"""

_LEVELS = """
    SELECT '@' AS factor, @::VARCHAR AS category, count(*) AS patients, count(*) FILTER (num > 0) AS disease_cases
    FROM patients WHERE num IS NOT NULL GROUP BY 2"""

OUTCOME_RATE_BY_FACTOR = f"""
SELECT *, {percent("disease_cases", "patients")} AS disease_percent,
       (disease_cases / patients)
       / (nullif(sum(disease_cases) OVER factors - disease_cases, 0) / (sum(patients) OVER factors - patients))
       AS relative_risk
FROM ({union_per_column(_LEVELS, _FACTORS)}) WINDOW factors AS (PARTITION BY factor)"""

HIGH_RISK_PROFILES = f"""
WITH diagnosed AS (SELECT * FROM patients WHERE num IS NOT NULL),
qualifying AS (
    SELECT list_filter([{render_per_column("'@=' || @", _FACTORS)}], lambda item: item IS NOT NULL) AS items,
           count(*) AS patients, count(*) FILTER (num > 0) AS disease_cases
    FROM diagnosed GROUP BY CUBE ({render_per_column("@", _FACTORS)})
    HAVING {render_per_column("(grouping(@) = 1 OR @ IS NOT NULL)", _FACTORS, " AND ")} AND len(items) > 0
       AND 200 * count(*) >= (SELECT count(*) FROM diagnosed) AND 5 * disease_cases >= 4 * count(*))
SELECT array_to_string(items, ';') AS profile, len(items)::INT AS factors, patients, disease_cases,
       {percent("disease_cases", "patients")} AS disease_percent
FROM qualifying whole
WHERE NOT EXISTS (
    FROM qualifying part WHERE len(part.items) < len(whole.items) AND list_has_all(whole.items, part.items))"""

SORTED_PATIENT_LIST = f"""
SELECT row_number() OVER (ORDER BY cp_order NULLS LAST, chol DESC NULLS LAST, id) AS place, *
FROM (SELECT id, cp, {PAIN_ORDER} AS cp_order, chol FROM patients)"""
