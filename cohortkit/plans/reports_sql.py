"""DuckDB SQL reference queries for the jobs in ``reports``."""

from cohortkit.plans.common_sql import (
    AGE_LABELS,
    GENDER,
    PAIN_LABEL,
    PREPROCESSING_CTES,
    cholesterol_band,
    percent,
)

_CASES = "sum(target)::BIGINT"
_RATE = percent("sum(target)", "count(*)")


def _mean(column: str) -> str:
    """Return SQL for the mean rounded to two decimals. Adding 0 normalises negative zero."""
    return f"round(avg({column}), 2) + 0"


RATE_BY_AGE_BAND = f"""
WITH {PREPROCESSING_CTES}
SELECT age_group, list_position({AGE_LABELS}, age_group) AS age_group_order, count(*) AS total_patients,
       {_CASES} AS disease_cases, {_RATE} AS disease_ratio_percent,
       {_mean("chol")} AS avg_cholesterol_scaled, {_mean("trestbps")} AS avg_resting_bp_scaled
FROM scaled GROUP BY age_group ORDER BY age_group_order"""

RATE_BY_CHOL_BAND = f"""
WITH {PREPROCESSING_CTES}
SELECT (row_number() OVER (ORDER BY disease_ratio_percent DESC, chol_group))::INT AS place, * FROM (
    SELECT {cholesterol_band("chol")} AS chol_group, count(*) AS total_patients, {_CASES} AS disease_cases,
           {_RATE} AS disease_ratio_percent, {_mean("age")} AS avg_scaled_age,
           {_mean("trestbps")} AS avg_resting_bp_scaled, {_mean("thalch")} AS avg_max_hr_scaled
    FROM scaled GROUP BY 1)"""

TOP_RISK_COMBINATIONS = f"""
WITH {PREPROCESSING_CTES}
SELECT (row_number() OVER (ORDER BY likelihood DESC, sex, cp, fbs, exang))::INT AS place, * FROM (
    SELECT sex, cp, fbs, exang, count(*) AS patients, {_CASES} AS disease_cases, {_RATE} AS likelihood
    FROM scaled GROUP BY ALL)
QUALIFY place <= 10"""

PREVALENCE_BY_SEX = f"""
WITH {PREPROCESSING_CTES}
SELECT sex::INT AS sex_code, {GENDER} AS gender, count(*) AS total, {_CASES} AS with_disease, {_RATE} AS percentage
FROM scaled GROUP BY sex"""

RATE_BY_PAIN_TYPE = f"""
WITH {PREPROCESSING_CTES}
SELECT (row_number() OVER (ORDER BY percent_with_disease DESC, cp_code))::INT AS place, * FROM (
    SELECT cp::INT AS cp_code, {PAIN_LABEL} AS chest_pain_type, count(*) AS total, {_CASES} AS with_disease,
           {_RATE} AS percent_with_disease
    FROM scaled GROUP BY cp)"""

PAIN_TYPE_BY_SEX = f"""
WITH {PREPROCESSING_CTES}
SELECT (row_number() OVER (ORDER BY gender, chest_pain_type NULLS FIRST, sex_code, cp_code))::INT AS place, * FROM (
    SELECT sex::INT AS sex_code, cp::INT AS cp_code, {GENDER} AS gender, {PAIN_LABEL} AS chest_pain_type,
           count(*) AS total
    FROM scaled GROUP BY sex, cp)"""

TOP_CHOLESTEROL = f"""
WITH {PREPROCESSING_CTES}
SELECT (row_number() OVER (ORDER BY chol DESC, gender))::INT AS place, *
FROM (SELECT {GENDER} AS gender, chol FROM scaled) QUALIFY place <= 10"""

MEAN_BP_BY_PAIN_TYPE = f"""
WITH {PREPROCESSING_CTES}
SELECT cp::INT AS cp_code, coalesce({PAIN_LABEL}, 'Typical Angina') AS chest_pain_type,
       {_mean("trestbps")} AS avg_resting_bp
FROM scaled GROUP BY cp"""
