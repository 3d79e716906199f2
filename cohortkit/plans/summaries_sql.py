"""DuckDB reference queries for the jobs in ``summaries``."""

from cohortkit.plans.common_sql import (
    CATEGORIES,
    CLINICAL,
    MEASURES,
    PAIN_ORDER,
    codes,
    correlation,
    kernel_density_sql,
    render_per_column,
    measured,
    percent,
    union_per_column,
)

_PATIENTS_WITHOUT_SENTINELS = measured("patients")

PATIENT_COUNT = "SELECT count(*) AS patients FROM patients"

MISSING_COUNTS = f"SELECT {render_per_column('count(*) - count(@) AS @', CLINICAL)} FROM {_PATIENTS_WITHOUT_SENTINELS}"

MISSING_PERCENTAGES = f"""
SELECT {render_per_column(percent("(count(*) - count(@))", "count(*)") + " AS @", CLINICAL)} FROM {_PATIENTS_WITHOUT_SENTINELS}"""

COMMONEST_FINDINGS = f"""
SELECT column_name, category, n AS patients FROM ({codes("patients", ["dataset", *CATEGORIES])}) WHERE code = 0"""

RECORDED_DENSITIES = kernel_density_sql(
    union_per_column(
        f"SELECT '@' AS measure, @::DOUBLE AS x FROM {_PATIENTS_WITHOUT_SENTINELS} WHERE isfinite(x)",
        MEASURES,
    )
)

AGE_PULSE_CORRELATION = f"""
SELECT count(age + thalch) AS pairs, {correlation("age", "thalch")} AS correlation FROM patients"""

RATE_BY_ECG_FINDINGS = f"""
SELECT restecg, slope, count(*) AS patients, count(num) AS diagnosed, count(*) FILTER (num > 0) AS disease_cases,
       {percent("disease_cases", "diagnosed")} AS disease_percent
FROM patients GROUP BY restecg, slope"""

SEVERE_CASES_BY_PAIN_TYPE = f"""
SELECT cp, count(*) AS patients, count(*) FILTER (num >= 3) AS severe_cases,
       {percent("severe_cases", "count(*)")} AS severe_percent
FROM patients GROUP BY cp"""

_ROUNDED_MEAN_TEMPLATE = (
    "round(avg(if(isfinite(@), @, NULL))::DECIMAL(38, 10), 2)::DOUBLE AS mean_@"
)

MEASURES_BY_SEVERITY = f"""
SELECT num, {render_per_column(_ROUNDED_MEAN_TEMPLATE, MEASURES)} FROM {_PATIENTS_WITHOUT_SENTINELS} GROUP BY num"""

CATHETER_COVERAGE = f"""
SELECT dataset, count(*) AS patients, count(ca) AS examined, {percent("count(ca)", "count(*)")} AS examined_percent
FROM patients GROUP BY dataset"""

PAIN_TYPES_IN_ORDER = f"""
SELECT cp, {PAIN_ORDER} AS cp_order, count(*) AS patients
FROM patients GROUP BY cp ORDER BY cp_order NULLS LAST, cp NULLS FIRST"""

SEVERITY_BY_SEX = (
    "SELECT sex, num, count(*) AS patients FROM patients GROUP BY sex, num"
)
