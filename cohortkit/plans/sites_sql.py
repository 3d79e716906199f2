"""DuckDB reference queries for the jobs in ``sites``."""

from cohortkit.plans.common_sql import (
    CLINICAL,
    MEASURES,
    codes,
    correlation,
    render_per_column,
    finite_or_null,
    measured,
    percent,
    union_per_column,
)

_PATIENTS_WITHOUT_SENTINELS = measured("patients")

OUTCOME_RATE_BY_SITE = f"""
SELECT dataset, count(*) AS patients, count(num) AS diagnosed, count(*) FILTER (num > 0) AS disease_cases,
       {percent("disease_cases", "diagnosed")} AS disease_percent,
       avg(age) AS mean_age, avg(trestbps) AS mean_trestbps, avg(chol) AS mean_chol
FROM {_PATIENTS_WITHOUT_SENTINELS} GROUP BY dataset"""

ADJUSTED_SITE_RATES = """
SELECT dataset, count(*) AS patients, count(*) FILTER (num > 0) AS disease_cases, sum(rate) AS expected_cases,
       disease_cases / nullif(expected_cases, 0) AS case_ratio
FROM (SELECT *, avg((num > 0)::INT) OVER (PARTITION BY age, sex) AS rate FROM patients WHERE num IS NOT NULL)
GROUP BY dataset"""

_NULL_COUNTS_TEMPLATE = f"""
    SELECT dataset, '@' AS column_name, count(*) AS patients, count(*) - count(@) AS missing_count
    FROM {_PATIENTS_WITHOUT_SENTINELS} GROUP BY dataset"""

SITE_MISSING_PROFILE = f"""
SELECT *, {percent("missing_count", "patients")} AS missing_percent, 2 * missing_count > patients AS too_sparse
FROM ({union_per_column(_NULL_COUNTS_TEMPLATE, CLINICAL)})"""

_SITE_IMPUTE_TEMPLATE = "coalesce(@, quantile_disc(@, 0.5) OVER (PARTITION BY dataset), quantile_disc(@, 0.5) OVER ()) AS @"

IMPUTE_BY_SITE = f"""
SELECT id, dataset, {render_per_column(_SITE_IMPUTE_TEMPLATE, MEASURES)}, {render_per_column("(usable.@ IS NULL)::INT", MEASURES, " + ")} AS gaps
FROM (SELECT id, dataset, {render_per_column(finite_or_null("@") + " AS @", MEASURES)} FROM {_PATIENTS_WITHOUT_SENTINELS}) usable"""

_MEASURE_VALUES_TEMPLATE = f"SELECT dataset, '@' AS measure, {finite_or_null('@::DOUBLE')} AS x, num FROM {_PATIENTS_WITHOUT_SENTINELS}"

SITE_OUTCOME_CORRELATIONS = f"""
SELECT dataset, measure, count(x + num) AS pairs, round({correlation("x", "num")}, 6) + 0 AS correlation
FROM ({union_per_column(_MEASURE_VALUES_TEMPLATE, MEASURES)}) GROUP BY dataset, measure"""

TOP_CHOLESTEROL_BY_SITE = """
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY chol DESC, id))::INT AS place, id, sex, chol
FROM patients WHERE chol <> 0 QUALIFY place <= 10"""

_CATEGORY_COUNTS_TEMPLATE = "SELECT dataset, '@' AS column_name, @ AS category, count(*) AS patients FROM patients GROUP BY ALL"

SITE_CODE_AUDIT = f"""
SELECT dataset, column_name, category, patients,
       (row_number() OVER (PARTITION BY dataset, column_name ORDER BY patients DESC, category) - 1)::INT AS site_code,
       code::INT AS overall_code, site_code <> overall_code AS differs
FROM ({union_per_column(_CATEGORY_COUNTS_TEMPLATE, ["sex", "cp"])}) JOIN ({codes("patients", ["sex", "cp"])}) USING (column_name, category)"""
