"""DuckDB reference queries for the jobs in ``extracts``."""

from cohortkit.plans.common_sql import (
    GENDER,
    MEASURES,
    PAIN_LABEL,
    PREPROCESSING_CTES,
    cholesterol_band,
    render_per_column,
    measured,
)

DEIDENTIFIED_PATIENTS = "SELECT * EXCLUDE (id, dataset) FROM patients"

READABLE_MEASURES = """
SELECT id, age AS age_years, trestbps AS resting_bp_mmhg, chol AS cholesterol_mg_dl, thalch AS peak_pulse,
       oldpeak AS st_depression
FROM patients"""

PATIENT_CATEGORIES = (
    "SELECT id, sex, cp, fbs, restecg, exang, slope, thal FROM patients"
)

MEASURED_PATIENTS = f"SELECT * FROM {measured('patients')}"

DIAGNOSED_PATIENTS = "SELECT * FROM patients WHERE num IS NOT NULL"

DISEASE_LABELS = "SELECT id, num, (num > 0)::INT AS target FROM patients"

PATIENT_BANDS = f"WITH {PREPROCESSING_CTES} SELECT id, age_group, {cholesterol_band('chol')} AS chol_group FROM scaled"

DECODED_PATIENTS = f"""
WITH {PREPROCESSING_CTES}
SELECT id, gender, chest_pain_type, sex, cp, sex_code, cp_code
FROM (SELECT id, {GENDER} AS gender, {PAIN_LABEL} AS chest_pain_type, sex AS sex_code, cp AS cp_code FROM scaled)
JOIN filled USING (id)"""

CHOLESTEROL_STATUS = """
SELECT id, chol, coalesce(['impossible', 'not measured', 'measured'][sign(chol) + 2], 'left empty') AS status
FROM patients"""

SPELLED_FLAGS = """
SELECT id, fbs::VARCHAR AS fbs, exang::VARCHAR AS exang, (fbs IS NULL)::INT AS fbs_missing,
       (exang IS NULL)::INT AS exang_missing
FROM patients"""

MEDIAN_FILLED_MEASURES = f"WITH {PREPROCESSING_CTES} SELECT id, {render_per_column('@', MEASURES)} FROM filled"

MODE_FILLED_TEXTS = (
    f"WITH {PREPROCESSING_CTES} SELECT id, sex, cp, restecg, slope, thal FROM filled"
)

MODE_FILLED_FLAGS = f"WITH {PREPROCESSING_CTES} SELECT id, fbs, exang FROM filled"

PATIENTS_BY_SEVERITY = "SELECT id, num, age FROM patients ORDER BY num DESC NULLS LAST, age DESC NULLS LAST, id"

FIRST_PATIENTS = "SELECT * FROM patients ORDER BY id LIMIT 5"

HIGHEST_BLOOD_PRESSURE = """
SELECT (row_number() OVER (ORDER BY trestbps DESC, id))::INT AS place, id, sex, trestbps
FROM patients WHERE trestbps <> 0 QUALIFY place <= 10"""
