"""DuckDB reference queries for the jobs in ``admissions``."""

from cohortkit.plans.common_sql import (
    LATEST_RECORDS,
    MEASURES,
    PREPROCESSING_CTES,
    DEDUPLICATED_RECORDS,
    render_per_column,
    measured,
    impute_median_sql,
)

_CODED = ["sex", "cp", "fbs", "restecg", "exang", "slope"]
_KNOWN_CODE = "(SELECT code FROM dictionary WHERE column_name = '@' AND category = records.@::VARCHAR)"
_ENCODE_TEMPLATE = f"""
    CASE WHEN @ IS NULL THEN 0
    ELSE coalesce({_KNOWN_CODE}, (SELECT count(*) FROM dictionary WHERE column_name = '@')) END AS @"""
_Z_SCORE_TEMPLATE = """
    CASE WHEN (SELECT min(@) = max(@) FROM filled) THEN 0
    ELSE (@ - (SELECT avg(@) FROM filled)) / (SELECT stddev_samp(@) FROM filled) END AS @"""

PREPARE_ADMISSIONS = f"""
WITH {PREPROCESSING_CTES}
SELECT record_id, {render_per_column(_Z_SCORE_TEMPLATE, MEASURES)}, {render_per_column(_ENCODE_TEMPLATE, _CODED)},
       {render_per_column(f"(records.@ IS NOT NULL AND {_KNOWN_CODE} IS NULL)::INT", _CODED, " + ")} AS unseen
FROM (SELECT * REPLACE ({impute_median_sql("measured", MEASURES)}) FROM {measured(DEDUPLICATED_RECORDS)}) records"""

VALIDATE_ADMISSIONS = f"""
SELECT record_id, id, broken_rules = '' AS accepted, broken_rules FROM (
    SELECT *, concat_ws(',',
        CASE WHEN id IS NULL THEN 'id' END,
        CASE WHEN age <= 0 THEN 'age' END,
        CASE WHEN sex <> 'Male' AND sex <> 'Female' THEN 'sex' END,
        CASE WHEN trestbps < 0 THEN 'trestbps' END,
        CASE WHEN chol < 0 THEN 'chol' END,
        CASE WHEN ca < 0 OR ca > 3 THEN 'ca' END,
        CASE WHEN thal NOT IN ('normal', 'fixed defect', 'reversible defect') THEN 'thal' END,
        CASE WHEN num < 0 OR num > 4 THEN 'num' END) AS broken_rules
    FROM {DEDUPLICATED_RECORDS})"""

UPSERT_PATIENTS = f"""
SELECT *, NULL::BIGINT AS record_id FROM patients ANTI JOIN admissions USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (recorded_at, sent_at) FROM {LATEST_RECORDS}"""
