"""DuckDB SQL for the expected output of the ``current_patients`` jobs once all input is processed."""

from cohortkit.plans.common_sql import LATEST_RECORDS, percent

STREAM_LATEST_ADMISSIONS = f"SELECT id, record_id, recorded_at, dataset, trestbps, chol, num FROM {LATEST_RECORDS}"

STREAM_RISK_COMBINATIONS = f"""
SELECT sex, cp, fbs, exang, count(*) AS patients, count(*) FILTER (num > 0) AS disease_cases,
       {percent("disease_cases", "count(*)")} AS likelihood
FROM {LATEST_RECORDS} WHERE num IS NOT NULL GROUP BY sex, cp, fbs, exang"""
