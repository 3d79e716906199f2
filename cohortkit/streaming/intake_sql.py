"""DuckDB SQL for the expected output of the ``intake`` jobs once all input is processed."""

from cohortkit.plans.uploads_sql import LOADED_PATIENTS

STREAM_FILE_INGEST = f"""
SELECT dataset, count(*) AS loaded, count(*) FILTER (num > 0) AS disease_cases, min(id) AS min_id, max(id) AS max_id
FROM ({LOADED_PATIENTS}) GROUP BY dataset"""
