"""DuckDB reference queries for the jobs in ``uploads``."""

_COLUMN_NAMES = "id age sex dataset cp trestbps chol fbs restecg thalch exang oldpeak slope ca thal num".split()
_COLUMN_TYPES = "bigint int string string string int int boolean string int boolean double string int string int".split()

_PARSING_CTES = f"""
    shaped AS (
        SELECT file_id, line_no, regexp_extract_all(',' || line, ',("[^"]*"|[^",]*)', 1) AS raw FROM upload_lines
        WHERE line_no <> 1 AND regexp_full_match(',' || line, '(,("[^"]*"|[^",]*)){{16}}')),
    texts AS (
        SELECT file_id, line_no, unnest(range(1, 17)) AS field_no, nullif(trim(unnest(raw), '"'), '') AS field
        FROM shaped),
    fields AS (
        SELECT *, regexp_full_match(field, '[+-]?[0-9]+') AS is_whole,
               is_whole AND try_cast(field AS INT) IS NOT NULL AS fits_int,
               is_whole AND try_cast(field AS BIGINT) IS NOT NULL AS fits_bigint,
               regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS fits_double,
               lower(field) IN ('true', 'false') AS fits_boolean
        FROM texts),
    judged AS (
        SELECT file_id, line_no, list(field ORDER BY field_no) AS found,
               bool_and(field IS NULL OR CASE {_COLUMN_TYPES}[field_no] WHEN 'int' THEN fits_int WHEN 'bigint' THEN fits_bigint
                   WHEN 'double' THEN fits_double WHEN 'boolean' THEN fits_boolean ELSE true END) AS good
        FROM fields GROUP BY file_id, line_no)"""

_CAST_COLUMNS = ", ".join(
    f"try_cast(found[{position}] AS {data_type}) AS {name}"
    for position, (name, data_type) in enumerate(zip(_COLUMN_NAMES, _COLUMN_TYPES), 1)
)

LOADED_PATIENTS = f"WITH {_PARSING_CTES} SELECT {_CAST_COLUMNS} FROM judged WHERE good"

AUDIT_PATIENT_FILES = f"""
WITH {_PARSING_CTES}
SELECT file_id, bool_or(line_no = 1 AND line = '{",".join(_COLUMN_NAMES)}') AS header_ok, count(*) AS total_lines,
       count(*) FILTER (line_no = 1 OR line = '') AS skipped,
       count(*) FILTER (line_no <> 1 AND line <> '' AND good IS NULL) AS bad_shape,
       count(*) FILTER (NOT good) AS bad_value, count(*) FILTER (good) AS loaded
FROM upload_lines LEFT JOIN judged USING (file_id, line_no) GROUP BY file_id"""

INFER_FILE_SCHEMAS = f"""
WITH {_PARSING_CTES}
SELECT file_id, field_no::INT AS field_no, {_COLUMN_NAMES}[field_no] AS column_name, count(field) AS filled,
       CASE WHEN bool_and(fits_int) THEN 'int' WHEN bool_and(fits_bigint) THEN 'bigint'
            WHEN bool_and(fits_double) THEN 'double' WHEN bool_and(fits_boolean) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_id, unnest(range(1, 17)) AS field_no FROM (SELECT DISTINCT file_id FROM upload_lines))
LEFT JOIN (SELECT * FROM fields WHERE field IS NOT NULL) USING (file_id, field_no) GROUP BY file_id, field_no"""
