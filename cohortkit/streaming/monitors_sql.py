"""DuckDB SQL for the expected output of the ``monitors`` jobs once all input is processed."""

from cohortkit.plans.common_sql import (
    CLINICAL,
    MEASURES,
    PREPROCESSING_CTES,
    DEDUPLICATED_RECORDS,
    measured,
    percent,
    union_per_column,
)


def _date_trunc_utc(unit: str, timestamp_col: str) -> str:
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp_col})))::DATE"


STREAM_DAILY_OUTCOME_RATE = f"""
SELECT {_date_trunc_utc("day", "recorded_at")} AS recorded_on, count(*) AS records,
       count(*) FILTER (epoch_us(sent_at) - epoch_us(recorded_at) > 86400000000) AS late_records,
       count(num) AS diagnosed, count(*) FILTER (num > 0) AS disease_cases,
       {percent("disease_cases", "diagnosed")} AS disease_percent
FROM {DEDUPLICATED_RECORDS} WHERE recorded_at IS NOT NULL GROUP BY 1"""

_MISSING_COUNTS_TEMPLATE = f"""
    SELECT {_date_trunc_utc("week", "sent_at")} AS week_start, '@' AS column_name, count(*) AS deliveries,
           count(*) - count(@) AS missing_count
    FROM {measured("admissions")} GROUP BY 1"""

STREAM_MISSING_MONITOR = f"""
SELECT *, {percent("missing_count", "deliveries")} AS missing_percent, 2 * missing_count > deliveries AS too_sparse
FROM ({union_per_column(_MISSING_COUNTS_TEMPLATE, CLINICAL)})"""

_Z_SCORES_TEMPLATE = f"""
    SELECT {_date_trunc_utc("month", "sent_at")} AS month_start, '@' AS measure,
           CASE WHEN (SELECT min(@) < max(@) FROM filled)
                THEN (@ - (SELECT avg(@) FROM filled)) / (SELECT stddev_samp(@) FROM filled) ELSE 0 END AS z
    FROM {measured(DEDUPLICATED_RECORDS)} WHERE isfinite(@::DOUBLE)"""

STREAM_MEASURE_DRIFT = f"""
WITH {PREPROCESSING_CTES}
SELECT month_start, measure, count(*) AS records, avg(z) AS mean_z, stddev_samp(z) AS deviation_z
FROM ({union_per_column(_Z_SCORES_TEMPLATE, MEASURES)}) GROUP BY month_start, measure"""
