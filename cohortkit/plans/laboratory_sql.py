"""DuckDB reference queries for the jobs in ``laboratory``."""

from cohortkit.plans.common_sql import (
    LAB_CATEGORIES,
    LAB_MEASURES,
    codes,
    correlation,
    kernel_density_sql,
    render_per_column,
    finite_or_null,
    histograms,
    impute_mode_sql,
    union_per_column,
    z_score,
)

_COLUMNS = ["panel_id", "id", "drawn_at", *LAB_MEASURES, *LAB_CATEGORIES, "note"]
_MEASURE_NAMES = f"(SELECT unnest({LAB_MEASURES}) AS measure)"

FINITE_VALUES = union_per_column(
    "SELECT panel_id, id, '@' AS measure, @::DOUBLE AS x FROM lab_panels WHERE isfinite(x)",
    LAB_MEASURES,
)

SCHEMA_SUMMARY = """
SELECT ordinal_position::INT AS ordinal, column_name,
       CASE WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       CASE WHEN column_name IN ('panel_id', 'id') THEN 'identifier'
            WHEN data_type IN ('VARCHAR', 'BOOLEAN') THEN 'category'
            WHEN numeric_precision IS NOT NULL THEN 'measure' ELSE 'other' END AS role
FROM information_schema.columns WHERE table_name = 'lab_panels'"""

_NULL_COUNTS_TEMPLATE = "SELECT '@' AS column_name, count(*) - count(@) AS null_count, count(*) AS total_rows FROM lab_panels"

DROP_SPARSE_COLUMNS = f"""
SELECT (row_number() OVER (ORDER BY list_position({_COLUMNS}, column_name)))::INT AS ordinal, *
FROM ({union_per_column(_NULL_COUNTS_TEMPLATE, _COLUMNS)}) WHERE 2 * null_count <= total_rows"""

_CATEGORY_COUNTS_TEMPLATE = "SELECT '@' AS column_name, @::VARCHAR AS category, count(*) AS panels FROM lab_panels GROUP BY 2"

VALUE_COUNTS = f"""
SELECT *, coalesce(place = min(place) FILTER (category NOT NULL) OVER (PARTITION BY column_name), false) AS is_mode
FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY panels DESC, category NULLS LAST) AS place
    FROM ({union_per_column(_CATEGORY_COUNTS_TEMPLATE, LAB_CATEGORIES)}))"""

MEASURE_SUMMARY = f"""
SELECT measure, count(x) AS usable, (SELECT count(*) FROM lab_panels) - count(x) AS unusable, min(x) AS minimum,
       max(x) AS maximum, avg(x) AS mean, stddev_samp(x) AS deviation,
       CASE WHEN min(x) < max(x) THEN avg(pow(d, 3)) / pow(avg(pow(d, 2)), 1.5) END AS skew
FROM {_MEASURE_NAMES}
LEFT JOIN (SELECT *, x - favg(x) OVER (PARTITION BY measure) AS d FROM ({FINITE_VALUES})) USING (measure)
GROUP BY measure"""

EXACT_QUARTILES = f"""
SELECT measure, count(x) AS usable, min(x) FILTER (4 * position >= n) AS q1, min(x) FILTER (2 * position >= n) AS q2,
       min(x) FILTER (4 * position >= 3 * n) AS q3
FROM {_MEASURE_NAMES} LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY x) AS position, count(*) OVER (PARTITION BY measure) AS n
    FROM ({FINITE_VALUES})) USING (measure)
GROUP BY measure"""

LAB_HISTOGRAMS = (
    f"SELECT measure, bin, lo, hi, found AS panels FROM ({histograms(FINITE_VALUES)})"
)

EXACT_DENSITIES = kernel_density_sql(FINITE_VALUES)

PAIRWISE_CORRELATIONS = f"""
WITH usable AS ({FINITE_VALUES})
SELECT measure_a, measure_b, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b FROM {_MEASURE_NAMES} a JOIN {_MEASURE_NAMES} b
      ON a.measure < b.measure)
LEFT JOIN (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS pairs,
           round({correlation("a.x", "b.x")}, 6) + 0 AS correlation
    FROM usable a JOIN usable b ON a.panel_id = b.panel_id AND a.measure < b.measure GROUP BY 1, 2
) USING (measure_a, measure_b)"""

IMPUTE_MODES = (
    f"SELECT panel_id, {impute_mode_sql('lab_panels', LAB_CATEGORIES)} FROM lab_panels"
)

INDEX_CATEGORIES = f"""
WITH dictionary AS ({codes("lab_panels", LAB_CATEGORIES)})
SELECT panel_id,
       {render_per_column("(SELECT code FROM dictionary WHERE column_name = '@' AND category = @::VARCHAR) AS @", LAB_CATEGORIES)}
FROM lab_panels"""

ZSCORE_COLUMNS = f"""
SELECT panel_id, {render_per_column(z_score("@") + " AS @", LAB_MEASURES)}
FROM (SELECT panel_id, {render_per_column(finite_or_null("@::DOUBLE") + " AS @", LAB_MEASURES)} FROM lab_panels)"""
