"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They use the simplest implementation of each rule and deliberately duplicate the column lists, so
that they stay independent of the jobs they validate.
"""

MEASURES = ["age", "trestbps", "chol", "thalch", "oldpeak"]
NUMERIC_COLUMNS = [*MEASURES, "ca", "num"]
CATEGORIES = ["sex", "cp", "fbs", "restecg", "exang", "slope", "thal"]
CLINICAL = "age sex cp trestbps chol fbs restecg thalch exang oldpeak slope ca thal num".split()
LAB_CATEGORIES = ["analyzer", "smoker", "drug_code", "referrer", "fasting", "hemolyzed"]
LAB_MEASURES = (
    "ldl hdl triglycerides glucose creatinine crp troponin bnp homocysteine bmi hba1c platelets ejection_pct dilution"
).split()

# Upper bounds of the bands as z-scores, and labels for the bands and category codes.
AGE_BOUNDS = ["-1.2", "-0.6", "0", "0.6"]
AGE_LABELS = "['<45', '45-50', '51-55', '56-60', '60+']"
CHOLESTEROL_BOUNDS = ["-1", "-0.3", "0.3", "1"]
CHOLESTEROL_LABELS = "['Very Low', 'Low', 'Medium', 'High', 'Very High']"
PAIN_ORDER = "list_position(['asymptomatic', 'non-anginal', 'atypical angina', 'typical angina'], cp)"
GENDER = "CASE sex WHEN 0 THEN 'Male' ELSE 'Female' END"
PAIN_LABEL = "['Asymptomatic', 'Non-Anginal Pain', 'Atypical Angina', 'Typical Angina'][cp::INT + 1]"


def render_per_column(template: str, columns: list[str], separator: str = ", ") -> str:
    """Render the template for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def union_per_column(template: str, columns: list[str]) -> str:
    return render_per_column(f"({template})", columns, " UNION ALL ")


def percent(numerator: str, denominator: str) -> str:
    return f"((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / 100"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value} END"


def z_score(value: str) -> str:
    """Return SQL for the z-score over all rows of the enclosing query."""
    return f"""
        CASE WHEN {value} IS NULL THEN NULL WHEN min({value}) OVER () = max({value}) OVER () THEN 0
        ELSE ({value} - avg({value}) OVER ()) / stddev_samp({value}) OVER () END"""


def correlation(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1 THEN corr({x}, {y}) END"


def age_band(score: str) -> str:
    return f"{AGE_LABELS}[1 + {render_per_column(f'({score} > @)::INT', AGE_BOUNDS, ' + ')}]"


def cholesterol_band(score: str) -> str:
    return f"{CHOLESTEROL_LABELS}[1 + {render_per_column(f'({score} > @)::INT', CHOLESTEROL_BOUNDS, ' + ')}]"


def measured(table: str) -> str:
    return f"(SELECT * REPLACE (nullif(trestbps, 0) AS trestbps, nullif(chol, 0) AS chol) FROM {table})"


def codes(table: str, columns: list[str]) -> str:
    """Return SQL that indexes categories by descending frequency: ``column_name``, ``category``, ``n``, ``code``."""
    counts_sql = union_per_column(
        f"SELECT '@' AS column_name, @::VARCHAR AS category, count(*) AS n FROM {table} GROUP BY 2",
        columns,
    )
    code_expr = (
        "row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1"
    )
    return f"SELECT *, ({code_expr})::DOUBLE AS code FROM ({counts_sql}) WHERE category IS NOT NULL"


def impute_median_sql(table: str, columns: list[str]) -> str:
    return render_per_column(
        f"coalesce({finite_or_null('@')}, (SELECT quantile_disc({finite_or_null('@')}, 0.5) FROM {table})) AS @",
        columns,
    )


def impute_mode_sql(table: str, columns: list[str]) -> str:
    return render_per_column(
        f"coalesce(@, (SELECT @ FROM {table} WHERE @ NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS @",
        columns,
    )


def histograms(values_sql: str) -> str:
    """Return SQL for histograms of ``values_sql(measure, x)``, with each measure's mean and standard deviation."""
    return f"""
        WITH observed AS ({values_sql}),
        shapes AS (
            SELECT measure, count(*) AS n, min(x) AS low, max(x) - min(x) AS span, avg(x) AS mean,
                   stddev_samp(x) AS deviation, quantile_disc(x, 0.75) - quantile_disc(x, 0.25) AS iqr
            FROM observed GROUP BY measure),
        layouts AS (
            SELECT *, CASE WHEN span = 0 THEN 1 ELSE least(1000, greatest(
                ceil(log2(n) + 1), CASE WHEN iqr > 0 THEN ceil(span * cbrt(n) / (2 * iqr)) END)) END::INT AS bins
            FROM shapes),
        counts AS (
            SELECT measure, CASE WHEN span = 0 THEN 0 ELSE least(floor((x - low) * bins / span), bins - 1) END AS bin,
                   count(*) AS found
            FROM observed JOIN layouts USING (measure) GROUP BY ALL)
        SELECT measure, bin::INT AS bin, low + span * bin / bins AS lo, low + span * (bin + 1) / bins AS hi,
               coalesce(found, 0) AS found, mean, CASE WHEN span > 0 THEN deviation END AS deviation
        FROM (SELECT *, unnest(range(bins)) AS bin FROM layouts) LEFT JOIN counts USING (measure, bin)"""


def kernel_density_sql(values_sql: str) -> str:
    """Return SQL for the exact Gaussian kernel density estimate of ``values_sql(measure, x)`` at 200 points."""
    return f"""
        WITH observed AS ({values_sql}),
        grid AS (
            SELECT measure, unnest(range(200)) AS point, low + point * (high - low) / 199 AS spot, h
            FROM (SELECT measure, min(x) AS low, max(x) AS high, stddev_samp(x) * count(*) ** -0.2 AS h
                  FROM observed GROUP BY measure HAVING min(x) < max(x)))
        SELECT measure, point::INT AS point, spot AS x,
               sum(n * exp(-pow((spot - v) / h, 2) / 2)) / (sum(n) * h * sqrt(2 * pi())) AS density
        FROM grid JOIN (SELECT measure, x AS v, count(*) AS n FROM observed GROUP BY ALL) USING (measure)
        GROUP BY measure, point, spot, h"""


_ENCODE_TEMPLATE = "(SELECT code FROM dictionary WHERE column_name = '@' AND category = @::VARCHAR) AS @"
_NULL_IF_SPARSE = render_per_column(
    "CASE WHEN (SELECT 2 * count(@) >= count(*) FROM measured) THEN @ END AS @",
    CLINICAL,
)
_DERIVED_COLUMNS = f"(num > 0)::INT AS target, {age_band('age')} AS age_group"

# ``filled`` and ``scaled`` retain every column. ``cleaned`` and ``prepared`` set sparse columns to null.
PREPROCESSING_CTES = f"""
    measured AS {measured("patients")},
    dictionary AS ({codes("measured", CATEGORIES)}),
    filled AS (
        SELECT id, dataset, {impute_median_sql("measured", NUMERIC_COLUMNS)}, {impute_mode_sql("measured", CATEGORIES)} FROM measured),
    coded AS (
        SELECT id, {render_per_column(z_score("@") + " AS @", MEASURES)}, ca, num, {render_per_column(_ENCODE_TEMPLATE, CATEGORIES)} FROM filled),
    scaled AS (SELECT *, {_DERIVED_COLUMNS} FROM coded),
    cleaned AS (SELECT id, {_NULL_IF_SPARSE} FROM filled),
    prepared AS (SELECT *, {_DERIVED_COLUMNS} FROM (SELECT * REPLACE ({_NULL_IF_SPARSE}) FROM coded))"""

DEDUPLICATED_RECORDS = "(SELECT DISTINCT ON (record_id) * FROM admissions)"
LATEST_RECORDS = """(
    SELECT * FROM admissions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC NULLS LAST, record_id DESC) = 1)"""
