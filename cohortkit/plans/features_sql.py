"""DuckDB reference queries for the jobs in ``features``."""

from cohortkit.plans.common_sql import (
    CATEGORIES,
    MEASURES,
    PREPROCESSING_CTES,
    render_per_column,
)

_ROUTINE_FEATURES = [*MEASURES, "sex", "cp", "fbs", "restecg", "exang", "slope"]
_UNIT_STDDEV_TEMPLATE = "CASE WHEN min(@) OVER () = max(@) OVER () THEN 0 ELSE @ / stddev_samp(@) OVER () END"


def _retained_features_sql(element_template: str) -> str:
    """Return SQL for an array of the retained features. All-null features default to 0."""
    retained_template = f"CASE WHEN (SELECT 2 * count(@) >= count(*) FROM measured) THEN [coalesce({element_template}, 0)::DOUBLE] END"
    return f"list_concat({render_per_column(retained_template, [*MEASURES, 'ca', *CATEGORIES])})"


FEATURE_ARRAYS = f"WITH {PREPROCESSING_CTES} SELECT id, {_retained_features_sql('@')} AS features FROM scaled"

SCALED_FEATURE_ARRAYS = f"WITH {PREPROCESSING_CTES} SELECT id, {_retained_features_sql(_UNIT_STDDEV_TEMPLATE)} AS features FROM scaled"

SCALED_FEATURE_VECTORS = f"WITH {PREPROCESSING_CTES} SELECT id, {render_per_column(_UNIT_STDDEV_TEMPLATE + ' AS @', _ROUTINE_FEATURES)} FROM scaled"

MEASURE_VECTORS = f"WITH {PREPROCESSING_CTES} SELECT id, {render_per_column('@', MEASURES)} FROM scaled"
