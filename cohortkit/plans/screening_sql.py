"""DuckDB SQL reference queries for the jobs in ``screening``."""

from cohortkit.plans.common_sql import LAB_MEASURES, percent
from cohortkit.plans.laboratory_sql import FINITE_VALUES

_DIAGNOSED = (
    "(SELECT id, dataset, num, num > 0 AS positive FROM patients WHERE num IS NOT NULL)"
)
_SCORED = (
    f"(SELECT * FROM screenings JOIN {_DIAGNOSED} USING (id) WHERE isfinite(score))"
)
_GRADED = (
    f"(SELECT * FROM screenings JOIN {_DIAGNOSED} USING (id) WHERE grade IS NOT NULL)"
)


def _rank_sum_auc(scores_sql: str, group_by: str) -> str:
    """Return SQL that computes AUC with the Mann-Whitney rank-sum formula, using the mean rank for ties."""
    mean_rank = f"rank() OVER (PARTITION BY {group_by} ORDER BY score) + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2"
    return f"""
        SELECT {group_by}, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
               (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, {mean_rank} AS mean_rank FROM {scores_sql}) GROUP BY {group_by}"""


ROC_AUC = _rank_sum_auc(_SCORED, "tool")

AUC_BY_SITE = _rank_sum_auc(_SCORED, "tool, dataset")

_PANEL_SCORES = f"(SELECT measure, x AS score, positive FROM ({FINITE_VALUES}) JOIN {_DIAGNOSED} USING (id))"

LAB_MEASURE_AUC = f"""
SELECT measure, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (SELECT unnest({LAB_MEASURES}) AS measure) LEFT JOIN ({_rank_sum_auc(_PANEL_SCORES, "measure")}) USING (measure)"""

ROC_CURVE = f"""
SELECT tool, row_number() OVER falling AS point, cutoff,
       (sum(hits) OVER falling)::BIGINT AS true_positives, (sum(alarms) OVER falling)::BIGINT AS false_positives,
       true_positives / nullif(sum(hits) OVER (PARTITION BY tool), 0) AS true_positive_rate,
       false_positives / nullif(sum(alarms) OVER (PARTITION BY tool), 0) AS false_positive_rate
FROM (SELECT tool, score + 0 AS cutoff, count(*) FILTER (positive) AS hits, count(*) FILTER (NOT positive) AS alarms
      FROM {_SCORED} GROUP BY 1, 2)
WINDOW falling AS (PARTITION BY tool ORDER BY cutoff DESC)"""

RATE_BY_SCORE_DECILE = f"""
SELECT tool, decile::INT AS decile, count(*) AS screenings, count(*) FILTER (positive) AS positives,
       min(score) AS min_score, max(score) AS max_score, {percent("positives", "count(*)")} AS disease_percent
FROM (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY tool ORDER BY score) - 1) // count(*) OVER (PARTITION BY tool)
              AS decile
    FROM {_SCORED})
GROUP BY 1, 2"""

MULTICLASS_ACCURACY = f"""
SELECT tool, count(*) AS graded, count(*) FILTER (grade = num) AS correct, correct / graded AS accuracy,
       max(same_num) / graded AS baseline
FROM (SELECT *, count(*) OVER (PARTITION BY tool, num) AS same_num FROM {_GRADED}) GROUP BY tool"""

CONFUSION_MATRIX = f"""
SELECT tool, num, grade, count(*) AS screenings,
       count(*) / sum(count(*)) OVER (PARTITION BY tool, num) AS share_of_num,
       count(*) / sum(count(*)) OVER (PARTITION BY tool, grade) AS share_of_grade
FROM {_GRADED} GROUP BY tool, num, grade"""
