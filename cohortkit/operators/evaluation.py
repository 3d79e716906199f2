"""Evaluation metrics for scores and predicted classes, computed for any number of groups at once.

Spark's evaluators handle one group per call. These operators aggregate tied scores before shuffling
and rank the distinct scores in range slices, so one skewed group costs no more than many small ones.

Score-based operators take a ``scored_df`` with the ``by`` columns, a ``score`` and a boolean
``positive``. Rows with a null or non-finite ``score``, or a null ``positive``, are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    rint,
    struct,
    when,
    xxhash64,
)

from cohortkit.functions.columns import sql_double
from cohortkit.functions.values import hash_key, is_finite, percent
from cohortkit.operators.distributions import sql_bucket
from cohortkit.operators.ordering import (
    PRECEDING_FRAME,
    SLICE,
    running_totals,
    with_range_slice,
)
from cohortkit.runtime import get_shuffle_partitions, staged

CURVE_BINS = 1000
PROBABILITY_BINS = 2**14
_SKETCH_ACCURACY = 5_000
_SKETCHES_PER_CLASS = 32
_LISTED_GROUPS = 1_000
# Significant bits used to bucket scores, and the resulting upper bound on the bucket count.
_SCORE_BITS, _MOST_BUCKETS = 9, 2**16
_SIDES = ("count_if(positive) AS positives", "count_if(NOT positive) AS negatives")
_HALF_THE_PAIRS = "positives * (negatives / 2)"


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group. AUC is null if either count is 0.

    AUC is the probability that a positive scores higher than a negative, with ties counting as half.
    """
    # Slicing reads the counts more than once, so materialize them to avoid repeating the shuffle read and aggregation.
    counts_df = staged(_count_by_score(scored_df, by))
    slice_pairs_df = _count_concordant_pairs(
        _slice_large_groups(counts_df, by), [*by, SLICE], "score"
    )
    return _with_auc(_count_concordant_pairs(slice_pairs_df, by, SLICE, within="wins"))


def probability_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate ``roc_auc`` for scores in [0, 1] using narrow bins, and report the worst-case ``error``.

    Only counts are shuffled. Pairs within a bin are treated as ties, so the error is at most half
    of those pairs, and zero if the bin has a single distinct score.
    """
    bins_df = (
        _filter_valid_scores(scored_df)
        .groupBy(*by, expr(f"floor(score * {PROBABILITY_BINS}) AS bin"))
        .agg(*map(expr, _SIDES), expr("min(score) < max(score) AS mixed"))
    )
    error_bound = f"try_divide(sum(IF(mixed, {_HALF_THE_PAIRS}, 0)), double(sum(positives)) * sum(negatives)) AS error"
    return _with_auc(
        _count_concordant_pairs(bins_df, by, "bin", also=[expr(error_bound)])
    )


def approx_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = CURVE_BINS
) -> DataFrame:
    """Approximate ``roc_auc`` from a curve with ``bins`` steps per axis, without shuffling the scores.

    A sketch reduces each class to ``bins`` evenly spaced quantiles. This shifts its CDF by at most
    half a step plus the sketch error, so the AUC error is below ``1 / bins + 0.0005``.
    """
    midpoints = (
        f"array({', '.join(f'{(step + 0.5) / bins!r}D' for step in range(bins))})"
    )
    # Salt each class into several sketches so no single task merges them all; their errors do not accumulate.
    salt = expr(f"spark_partition_id() % {_SKETCHES_PER_CLASS} AS share")
    sketches_df = (
        _filter_valid_scores(scored_df)
        .select("*", salt)
        .groupBy(*by, "positive", "share")
        .agg(
            count("*").alias("rows"),
            expr(
                f"percentile_approx(score, {midpoints}, {_SKETCH_ACCURACY}) AS scores"
            ),
        )
    )
    # Each quantile represents rows / bins rows. Weight by rows and divide later to keep the counts integral.
    quantiles_df = sketches_df.select(
        *by, "positive", "rows", explode("scores").alias("score")
    )
    counts_df = quantiles_df.groupBy(*by, "score").agg(
        expr("sum(IF(positive, rows, 0)) AS positives"),
        expr("sum(IF(positive, 0, rows)) AS negatives"),
    )
    auc_df = _with_auc(_count_concordant_pairs(counts_df, by, "score"))
    return auc_df.withColumns(
        {column: expr(f"{column} div {bins}") for column in ["positives", "negatives"]}
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positives per group with each distinct score as the ``cutoff``, highest first."""
    counts_df = _count_by_score(scored_df, by).withColumn("cutoffs", lit(1))
    return running_totals(
        counts_df, by, [desc("score")], ["cutoffs", "positives", "negatives"]
    ).selectExpr(
        *by,
        "running_cutoffs AS point",
        "score AS cutoff",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS true_positive_rate",
        "try_divide(running_negatives, total_negatives) AS false_positive_rate",
    )


def rate_by_risk_group(
    scored_df: DataFrame, by: Sequence[str] = (), groups: int = 10
) -> DataFrame:
    """Split each group into ``groups`` quantile bins by ascending score and compute each bin's positive rate.

    Tied scores share a ``risk_group``, so some risk groups may be empty. Scores are pre-aggregated into narrow
    buckets, and only those in the few buckets spanning a quantile boundary are shuffled and ranked individually.
    """

    def get_risk_group(preceding_rows: str) -> Column:
        return expr(f"CAST(1 + {groups} * ({preceding_rows}) div total_rows AS INT)")

    agg_exprs = [
        "count(*) AS rows",
        _SIDES[0],
        "min(score) AS low",
        "max(score) AS high",
        "sum(score) AS score_sum",
    ]
    bucket_key = expr(
        sql_bucket("double(score)", sql_double(2.0 ** (53 - _SCORE_BITS) + 1))
    )
    valid_df = staged(
        _filter_valid_scores(scored_df).select(*by, "score", "positive")
    ).withColumn("_bucket", bucket_key)
    buckets_df = valid_df.groupBy(*by, "_bucket").agg(*map(expr, agg_exprs))
    first_group = get_risk_group("running_rows - rows")
    last_group = get_risk_group("running_rows - 1")
    ranked_df = running_totals(buckets_df, by, ["low"], ["rows"], at_most=_MOST_BUCKETS)
    ranked_df = staged(
        ranked_df.select(
            *buckets_df.columns,
            (expr("low < high") & (first_group < last_group)).alias("_divided"),
        )
    )

    # Wrapping the key columns in a struct makes the join null-safe.
    join_key = struct(*by, "_bucket").alias("_key")
    boundary_rows_df = valid_df.select("*", join_key).join(
        staged(ranked_df.filter("_divided").select(join_key)), "_key", "left_semi"
    )
    boundary_scores_df = boundary_rows_df.groupBy(*by, "score", hash_key("score")).agg(
        *map(expr, agg_exprs)
    )
    unsplit_df = ranked_df.filter("NOT _divided").drop("_bucket", "_divided")
    return (
        running_totals(
            unsplit_df.union(boundary_scores_df.select(*unsplit_df.columns)),
            by,
            ["low"],
            ["rows"],
        )
        .groupBy(*by, first_group.alias("risk_group"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("positives").alias("positives"),
            F.min("low").alias("min_score"),
            # Clamp the mean so rounding error cannot push it outside the range of tied scores.
            expr(
                "least(greatest(sum(score_sum) / sum(rows), min(low)), max(high)) AS mean_score"
            ),
            F.max("high").alias("max_score"),
        )
        .withColumn("percent", percent("positives", "rows"))
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per observed label and prediction pair, with its share of the label and prediction totals.

    On the diagonal, ``share_of_label`` is the recall and ``share_of_prediction`` is the precision.
    """
    counts_df = (
        df.dropna(subset=[label, prediction])
        .groupBy(*by, label, prediction)
        .agg(count("*").alias("rows"))
    )
    row_count = col("rows")
    return counts_df.select(
        "*",
        (row_count / F.sum(row_count).over(Window.partitionBy(*by, label))).alias(
            "share_of_label"
        ),
        (row_count / F.sum(row_count).over(Window.partitionBy(*by, prediction))).alias(
            "share_of_prediction"
        ),
    )


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows``, ``correct``, ``accuracy`` and the majority-class ``baseline`` per group."""
    label_counts_df = (
        df.dropna(subset=[label, prediction])
        .groupBy(*by, label)
        .agg(
            count("*").alias("labelled"),
            count_if(col(label) == col(prediction)).alias("hits"),
        )
    )
    return label_counts_df.groupBy(*by).agg(
        expr("coalesce(sum(labelled), 0) AS rows"),
        expr("coalesce(sum(hits), 0) AS correct"),
        expr("sum(hits) / sum(labelled) AS accuracy"),
        expr("max(labelled) / sum(labelled) AS baseline"),
    )


def _filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(is_finite("score") & isnotnull("positive"))


def _count_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    # Hashes do not compress in the shuffle, so only hash scores whose low bits are all zero.
    score = col("score")
    score_hash = when(
        (score == rint(score)) | (score == score.cast("float")), hash_key(score)
    ).otherwise(0)
    counts_df = (
        _filter_valid_scores(scored_df)
        .groupBy(*by, score_hash, "score")
        .agg(*map(expr, _SIDES))
    )
    return counts_df.select(*by, "score", "positives", "negatives")


def _slice_large_groups(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``SLICE`` by score range. Groups no larger than an average shuffle partition are not split or shuffled."""
    group_hash = xxhash64(lit(0), *by)
    rows_per_slice = counts_df.count() / get_shuffle_partitions(counts_df.sparkSession)
    group_sizes_df = counts_df.groupBy(group_hash).count()
    large_groups = [
        key
        for key, _ in group_sizes_df.filter(col("count") > rows_per_slice).take(
            _LISTED_GROUPS
        )
    ]
    # If the list reached the limit, it may be missing some large groups, so slice every group.
    is_large = (
        group_hash.isin(large_groups)
        if len(large_groups) < _LISTED_GROUPS
        else lit(True)
    )
    return with_range_slice(counts_df.filter(is_large), by, ["score"]).unionByName(
        counts_df.filter(~is_large).withColumn(SLICE, lit(0))
    )


def _count_concordant_pairs(
    counts_df: DataFrame,
    by: Sequence[str],
    order_by: str,
    within: str = _HALF_THE_PAIRS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count ``positives``, ``negatives`` and concordant pairs (``wins``) per group, with ties counting as half.

    Each row's positives are concordant with the negatives of all preceding rows; ``within`` gives the
    concordant pairs inside the row itself. Every group must fit in a single task.
    """
    preceding_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy(order_by).rowsBetween(*PRECEDING_FRAME)
    )
    return (
        counts_df.withColumn("beaten", preceding_negatives)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(positives), 0) AS positives"),
            expr("coalesce(sum(negatives), 0) AS negatives"),
            expr(
                f"sum({within} + CAST(positives AS DOUBLE) * coalesce(beaten, 0)) AS wins"
            ),
            *also,
        )
    )


def _with_auc(pair_counts_df: DataFrame) -> DataFrame:
    return pair_counts_df.selectExpr(
        "* EXCEPT (wins)",
        "try_divide(wins, CAST(positives AS DOUBLE) * negatives) AS auc",
    )
