"""Per-group ridge logistic regression for any number of groups of any size.

Each small group is fitted in a single task. Large groups stay distributed: each Newton step
aggregates derivatives across the cluster, for all large groups in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, equal_null, expr

from cohortkit.operators.joins import lookup_join
from cohortkit.operators.newton import (
    MAX_STEPS,
    Derivatives,
    NewtonState,
    as_block,
    to_training_examples,
    keyed_schema,
    minimize,
    pack_examples,
    sum_derivatives,
)
from cohortkit.runtime import cached, checkpoint

MAX_SINGLE_TASK_EXAMPLES = 200_000
_FIT_FIELDS = "rows bigint, coefficients array<double>"
_SEARCH_FIELDS = f"{_FIT_FIELDS}, best array<double>, best_loss double, settled boolean"


def fit_per_group(
    df: DataFrame,
    group: str,
    features: Sequence[str],
    label: str,
    penalty: float = 1.0,
    one_task_examples: int = MAX_SINGLE_TASK_EXAMPLES,
) -> DataFrame:
    """Fit a model per group and return its ``rows`` and ``coefficients`` (one per feature, then the intercept).

    The objective is the group's total log loss plus ``penalty / 2`` times the sum of squared coefficients.
    The intercept is also regularized, so even a single-row group has a finite optimum.
    """
    examples_df = to_training_examples(df, features, label, group)
    large_groups_df = checkpoint(
        examples_df.groupBy("key")
        .agg(count("*").alias("rows"))
        .filter(f"rows > {one_task_examples}")
    )
    if large_groups_df.isEmpty():
        return _fit_local(examples_df, penalty).withColumnRenamed("key", group)

    joined_df = lookup_join(examples_df, large_groups_df, "key", null_matches=True)
    with cached(
        pack_examples(
            joined_df.filter("rows IS NOT NULL")
            .drop("rows")
            .sortWithinPartitions("key")
        )
    ) as blocks_df:
        distributed_models_df = _fit_distributed(
            blocks_df, large_groups_df, len(features) + 1, penalty
        )
    local_models_df = _fit_local(joined_df.filter("rows IS NULL").drop("rows"), penalty)
    return local_models_df.unionByName(distributed_models_df).withColumnRenamed(
        "key", group
    )


def _fit_local(examples_df: DataFrame, penalty: float) -> DataFrame:
    def fit_group(table: pa.Table) -> pa.Table:
        block = as_block(table)
        state, _ = minimize(
            partial(Derivatives.at, block=block), np.zeros(len(block) - 1), penalty
        )
        if not state.settled:
            raise ArithmeticError(
                f"The regression of group {table['key'][0]} did not converge."
            )
        return pa.table(
            {
                "key": table["key"][:1],
                "rows": [table.num_rows],
                "coefficients": [state.coefficients],
            }
        )

    return examples_df.groupBy("key").applyInArrow(
        fit_group, keyed_schema(examples_df, _FIT_FIELDS)
    )


def _fit_distributed(
    blocks_df: DataFrame, groups_df: DataFrame, num_coefficients: int, penalty: float
) -> DataFrame:
    """Fit large groups with one Newton step per pass, checkpointing each group's ``NewtonState`` as a table row."""
    zeros = f"array_repeat(0D, {num_coefficients})"
    states_df = groups_df.selectExpr(
        "*",
        f"{zeros} AS coefficients",
        f"{zeros} AS best",
        "double('inf') AS best_loss",
        "false AS settled",
    )
    ordered_derivatives = expr(
        "sort_array(collect_list(struct(entry, total))).total AS derivatives"
    )
    for _ in range(MAX_STEPS):
        unconverged_df = states_df.filter("NOT settled")
        active_blocks_df = lookup_join(
            blocks_df,
            unconverged_df.select("key", "coefficients"),
            "key",
            "inner",
            null_matches=True,
        )
        derivatives_df = (
            sum_derivatives(active_blocks_df, num_coefficients)
            .groupBy(col("key").alias("summed"))
            .agg(ordered_derivatives)
        )
        evaluated_df = unconverged_df.join(derivatives_df, equal_null("key", "summed"))
        updated_df = evaluated_df.mapInArrow(
            partial(_apply_newton_step, penalty=penalty),
            keyed_schema(groups_df, _SEARCH_FIELDS),
        )
        states_df = checkpoint(states_df.filter("settled").unionByName(updated_df))
        if states_df.filter("NOT settled").isEmpty():
            return states_df.select("key", "rows", "coefficients")
    raise ArithmeticError("The regressions of the large groups did not converge.")


def _apply_newton_step(
    batches: Iterator[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        updated_rows = []
        for row in batch.to_pylist():
            state = NewtonState(
                np.array(row["coefficients"]), np.array(row["best"]), row["best_loss"]
            )
            derivatives = Derivatives.from_flat(row["derivatives"], len(state.best))
            updated_rows.append(
                {**row, **state.advance(derivatives, penalty)._asdict()}
            )
        yield pa.RecordBatch.from_pylist(
            updated_rows, batch.select(["key", "rows", *NewtonState._fields]).schema
        )
