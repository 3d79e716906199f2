"""Distributed Newton's method for logistic regression.

Spark ML fits one model per call, always from scratch. Explanatory analysis needs many related models,
such as one per site or per feature set. Newton's method fits these in a few passes because it
supports warm starts and converges quadratically near the solution.

Training *examples* are a DataFrame with a group ``key``, the 0/1 label and the features, in that order.
They are packed into compact blocks once, and each pass sums the loss derivatives over the blocks.
Coefficients follow the feature order, with the intercept last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortkit.functions.columns import sql_name
from cohortkit.operators.blocks import decode, encode, gathered

# Once a step changes every row's log-odds by at most MAX_FINAL_SHIFT, the loss is nearly quadratic, and
# the remaining error in a coefficient is bounded by the step size times that shift.
MAX_FINAL_SHIFT = 0.1
TOLERANCE = 1e-3
MAX_STEPS = 60
# Each task sorts by key in chunks of GROUPED_ROWS. BLOCK_ROWS is sized so a decoded block fits in the CPU cache.
GROUPED_ROWS, BLOCK_ROWS = 2**17, 2**13


class Derivatives(NamedTuple):
    """Total log loss, gradient and Hessian at given coefficients, plus each term's maximum absolute value."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    largest: np.ndarray

    @classmethod
    def at(cls, coefficients: np.ndarray, block: np.ndarray) -> Derivatives:
        labels, design = block[0], block[1:]
        log_odds = coefficients @ design
        log_normalizer = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
        probabilities = np.exp(log_odds - log_normalizer)
        return cls(
            loss=log_normalizer.sum() - labels @ log_odds,
            gradient=design @ (probabilities - labels),
            hessian=(design * (probabilities * (1 - probabilities))) @ design.T,
            largest=np.maximum(design.max(axis=1), -design.min(axis=1)),
        )

    @classmethod
    def from_flat(cls, values: Sequence[float], num_terms: int) -> Derivatives:
        max_abs, gradient, hessian, (loss,) = np.split(
            np.asarray(values), [num_terms, 2 * num_terms, -1]
        )
        return cls(
            float(loss), gradient, hessian.reshape(num_terms, num_terms), max_abs
        )

    def of_terms(self, terms: Sequence[int]) -> Derivatives:
        return Derivatives(
            self.loss,
            self.gradient[terms],
            self.hessian[np.ix_(terms, terms)],
            self.largest[terms],
        )

    def plus(self, other: Derivatives) -> Derivatives:
        loss = self.loss + other.loss
        max_abs = np.maximum(self.largest, other.largest)
        return Derivatives(
            loss, self.gradient + other.gradient, self.hessian + other.hessian, max_abs
        )

    def flat(self) -> np.ndarray:
        return np.concatenate(
            [self.largest, self.gradient, self.hessian.ravel(), [self.loss]]
        )


class NewtonState(NamedTuple):
    """Optimizer state between Newton iterations.

    ``coefficients`` is the next iterate, or the solution once converged (``settled``). ``best`` is the
    iterate with the lowest loss so far.
    """

    coefficients: np.ndarray
    best: np.ndarray
    best_loss: float = np.inf
    settled: bool = False

    def advance(self, derivatives: Derivatives, penalty: float = 0.0) -> NewtonState:
        """Take a Newton step from the current coefficients, or halve the previous step if the loss increased."""
        current = self.coefficients
        loss = derivatives.loss + penalty * (current @ current) / 2
        if loss > self.best_loss:
            return self._replace(coefficients=(current + self.best) / 2)
        hessian = derivatives.hessian + penalty * np.eye(len(current))
        # Scale the Hessian to a unit diagonal so the solve is independent of feature scale.
        scale = np.sqrt(np.maximum(hessian.diagonal(), np.finfo(float).tiny))
        step = (
            np.linalg.lstsq(
                hessian / np.outer(scale, scale),
                (derivatives.gradient + penalty * current) / scale,
            )[0]
            / scale
        )
        max_shift = np.abs(step) @ derivatives.largest
        converged = (
            max_shift < MAX_FINAL_SHIFT and max_shift * np.abs(step).max() < TOLERANCE
        )
        return NewtonState(current - step, current, loss, bool(converged))


def minimize(
    evaluate: Callable[[np.ndarray], Derivatives],
    initial_coefficients: np.ndarray,
    penalty: float = 0.0,
) -> tuple[NewtonState, Derivatives]:
    """Iterate until convergence or ``MAX_STEPS``, returning the final state and the last derivatives.

    The state is left unconverged if there is no finite optimum.
    """
    state = NewtonState(initial_coefficients, initial_coefficients)
    for _ in range(MAX_STEPS):
        derivatives = evaluate(state.coefficients)
        state = state.advance(derivatives, penalty)
        if state.settled:
            break
    return state, derivatives


def to_training_examples(
    df: DataFrame, features: Sequence[str], label: str, group_col: str | None = None
) -> DataFrame:
    """Convert labeled rows to training examples. Null features are treated as 0."""
    value_exprs = [
        f"coalesce(CAST({sql_name(column)} AS DOUBLE), 0D) AS v{n}"
        for n, column in enumerate([label, *features])
    ]
    return df.dropna(subset=[label]).selectExpr(
        f"{sql_name(group_col) if group_col else 0} AS key", *value_exprs
    )


def keyed_schema(df: DataFrame, fields: str) -> str:
    """Build a DDL schema string with the ``key`` column of ``df`` followed by ``fields``."""
    return f"key {dict(df.dtypes)['key']}, {fields}"


def as_block(examples: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert examples to a matrix with a label row, one row per feature and a row of ones for the intercept."""
    return np.array(
        [
            *(column.to_numpy() for column in examples.columns[1:]),
            np.ones(examples.num_rows),
        ]
    )


def pack_examples(examples: DataFrame) -> DataFrame:
    """Pack up to ``BLOCK_ROWS`` nearby examples with the same ``key`` into each ``block``. Input may be unsorted."""
    return examples.mapInArrow(_pack_by_key, keyed_schema(examples, "block binary"))


def sum_derivatives(blocks: DataFrame, num_terms: int) -> DataFrame:
    """Aggregate block derivatives at their ``coefficients`` by ``key``, flattened to ``entry`` and ``total``."""
    inputs = blocks.select("key", "block", "coefficients")
    per_block = inputs.mapInArrow(
        _compute_block_derivatives, keyed_schema(inputs, "derivatives array<double>")
    )
    entries = per_block.selectExpr("key", "posexplode(derivatives) AS (entry, part)")
    return entries.groupBy("key", "entry").agg(
        expr(f"IF(entry < {num_terms}, max(part), sum(part)) AS total")
    )


def sum_derivatives_by_model(
    blocks: DataFrame, model_params: Mapping[int, tuple[Sequence[int], np.ndarray]]
) -> dict[int, Derivatives]:
    """Compute derivatives for several models in one pass. Each block lists the ``models`` it applies to.

    ``model_params`` maps each model ID to its row indices in the block matrix (label first) and its coefficients.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, model_ids in zip(batch["block"], batch["models"].to_pylist()):
                matrix = decode(block.as_buffer())
                for model_id in model_params.keys() & model_ids:
                    row_indices, coefficients = model_params[model_id]
                    derivatives = Derivatives.at(coefficients, matrix[row_indices])
                    totals[model_id] = (
                        totals[model_id].plus(derivatives)
                        if model_id in totals
                        else derivatives
                    )
        for model_id, derivatives in totals.items():
            yield pa.record_batch(
                {
                    "model": [model_id],
                    "terms": [len(derivatives.gradient)],
                    "derivatives": [derivatives.flat()],
                }
            )

    per_partition = blocks.select("block", "models").mapInArrow(
        aggregate_partition, "model long, terms long, derivatives array<double>"
    )
    entries = per_partition.selectExpr(
        "model", "terms", "posexplode(derivatives) AS (entry, part)"
    )
    sums = entries.groupBy("model", "terms", "entry").agg(
        expr("IF(entry < terms, max(part), sum(part)) AS total")
    )
    by_model = groupby(sorted(sums.collect()), key=lambda row: (row.model, row.terms))
    return {
        model_id: Derivatives.from_flat([row.total for row in rows], num_terms)
        for (model_id, num_terms), rows in by_model
    }


def _pack_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in gathered(batches, GROUPED_ROWS):
        sort_indices = pc.sort_indices(chunk["key"])
        runs = pc.run_end_encode(chunk["key"].take(sort_indices).combine_chunks())
        values = chunk.drop_columns("key").combine_chunks()
        ends = runs.run_ends.to_pylist()
        for run_index, (start, end) in enumerate(zip([0, *ends], ends)):
            for offset in range(start, end, BLOCK_ROWS):
                block = encode(
                    values.take(sort_indices[offset : min(offset + BLOCK_ROWS, end)])
                )
                yield pa.record_batch(
                    {"key": runs.values[run_index : run_index + 1], "block": [block]}
                )


def _compute_block_derivatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        derivatives = [
            Derivatives.at(np.array(coefficients), decode(block.as_buffer())).flat()
            for block, coefficients in zip(
                batch["block"], batch["coefficients"].to_pylist()
            )
        ]
        yield pa.record_batch({"key": batch["key"], "derivatives": derivatives})
