"""Multilayer perceptron training with L-BFGS, aggregating the loss and gradient across the cluster at each step.

The architecture and weight layout match Spark ML: sigmoid hidden layers and a softmax output, with
each layer stored as its weight matrix in input-major order, followed by its biases.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cohortkit.operators.passes import total

LBFGS_HISTORY_SIZE = 10
# Constants for the Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_FALL, _SLOPE = 1e-4, 0.9
_MAX_LINE_SEARCH_STEPS = 20
# The activations for this many rows fit in the CPU cache.
_SLICE_ROWS = 6000
# Above these log-odds against the true class, the loss is linear to machine precision and exp() could overflow.
_LINEAR_LOSS_THRESHOLD = 60


def fit_weights(
    matrices: RDD,
    layers: Sequence[int],
    initial_weights: np.ndarray,
    max_iter: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise the mean cross-entropy over ``matrices``, whose rows hold the label, features and bias term."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = total(
            matrices, partial(loss_and_gradient, layers, weights), len(weights)
        )
        return sums[1] / sums[0], sums[2:] / sums[0]

    return _minimize_lbfgs(objective, initial_weights, max_iter, tolerance)


def loss_and_gradient(
    layers: Sequence[int], weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return the sample count, total loss and gradient as one array.

    Each batch is computed in the dtype of ``matrix`` and accumulated in double precision. Since
    sigmoid(x) = (1 + tanh(x / 2)) / 2, the scale and shift are folded into the weights, leaving only tanh per sample.
    """
    # A layer's effective weights are ``pre @ w @ post``. Binary classification needs only the logit difference.
    pre = [np.eye(layers[0] + 1), *map(_sigmoid_to_tanh_matrix, layers[1:-1])]
    post = [np.eye(units) / 2 for units in layers[1:-1]]
    post.append(np.array([[-1.0], [1.0]]) if layers[-1] == 2 else np.eye(layers[-1]))
    network = [
        (left @ w @ right).astype(matrix.dtype)
        for left, w, right in zip(pre, _split_weights_by_layer(layers, weights), post)
    ]
    layer_grads = [np.zeros(w.shape) for w in network]
    loss = 0.0
    hidden = []
    loss_fn = _logistic_loss if layers[-1] == 2 else _softmax_loss
    for start in range(0, matrix.shape[1], _SLICE_ROWS):
        batch = matrix[:, start : start + _SLICE_ROWS]
        if not start or batch.shape[1] < _SLICE_ROWS:
            hidden = [
                np.ones((units + 1, batch.shape[1]), matrix.dtype)
                for units in layers[1:-1]
            ]
        inputs = [batch[1:], *hidden]
        for layer_weights, (layer_input, layer_output) in zip(
            network, pairwise(inputs)
        ):
            activations = np.matmul(layer_weights.T, layer_input, out=layer_output[:-1])
            np.tanh(activations, out=activations)
        batch_loss, errors = loss_fn(network[-1].T @ inputs[-1], batch[0])
        loss += batch_loss
        for layer in reversed(range(len(network))):
            layer_grads[layer] += inputs[layer] @ errors.T
            if layer:
                layer_weights = network[layer][:-1]
                activations = inputs[layer][:-1]
                errors = (
                    layer_weights @ errors
                    if len(errors) > 1
                    else layer_weights * errors
                )
                activations *= activations
                errors *= np.subtract(1, activations, out=activations)
    gradient = [
        (left.T @ grad @ right.T).ravel()
        for left, grad, right in zip(pre, layer_grads, post)
    ]
    return np.concatenate([[matrix.shape[1], loss], *gradient])


def positive_class_probability(
    layers: Sequence[int], weights: np.ndarray, inputs: Sequence[Column]
) -> Column:
    """Return the predicted probability of the positive (second) class for a network with two outputs."""

    @arrow_udf("double")
    def forward(*columns: pa.Array) -> pa.Array:
        activations = np.array([column.to_numpy() for column in columns])
        if np.isnan(activations).any():
            raise ValueError("A feature is NaN.")
        *hidden_weights, output_weights = _split_weights_by_layer(layers, weights)
        for layer_weights in [*hidden_weights, np.diff(output_weights)]:
            # Avoid matmul: its rounding can depend on row position, and identical rows must get identical probabilities.
            logits = np.repeat(layer_weights[-1][:, None], activations.shape[1], axis=1)
            for input_weights, values in zip(layer_weights, activations):
                logits += input_weights[:, None] * values
            with np.errstate(over="ignore"):
                activations = 1 / (1 + np.exp(-logits))
        return pa.array(activations[0])

    return forward(*inputs)


def _sigmoid_to_tanh_matrix(units: int) -> np.ndarray:
    """Build the matrix that converts the weights and bias for ``units`` sigmoid inputs to their tanh equivalents."""
    conversion = np.eye(units + 1) / 2
    conversion[-1] += 0.5
    return conversion


def _logistic_loss(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total binary cross-entropy and its gradient with respect to ``log_odds``."""
    sign = 1 - 2 * labels
    neg_margin = log_odds * sign
    clipped = np.minimum(neg_margin, _LINEAR_LOSS_THRESHOLD)
    odds = np.exp(clipped)
    normalizer = 1 + odds
    return (
        float((np.log(normalizer) + (neg_margin - clipped)).sum()),
        sign * odds / normalizer,
    )


def _softmax_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total multiclass cross-entropy and its gradient with respect to ``scores``."""
    scores = scores - scores.max(axis=0)
    exp_scores = np.exp(scores)
    one_hot = labels == np.arange(len(scores), dtype=labels.dtype)[:, None]
    normalizer = exp_scores.sum(axis=0)
    return (
        float(np.log(normalizer).sum()) - float((scores * one_hot).sum()),
        exp_scores / normalizer - one_hot,
    )


def _split_weights_by_layer(
    layers: Sequence[int], weights: np.ndarray
) -> Iterator[np.ndarray]:
    for num_inputs, num_outputs in pairwise(layers):
        layer_weights, weights = np.split(weights, [(num_inputs + 1) * num_outputs])
        yield layer_weights.reshape(num_inputs + 1, num_outputs)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    max_iter: int,
    tolerance: float,
) -> np.ndarray:
    (loss, gradient), history = objective(weights), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8):
            break
        direction = _lbfgs_direction(gradient, history)
        slope = gradient @ direction
        step_size = 1.0
        lower_bound = 0.0
        upper_bound = np.inf
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(weights + step_size * direction)
            if not new_loss <= loss + _FALL * step_size * slope:
                upper_bound = step_size
            elif new_gradient @ direction < _SLOPE * slope:
                lower_bound = step_size
            else:
                break
            step_size = min(2 * step_size, (lower_bound + upper_bound) / 2)
        else:
            return weights + lower_bound * direction
        history.append((step_size * direction, new_gradient - gradient))
        weights = weights + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return weights


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
