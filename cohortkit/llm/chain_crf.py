"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array and delimited by their lengths. Message passing uses a
parallel prefix scan, so a sequence of a million steps takes twenty vectorized passes instead of a million.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_EMISSION_SCORE = 100.0
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


def chain_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each step within its sequence."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with emission score ``features @ weights`` for label 1 and i-to-j score ``transitions[i, j]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
        iterations: int,
    ) -> ChainCrf:
        """Maximize the mean log-likelihood per sequence minus the L2 term ``penalty / 2 * ||parameters||^2``."""

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(parameters).loss_and_gradient(
                features, labels, lengths
            )
            n_chains = max(len(lengths), 1)
            return (
                loss / n_chains + penalty * parameters @ parameters / 2,
                gradient / n_chains + penalty * parameters,
            )

        return build_model(
            _minimize_lbfgs(objective, np.zeros(features.shape[1] + 4), iterations)
        )

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each step, given the full sequence."""
        emissions, forward, backward = self._messages(features, lengths)
        return _sigmoid(forward + backward - emissions)

    def loss_and_gradient(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        emissions, forward, backward = self._messages(features, lengths)
        is_first = chain_positions(lengths) == 0
        non_first_idx = np.flatnonzero(~is_first)
        forward_probs = _label_probabilities(forward[non_first_idx - 1])
        incoming_scores = np.log(forward_probs @ np.exp(self.transitions))
        log_partition = np.logaddexp(0, emissions[is_first]).sum()
        log_partition += np.logaddexp(
            incoming_scores[:, 0], incoming_scores[:, 1] + emissions[non_first_idx]
        ).sum()
        transition_counts = np.bincount(
            2 * labels[non_first_idx - 1] + labels[non_first_idx], minlength=4
        )
        loss = (
            log_partition
            - emissions @ labels
            - transition_counts @ self.transitions.ravel()
        )

        backward_probs = _label_probabilities(backward[non_first_idx])
        normalizer = (np.exp(incoming_scores) * backward_probs).sum(
            axis=1, keepdims=True
        )
        expected_counts = (
            (forward_probs / normalizer).T @ backward_probs * np.exp(self.transitions)
        )
        residuals = _sigmoid(forward + backward - emissions) - labels
        return loss, np.concatenate(
            [residuals @ features, expected_counts.ravel() - transition_counts]
        )

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return emission, forward and backward log-odds of label 1. Both messages include the step's emission."""
        emissions = np.clip(
            features @ self.weights, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE
        )
        forward = _prefix_scan(emissions, self.transitions, chain_positions(lengths))
        backward = _prefix_scan(
            emissions[::-1], self.transitions.T, chain_positions(lengths[::-1])
        )[::-1]
        return emissions, forward, backward


def _prefix_scan(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute log-odds from prefix products of each sequence's 2 x 2 step matrices, doubling the stride each pass."""
    products = np.where(positions > 0, np.exp(transitions)[:, :, None], 1.0)
    products[:, 1] *= np.exp(emissions)
    stride = 1
    while len(active_idx := np.flatnonzero(positions >= stride)):
        left = products.take(active_idx - stride, axis=2)
        right = products.take(active_idx, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active_idx] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.log(products[0, 1] / products[0, 0])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _label_probabilities(log_odds: np.ndarray) -> np.ndarray:
    return np.column_stack([_sigmoid(-log_odds), _sigmoid(log_odds)])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple], x: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns (loss, gradient)."""
    loss, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        direction = direction / max(np.linalg.norm(direction), 1)
        while -gradient @ direction > _TOLERANCE * max(loss, _TOLERANCE):
            next_loss, next_gradient = objective(x + direction)
            if next_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction = direction / 2
        else:
            break
        history.append((direction, next_gradient - gradient))
        x = x + direction
        loss = next_loss
        gradient = next_gradient
    return x
