"""A linear-chain conditional random field (CRF) with binary labels, vectorised over many sequences.

Sequences are concatenated into one feature matrix. With only two labels, each forward-backward
message is a single number: the log-odds of label 1.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from tallypress.llm.arrays import timestep_indices, sigmoid


def _compute_messages(
    scores: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return each item's incoming message as log-odds, and the sum of the log normalisation factors."""
    messages, log_scale = np.zeros(len(scores)), 0.0
    for previous, current in pairwise(steps):
        predecessors = previous[: len(current)]
        log_odds = scores[predecessors] + messages[predecessors]
        log_norm = np.logaddexp(transitions[0, 0], log_odds + transitions[1, 0])
        messages[current] = (
            np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1]) - log_norm
        )
        log_scale += log_norm.sum()
    return messages, log_scale


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF. ``weights`` score label 1 from features; ``transitions[a, b]`` scores label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item, given its full sequence."""
        scores = features @ self.weights
        forward, _ = _compute_messages(
            scores, self.transitions, timestep_indices(lengths)
        )
        backward, _ = _compute_messages(
            scores, self.transitions.T, timestep_indices(lengths, backwards=True)
        )
        return sigmoid(forward + scores + backward)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 0.1,
    ) -> Self:
        """Fit by maximising the conditional log-likelihood, with the L2 term ``penalty * ||parameters||^2 / 2``."""
        parameters = _minimise_lbfgs(
            make_nll_loss(features, labels, lengths, penalty),
            np.zeros(features.shape[1] + 4),
        )
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))


LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def make_nll_loss(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> LossFunction:
    """Build a function that returns the L2-regularised negative log-likelihood and its gradient.

    Its argument is the feature weights followed by the four transition scores.
    """
    forward_steps = timestep_indices(lengths)
    backward_steps = timestep_indices(lengths, backwards=True)
    last_idx = (np.cumsum(lengths) - 1)[lengths > 0]
    left_idx = np.delete(np.arange(len(labels)), last_idx)
    observed = np.concatenate(
        [
            labels @ features,
            np.bincount(2 * labels[left_idx] + labels[left_idx + 1], minlength=4),
        ]
    )

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        forward, log_scale = _compute_messages(scores, transitions, forward_steps)
        backward, _ = _compute_messages(scores, transitions.T, backward_steps)
        left = (forward + scores)[left_idx]
        right = (backward + scores)[left_idx + 1]
        pair_scores = (
            np.stack([np.zeros_like(left), right, left, left + right])
            + parameters[-4:, None]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        marginals = sigmoid(forward + scores + backward)
        expected = np.concatenate(
            [marginals @ features, pair_scores @ (1 / pair_scores.sum(axis=0))]
        )
        log_partition = log_scale + np.logaddexp(0, (forward + scores)[last_idx]).sum()
        value = (
            log_partition
            - parameters @ observed
            + penalty * (parameters @ parameters) / 2
        )
        return value, expected - observed + penalty * parameters

    return loss


def _minimise_lbfgs(
    loss: LossFunction, x: np.ndarray, max_steps: int = 120, history_size: int = 20
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    (value, gradient), history = loss(x), []
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        for _ in range(30):
            new_value, new_gradient = loss(x + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if value - new_value <= 1e-5 * value:
            break
        history = [*history[1 - history_size :], (direction, new_gradient - gradient)]
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x
