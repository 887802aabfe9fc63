"""A linear-chain conditional random field (CRF) over integer feature IDs."""

from dataclasses import dataclass

import numpy as np

from fieldlake.llm.viterbi import viterbi_decode, quantize_scores


@dataclass(frozen=True)
class Crf:
    """A CRF with integer scores in ``weights[feature, tag]`` and ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, features: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequences. Each feature array holds one feature per token."""
        return viterbi_decode(
            _emission_scores(self.weights, features), self.transitions, offsets
        )


def train_crf(
    features: list[np.ndarray],
    tags: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    num_epochs: int = 60,
    l2_penalty: float = 0.3,
) -> Crf:
    """Train a CRF by maximizing the L2-regularized log-likelihood of the tags with AdaGrad.

    ``shape`` is (number of possible features, number of tags).
    """
    observed_features, feature_indices = np.unique(features, return_inverse=True)
    parameters = [
        np.zeros((len(observed_features), shape[1])),
        np.zeros((shape[1], shape[1])),
    ]
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for _ in range(num_epochs):
        grads = log_likelihood_gradient(*parameters, feature_indices, tags, offsets)
        for param, grad, squared_grad_sum in zip(parameters, grads, squared_grad_sums):
            grad = grad - l2_penalty * param
            squared_grad_sum += grad * grad
            param += grad / np.sqrt(squared_grad_sum)
    weights = np.zeros(shape, np.int32)
    weights[observed_features] = quantize_scores(parameters[0])
    return Crf(weights, quantize_scores(parameters[1]))


def log_likelihood_gradient(
    weights: np.ndarray,
    transitions: np.ndarray,
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradient (observed minus expected counts) by forward-backward."""
    scores = _emission_scores(weights, features)
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    lengths = np.diff(offsets)
    positions_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]

    def normalize_rows(values: np.ndarray) -> np.ndarray:
        return values / (values @ np.ones((len(exp_transitions), 1)))

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    transition_grads = np.zeros_like(exp_transitions)
    for positions in positions_by_step:
        forward[positions] = normalize_rows(
            forward[positions - 1] @ exp_transitions * potentials[positions]
        )
    for positions in reversed(positions_by_step):
        prev_forward = forward[positions - 1]
        weighted_backward = potentials[positions] * backward[positions]
        backward[positions - 1] = normalize_rows(weighted_backward @ exp_transitions.T)
        normalizer = (prev_forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        transition_grads -= (
            (prev_forward / normalizer).T @ weighted_backward * exp_transitions
        )
        np.add.at(transition_grads, (tags[positions - 1], tags[positions]), 1.0)

    residuals = np.eye(len(exp_transitions))[tags] - normalize_rows(forward * backward)
    weight_grads = [
        sum(
            np.bincount(feature_ids, tag_residuals, len(weights))
            for feature_ids in features
        )
        for tag_residuals in np.ascontiguousarray(residuals.T)
    ]
    return np.column_stack(weight_grads), transition_grads


def _emission_scores(
    weights: np.ndarray, features: list[np.ndarray] | np.ndarray
) -> np.ndarray:
    scores = weights.take(features[0], axis=0)
    for feature_ids in features[1:]:
        scores += weights.take(feature_ids, axis=0)
    return scores
