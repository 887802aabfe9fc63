"""Batched Viterbi decoding of variable-length sequences.

Sequences are concatenated and split into equal-length lanes that are processed in parallel. Each
lane starts from a speculative state, then is recomputed from the previous lane's final state until
it converges with its earlier result, usually within a few steps (Maleki, Musuvathi and Mytkowicz,
"Parallelizing dynamic programming through rank convergence", 2014). Scores are integers, so the
result is identical to decoding each sequence separately.
"""

from collections.abc import Callable

import numpy as np

# Fixed-point scale: integer score units per natural-log unit.
SCALE = 256

_STEPS = 64


def quantize_scores(log_scores: np.ndarray) -> np.ndarray:
    return np.rint(log_scores * SCALE).astype(np.int32)


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each element's state on its sequence's best path, breaking ties by lowest state.

    ``emissions[element, state]`` and ``transitions[state, next_state]`` are integer scores.
    """
    n_elements, n_states = emissions.shape
    n_lanes = n_elements // _STEPS + 1

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.zeros((n_lanes * _STEPS, values.shape[1]), values.dtype)
        padded[:n_elements] = values
        return np.ascontiguousarray(
            padded.reshape(n_lanes, _STEPS, -1).transpose(1, 2, 0)
        )

    is_continuation = np.ones((n_elements + 1, 1), bool)
    is_continuation[bounds] = False
    lane_emissions, has_prev, has_next = map(
        split_into_lanes, (emissions, is_continuation[:-1], is_continuation[1:])
    )

    def forward_step(
        prev_scores: np.ndarray, emission: np.ndarray, has_prev: np.ndarray
    ) -> np.ndarray:
        best = prev_scores[0] + transitions[0, :, None]
        for state in range(1, n_states):
            np.maximum(best, prev_scores[state] + transitions[state, :, None], out=best)
        best = best * has_prev + emission
        return best - best.max(axis=0)

    def backtrack_step(
        next_state: np.ndarray, score: np.ndarray, has_next: np.ndarray
    ) -> np.ndarray:
        return (score + transitions.take(next_state[0], axis=1) * has_next).argmax(
            axis=0
        )[None]

    scores = np.zeros_like(lane_emissions)
    path = np.zeros((_STEPS, 1, n_lanes), np.int64)
    _scan(forward_step, scores, lane_emissions, has_prev)
    _scan(
        backtrack_step, *(values[::-1, :, ::-1] for values in (path, scores, has_next))
    )
    return path[:, 0].T.ravel()[:n_elements]


def _scan(step_fn: Callable, results: np.ndarray, *inputs: np.ndarray) -> None:
    """Fill ``results`` by applying ``step_fn`` to each previous result, across lane boundaries."""
    for t in range(_STEPS):
        results[t] = step_fn(results[t - 1], *(values[t] for values in inputs))
    stale_lanes = np.arange(1, results.shape[2])
    while len(stale_lanes):
        carry = results[-1][:, stale_lanes - 1]
        for t in range(_STEPS):
            carry = step_fn(carry, *(values[t][:, stale_lanes] for values in inputs))
            changed = (carry != results[t][:, stale_lanes]).any(axis=0)
            stale_lanes, carry = stale_lanes[changed], carry[:, changed]
            if not len(stale_lanes):
                break
            results[t][:, stale_lanes] = carry
        stale_lanes = stale_lanes[stale_lanes < results.shape[2] - 1] + 1
