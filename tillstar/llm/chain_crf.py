"""A binary linear-chain conditional random field (Lafferty et al., 2001).

With two labels only the difference between their scores matters, so each item has one emission
``score``: the sum of its feature weights, applied when the item is labelled 1.
"""

from collections.abc import Sequence

import numpy as np

from tillstar.llm.batches import lengths_to_offsets
from tillstar.llm.training import Adam, softmax


def viterbi(
    scores: Sequence[float], transitions: Sequence[Sequence[float]]
) -> list[int]:
    """Return the highest-scoring label sequence, breaking ties in favour of label 0."""
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    if not len(scores):
        return []
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score in scores[1:]:
        to_0 = (best_0 + trans_00, best_1 + trans_10)
        to_1 = (best_0 + trans_01, best_1 + trans_11)
        backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
        best_0, best_1 = max(to_0), max(to_1) + score
    labels = [int(best_1 > best_0)]
    for prev_labels in reversed(backpointers):
        labels.append(int(prev_labels[labels[-1]]))
    return labels[::-1]


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1 and the expected transition counts.

    The forward-backward algorithm is vectorized across all of the concatenated sequences.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    step_indices = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    emissions = softmax(np.outer(scores, [0, 1]))
    potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    for idx in step_indices:
        forward[idx] = _normalise_rows(forward[idx - 1] @ potentials * emissions[idx])
    for idx in reversed(step_indices):
        alpha = forward[idx - 1]
        weighted_beta = emissions[idx] * backward[idx]
        beta = weighted_beta @ potentials.T
        expected_counts += potentials * (
            (alpha / (alpha * beta).sum(axis=1, keepdims=True)).T @ weighted_beta
        )
        backward[idx - 1] = _normalise_rows(beta)
    return _normalise_rows(forward * backward)[:, 1], expected_counts


def fit_crf(
    items: Sequence[Sequence[int]],
    labels: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    l2: float = 0.3,
    n_steps: int = 120,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximising the L2-regularised log-likelihood.

    ``items`` holds each item's feature indices, and ``lengths`` gives the length of each sequence.
    """
    feature_idx = np.fromiter((feature for item in items for feature in item), np.int64)
    item_idx = np.repeat(np.arange(len(items)), np.fromiter(map(len, items), np.int64))
    non_start_idx = np.setdiff1d(np.arange(len(items)), lengths_to_offsets(lengths))
    observed_counts = np.bincount(
        2 * labels[non_start_idx - 1] + labels[non_start_idx], minlength=4
    ).reshape(2, 2)

    weights = np.zeros(n_features)
    transitions = np.zeros((2, 2))
    optimizer = Adam({"weights": weights, "transitions": transitions}, rate=0.3)
    for step in range(n_steps):
        scores = np.bincount(item_idx, weights[feature_idx], len(items)).astype(float)
        marginals, expected_counts = forward_backward(scores, lengths, transitions)
        gradients = {
            "weights": np.bincount(
                feature_idx, (marginals - labels)[item_idx], n_features
            )
            + l2 * weights,
            "transitions": expected_counts - observed_counts + l2 * transitions,
        }
        optimizer.step(gradients, 1 - step / n_steps)
    return weights, transitions


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
