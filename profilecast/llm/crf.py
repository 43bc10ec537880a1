"""A linear-chain conditional random field with two labels and binary features.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). The score of a label
sequence is the sum of the feature weights of its positive items, plus a transition weight for each
pair of adjacent labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from profilecast.llm import arrays


@dataclass(frozen=True)
class LinearChainCrf:
    """Binary CRF. ``transitions[a][b]`` is the transition weight from label ``a`` to ``b``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls,
        features: pa.ListArray,
        labels: pa.ListArray,
        n_iter: int = 80,
        l2_penalty: float = 0.3,
    ) -> LinearChainCrf:
        """Fit the model by maximising the L2-regularised log-likelihood with Rprop.

        ``features`` holds a list of feature names for each item of each sequence. Sequences must
        be non-empty.
        """
        items = features.flatten()
        encoded = items.flatten().dictionary_encode()
        feature_ids = encoded.indices.to_numpy().astype(np.int64)
        n_features = len(encoded.dictionary)
        item_ids = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
        y_true = labels.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = labels.value_lengths().to_numpy()
        successor_idx = np.flatnonzero(arrays.concat_ranges(0, lengths))
        observed_counts = np.bincount(
            2 * y_true[successor_idx - 1] + y_true[successor_idx], minlength=4
        )

        params = np.zeros(n_features + 4)
        step_size = np.full(n_features + 4, 0.1)
        last_sign = np.zeros(n_features + 4)
        for _ in range(n_iter):
            scores = np.bincount(item_ids, params[feature_ids], len(items))
            marginals, expected_counts = compute_marginals(
                scores, params[n_features:].reshape(2, 2), lengths
            )
            feature_grad = np.bincount(
                feature_ids, (y_true - marginals)[item_ids], n_features
            )
            grad_sign = np.sign(
                np.append(feature_grad, observed_counts - expected_counts.ravel())
                - l2_penalty * params
            )
            step_size = np.minimum(
                step_size
                * np.select(
                    [grad_sign == last_sign, grad_sign == -last_sign], [1.2, 0.5], 1
                ),
                1,
            )
            last_sign = np.where(grad_sign == -last_sign, 0, grad_sign)
            params += step_size * last_sign
        weights = dict(
            zip(encoded.dictionary.to_pylist(), params[:n_features].tolist())
        )
        return cls(weights, params[n_features:].reshape(2, 2).tolist())

    def decode(self, sequence: Sequence[Sequence[str]]) -> list[bool]:
        """Return the most likely labels using the Viterbi algorithm. Ties resolve to False."""
        scores, backpointers = (0.0, 0.0), []
        for i, features in enumerate(sequence):
            transitions = self.transitions if i else [[0, 0], [0, 0]]
            paths = [
                (scores[0] + transitions[0][label], scores[1] + transitions[1][label])
                for label in (0, 1)
            ]
            backpointers.append(
                [from_true > from_false for from_false, from_true in paths]
            )
            scores = max(paths[0]), max(paths[1]) + sum(
                self.weights.get(x, 0) for x in features
            )
        labels = [scores[1] > scores[0]]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[:-1][::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of being positive, and expected transition counts.

    Uses the forward-backward algorithm, vectorised across all sequences.
    """
    exp_transitions = np.exp(transitions - transitions.max())
    half_scores = np.clip(scores, -200, 200) / 2
    emissions = np.exp(np.column_stack([-half_scores, half_scores]))
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]

    forward = _normalize_pairs(emissions)
    backward = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    for idx in indices_by_step:
        forward[idx] = _normalize_pairs(
            forward[idx - 1] @ exp_transitions * emissions[idx]
        )
    for idx in reversed(indices_by_step):
        weighted_backward = _normalize_pairs(emissions[idx] * backward[idx])
        backward[idx - 1] = weighted_backward @ exp_transitions.T
        normalizer = (forward[idx - 1] * backward[idx - 1]).sum(axis=1, keepdims=True)
        expected_counts += exp_transitions * (
            (forward[idx - 1] / normalizer).T @ weighted_backward
        )
    return _normalize_pairs(forward * backward)[:, 1], expected_counts


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[:, :1] + pairs[:, 1:])
