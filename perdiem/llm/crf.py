"""A linear-chain conditional random field with the labels 0 and 1 (Lafferty et al., 2001).

Sequences are processed in batches: their items are rows of one matrix, delimited by ``offsets``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from perdiem.llm import arrays
from perdiem.llm.training import adam, sigmoid

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    ``emission`` holds the feature weights for label 1; ``transition[a, b]`` scores the transition
    from label ``a`` to label ``b``.
    """

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Fit the weights by maximizing the likelihood of ``labels`` with L2 regularization."""
        transition_indices = np.flatnonzero(arrays.places(offsets) > 0)
        observed_counts = np.bincount(
            2 * labels[transition_indices - 1] + labels[transition_indices], minlength=4
        )

        def build_model(weights: np.ndarray) -> ChainCrf:
            return cls(weights[:-4], weights[-4:].reshape(2, 2))

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            pair_probs = build_model(weights).pair_marginals(features, offsets)
            emission_grad = (pair_probs[:, :, 1].sum(axis=1) - labels) @ features
            transition_grad = (
                pair_probs[transition_indices].sum(axis=0).ravel() - observed_counts
            )
            return (
                np.concatenate([emission_grad, transition_grad]) + l2_penalty * weights
            )

        return build_model(
            adam(
                compute_gradient,
                np.zeros(features.shape[1] + 4),
                _TRAINING_STEPS,
                _LEARNING_RATE,
            )
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item, given its full sequence."""
        return self.pair_marginals(features, offsets)[:, :, 1].sum(axis=1)

    def pair_marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute pairwise marginals with the forward-backward algorithm.

        Entry ``[i, a, b]`` is the probability of label ``a`` at ``i - 1`` and label ``b`` at ``i``.
        """
        positive_probs = sigmoid(features @ self.emission)
        emissions = np.stack([1 - positive_probs, positive_probs], axis=1)
        transitions = np.exp(self.transition)
        positions = arrays.places(offsets)
        reverse_positions = arrays.places(offsets[-1] - offsets[::-1])
        forward = _forward_messages(emissions, transitions, positions)
        backward = _forward_messages(emissions[::-1], transitions.T, reverse_positions)[
            ::-1
        ]

        incoming_messages = np.roll(forward, 1, axis=0)[:, :, None] * transitions
        incoming_messages[positions == 0] = 1
        pair_scores = incoming_messages * backward[:, None, :]
        return pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute forward messages: each item's label weights given the sequence up to that item.

    The messages are prefix products of 2x2 matrices. A parallel prefix scan doubles the stride at
    each step, so the number of vectorized steps is logarithmic in the sequence length.
    """
    products = np.where(positions > 0, transitions[:, :, None], 1.0) * emissions.T
    stride = 1
    active_indices = np.flatnonzero(positions > 0)
    while len(active_indices):
        left = products.take(active_indices - stride, axis=2)
        right = products.take(active_indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active_indices] = combined / (combined[0, 0] + combined[0, 1])
        stride *= 2
        active_indices = active_indices[positions[active_indices] >= stride]
    return products[0].T
