"""A linear-chain conditional random field (CRF) with boolean labels.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001. The score of a
label sequence is the sum of ``weights @ features`` at every true position, plus
``transitions[a, b]`` for each transition from ``a`` to ``b``.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_TRAINING_STEPS = 150


@dataclass(frozen=True, eq=False)
class ChainCrf:
    """A linear-chain CRF with one weight per feature and a 2x2 transition score matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence of rows ``offsets[i]:offsets[i + 1]``. Ties favour true."""
        scores = (features * self.weights).sum(axis=1).tolist()
        paths = (
            self._viterbi(scores[start:end])
            for start, end in pairwise(offsets.tolist())
        )
        return np.array([label for path in paths for label in path], bool)

    def fit(
        self, features: np.ndarray, labels: np.ndarray, prior_weight: float = 0.1
    ) -> "ChainCrf":
        """Fit a MAP estimate on labelled sequences, with a Gaussian prior centred on this model.

        ``labels`` has shape (sequences, positions), and ``features`` adds a feature axis. The
        concave objective is maximized with Rprop, which needs no learning rate.
        """
        one_hot = np.eye(2)[labels.astype(int)]
        observed = _expected_feature_counts(
            features, one_hot, one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :]
        )
        prior_mean = np.concatenate([self.weights, self.transitions.ravel()])
        model, params = self, prior_mean
        step_size = np.full(len(prior_mean), 0.1)
        prev_grad_sign = np.zeros(len(prior_mean))
        for _ in range(_TRAINING_STEPS):
            expected = _expected_feature_counts(features, *model.marginals(features))
            grad_sign = np.sign(
                observed - expected - prior_weight * (params - prior_mean)
            )
            sign_changed = grad_sign * prev_grad_sign < 0
            step_size = np.minimum(step_size * np.where(sign_changed, 0.5, 1.2), 1.0)
            prev_grad_sign = np.where(sign_changed, 0, grad_sign)
            params = params + step_size * prev_grad_sign
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        return model

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute unary and pairwise label marginals using the forward-backward algorithm."""
        emissions = (features @ self.weights)[..., None] * [0, 1]
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(edge_scores.shape[1]):
            forward[:, t + 1] = np.logaddexp.reduce(
                forward[:, t, :, None] + edge_scores[:, t], 1
            )
        for t in reversed(range(edge_scores.shape[1])):
            backward[:, t] = np.logaddexp.reduce(
                edge_scores[:, t] + backward[:, t + 1, None, :], 2
            )
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        pair_log_probs = (
            forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        )
        return np.exp(forward + backward), np.exp(pair_log_probs)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        best_false, best_true = 0.0, scores[0]
        backpointers = []
        for score in scores[1:]:
            into_false = max(
                (best_false + stay_false, False), (best_true + to_false, True)
            )
            into_true = max(
                (best_false + to_true, False), (best_true + stay_true, True)
            )
            best_false = into_false[0]
            best_true = into_true[0] + score
            backpointers.append((into_false[1], into_true[1]))
        labels = [best_true >= best_false]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def _expected_feature_counts(
    features: np.ndarray, unary_probs: np.ndarray, pair_probs: np.ndarray
) -> np.ndarray:
    """Compute expected emission and transition feature counts under the given label marginals."""
    emission_counts = np.einsum("cp,cpf->f", unary_probs[..., 1], features)
    return np.concatenate([emission_counts, pair_probs.sum(axis=(0, 1)).ravel()])
