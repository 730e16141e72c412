"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Each token is a row of attribute ids. A label's score at a position is the sum of one weight per
attribute of each token in the context window, plus the transition score from the previous label.
Computation is vectorized across the batch, so Python loops run over positions, never over tokens.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from spendlens.llm.batches import lengths_to_offsets, ragged_range

# Score for disallowed transitions. It is finite so that arithmetic on it cannot produce NaN.
_FORBIDDEN_TRANSITION_SCORE = -1e4
_UNSEEN_ATTRIBUTE_WEIGHT = 3.0


class Sequences(NamedTuple):
    """Concatenated sequences of the given ``lengths``. ``tokens`` holds each token's row index in ``attributes``."""

    attributes: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    def by_position(self) -> list[np.ndarray]:
        """Return the token indices at each time step, ordered by descending sequence length."""
        longest_first = np.argsort(-self.lengths, kind="stable")
        starts = lengths_to_offsets(self.lengths)[longest_first]
        active_counts = np.searchsorted(
            -self.lengths[longest_first], -np.arange(self.lengths.max(initial=0))
        )
        return [
            starts[:count] + position
            for position, count in enumerate(active_counts.tolist())
        ]

    def around(self, radius: int) -> list[np.ndarray]:
        """Return the context tokens at each offset from ``-radius`` to ``radius``, padding with an empty token."""
        sequence_ids, _ = ragged_range(self.lengths)
        indices = np.arange(len(self.tokens)) + radius * sequence_ids
        padded = np.full(
            len(self.tokens) + radius * (len(self.lengths) + 2), len(self.attributes)
        )
        padded[indices + radius] = self.tokens
        return [padded[shift:].take(indices) for shift in range(2 * radius + 1)]


class Crf(NamedTuple):
    """CRF parameters: ``weights`` indexed by context offset, attribute and label, and label ``transitions``.

    The first token of a sequence is scored as if it followed label 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: Sequences) -> np.ndarray:
        """Compute the emission score for each token and label, excluding transitions."""
        token_scores = np.pad(
            self.weights[:, sequences.attributes].sum(axis=2), [(0, 0), (0, 1), (0, 0)]
        )
        scores = np.zeros(
            (len(sequences.tokens), len(self.transitions)), self.weights.dtype
        )
        for table, tokens in zip(
            token_scores, sequences.around(len(self.weights) // 2)
        ):
            scores += table.take(tokens, axis=0)
        return scores

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return each token's label on the Viterbi path. Ties go to the lower label."""
        scores = self.emissions(sequences)
        steps = sequences.by_position()
        trellis = []
        incoming = self.transitions[0][:, None]
        for indices in steps:
            trellis.append(
                np.add(
                    scores.take(indices, axis=0).T,
                    incoming[:, : len(indices)],
                    order="C",
                )
            )
            incoming = (trellis[-1][:, None, :] + self.transitions[:, :, None]).max(
                axis=0
            )
        labels = np.zeros(len(scores), np.intp)
        next_labels = np.empty(0, np.intp)
        for indices, step_scores in zip(reversed(steps), reversed(trellis)):
            step_scores[:, : len(next_labels)] += self.transitions.take(
                next_labels, axis=1
            )
            labels[indices] = next_labels = step_scores.argmax(axis=0)
        return labels

    def gradient(
        self, sequences: Sequences, labels: np.ndarray, margin: float = 0.0
    ) -> "Crf":
        """Compute the gradient of the negative log-likelihood of ``labels`` with the forward-backward algorithm.

        Where the true label is 0, ``margin`` is added to the scores of all other labels.
        """
        scores = self.emissions(sequences)
        steps = sequences.by_position()
        scores[labels == 0, 1:] += margin
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        one_hot = np.eye(len(exp_transitions))
        forward = [one_hot[np.zeros(len(steps[0]), int)]]
        normalizers = []
        for indices in steps:
            unnormalized = (
                forward[-1][: len(indices)] @ exp_transitions * exp_emissions[indices]
            )
            normalizers.append(unnormalized.sum(axis=1, keepdims=True))
            forward.append(unnormalized / normalizers[-1])

        emission_grad = -one_hot[labels]
        transition_grad = np.zeros_like(exp_transitions)
        backward = np.ones_like(forward[0])
        for position, indices in reversed(list(enumerate(steps))):
            active = slice(len(indices))
            emission_grad[indices] += forward[position + 1] * backward[active]
            message = exp_emissions[indices] * backward[active] / normalizers[position]
            prev_one_hot = one_hot[labels[indices - 1]] if position else forward[0]
            transition_grad += (
                forward[position][active].T @ message * exp_transitions
                - prev_one_hot.T @ one_hot[labels[indices]]
            )
            backward[active] = message @ exp_transitions.T

        weight_grad = np.zeros_like(self.weights)
        for offset_grad, tokens in zip(
            weight_grad, sequences.around(len(weight_grad) // 2)
        ):
            token_grad = _sum_by_group(
                tokens, emission_grad, len(sequences.attributes) + 1
            )[:-1]
            for attributes in sequences.attributes.T:
                offset_grad += _sum_by_group(attributes, token_grad, len(offset_grad))
        return Crf(weight_grad, transition_grad)


def train_crf(
    batches: Sequence[tuple[Sequences, np.ndarray]],
    num_attributes: int,
    allowed_transitions: np.ndarray,
    radius: int,
    epochs: int = 6,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.02,
    margin: float = 2.0,
) -> Crf:
    """Train a CRF on non-empty labeled batches, using AdaGrad on the L2-regularized likelihood.

    ``allowed_transitions`` is a mask of valid label transitions. Label 0 is trained to win by ``margin``
    (Gimpel and Smith, "Softmax-margin CRFs"), since it is far more common in real text than in the
    training examples. With no batches, the model predicts label 0 for every token.
    """
    prior = Crf(
        np.zeros((2 * radius + 1, num_attributes, len(allowed_transitions))),
        np.where(allowed_transitions, 0, _FORBIDDEN_TRANSITION_SCORE),
    )
    # Penalize unseen attribute-label pairs in the prior, as the likelihood cannot for tokens absent from training.
    prior.weights[radius, :, 1:] = -_UNSEEN_ATTRIBUTE_WEIGHT
    for sequences, labels in batches:
        prior.weights[
            radius, sequences.attributes[sequences.tokens], labels[:, None]
        ] = 0

    crf = Crf(*map(np.copy, prior))
    accumulators = [np.full_like(params, 1e-8) for params in prior]
    for sequences, labels in list(batches) * epochs:
        for params, prior_params, grad, grad_sq_sum in zip(
            crf, prior, crf.gradient(sequences, labels, margin), accumulators
        ):
            grad += l2_penalty * (params - prior_params)
            grad_sq_sum += grad**2
            params -= learning_rate * grad / np.sqrt(grad_sq_sum)
    return Crf(*(params.astype(np.float32) for params in crf))


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    flat_indices = group_ids[:, None] * rows.shape[1] + np.arange(rows.shape[1])
    return np.bincount(
        flat_indices.ravel(), rows.ravel(), num_groups * rows.shape[1]
    ).reshape(num_groups, -1)
