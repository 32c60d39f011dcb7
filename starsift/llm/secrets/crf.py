"""A linear-chain conditional random field over BIO (begin, inside, outside) tags."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from math import inf

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
# Tag used to pad training sequences to the same length.
PADDING = -1

_MIN_FEATURE_COUNT = 5
_SEQUENCES_PER_BATCH = 128


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters. ``weights[template, value]`` holds a feature's BEGIN and INSIDE weights.

    The OUTSIDE emission score is 0. ``transitions[a, b]`` scores tag ``b`` following tag ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each token's BEGIN and INSIDE emission scores, summed over feature templates."""
        return sum(
            table.take(values, axis=0) for table, values in zip(self.weights, features)
        )

    def decode(self, emissions: np.ndarray, sequence_starts: np.ndarray) -> np.ndarray:
        """Viterbi-decode the most likely tags for the sequences beginning at ``sequence_starts``.

        A token is a candidate unless OUTSIDE wins by a larger margin than transitions can offset.
        The middle of five consecutive non-candidates is OUTSIDE on every optimal path, since any
        other path would improve by switching the tags around it to OUTSIDE. Pruning these tokens
        (nearly all, in prose) leaves short independent segments to decode. The result is exact.
        """
        gain_per_step = self.transitions.max() - self.transitions[OUTSIDE, OUTSIDE]
        margin = gain_per_step + max(gain_per_step, np.ptp(self.transitions) / 2)
        candidates = np.flatnonzero(np.maximum(*emissions.T) >= -margin)
        active_tokens = np.unique(
            (candidates[:, None] + np.arange(-2, 3)).clip(0, len(emissions) - 1)
        )
        is_segment_start = (np.diff(active_tokens, prepend=-2) > 1) | np.isin(
            active_tokens, sequence_starts
        )
        scores = emissions[active_tokens].tolist()
        transitions = self.transitions.tolist()
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[active_tokens] = [
            tag
            for start, stop in pairwise(
                [*np.flatnonzero(is_segment_start).tolist(), len(scores)]
            )
            for tag in viterbi(scores[start:stop], transitions)
        ]
        return tags


def viterbi(emissions: list[list[float]], transitions: list[list[float]]) -> list[int]:
    """Return the most likely tags for one segment, assuming OUTSIDE before and after it."""
    best_scores, backpointers = [0.0, -inf, -inf], []
    for begin, inside in [*emissions, (-inf, -inf)]:
        path_scores = [[best_scores[a] + transitions[a][b] for a in TAGS] for b in TAGS]
        backpointers.append([scores.index(max(scores)) for scores in path_scores])
        best_scores = [
            max(scores) + emission
            for scores, emission in zip(path_scores, (0.0, begin, inside))
        ]
    tags = [OUTSIDE]
    for prev_tags in reversed(backpointers[1:]):
        tags.append(prev_tags[tags[-1]])
    return tags[:0:-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on ``scores[sequence, position, tag]``.

    Returns the marginal probability of each tag at each position and of each adjacent tag pair.
    """
    exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for pos in range(1, scores.shape[1]):
        forward[:, pos] *= _normalize(forward[:, pos - 1], 1) @ exp_transitions
        backward[:, -pos - 1] = (
            _normalize(backward[:, -pos] * exp_scores[:, -pos], 1) @ exp_transitions.T
        )
    pair_scores = (
        forward[:, :-1, :, None]
        * exp_transitions
        * (exp_scores * backward)[:, 1:, None, :]
    )
    return _normalize(forward * backward, 2), _normalize(pair_scores, (2, 3))


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    template_size: int,
    seed: int,
    epochs: int = 6,
    learning_rate: float = 0.4,
) -> CrfModel:
    """Maximize the likelihood of ``tags[sequence, position]`` using AdaGrad with seeded shuffling.

    Values in ``features[sequence, position, template]`` must be below ``template_size``. Rare
    features get zero weight to avoid overfitting to the random strings in the training examples.
    """
    num_templates = features.shape[2]
    features = features + np.arange(num_templates, dtype=np.int32) * template_size
    feature_counts = np.bincount(
        features[tags != PADDING].ravel(), minlength=num_templates * template_size
    )
    is_frequent = feature_counts >= _MIN_FEATURE_COUNT
    # All rare features map to weight row 0, which stays zero.
    feature_to_row = (np.cumsum(is_frequent) * is_frequent).astype(np.int32)
    features = feature_to_row[features]
    weights = np.zeros((is_frequent.sum() + 1, 2))
    transitions = np.zeros((len(TAGS), len(TAGS)))
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(tags))
        for start in range(0, len(order), _SEQUENCES_PER_BATCH):
            batch = order[start : start + _SEQUENCES_PER_BATCH]
            gradients = _compute_gradients(
                weights, transitions, features[batch], tags[batch]
            )
            for params, gradient, accumulator in zip(
                (weights, transitions), gradients, accumulators
            ):
                accumulator += gradient**2
                params -= learning_rate * gradient / np.sqrt(accumulator)
    weights = weights[feature_to_row].reshape(num_templates, template_size, 2)
    return CrfModel(weights.astype(np.float32), transitions.astype(np.float32))


def _compute_gradients(
    weights: np.ndarray, transitions: np.ndarray, features: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and transition gradients as expected minus observed counts."""
    token_mask = (tags != PADDING)[..., None]
    emissions = np.where(
        token_mask, weights.take(features, axis=0).sum(axis=2), -np.inf
    )
    tag_probs, pair_probs = compute_marginals(
        np.pad(emissions, ((0, 0), (0, 0), (1, 0))), transitions
    )
    one_hot = np.eye(len(TAGS))[tags.clip(OUTSIDE)]
    errors = np.repeat(
        (tag_probs - one_hot).reshape(-1, len(TAGS)), features.shape[2], axis=0
    )
    weight_grads = np.column_stack(
        [
            np.bincount(features.ravel(), errors[:, tag], len(weights))
            for tag in (BEGIN, INSIDE)
        ]
    )
    weight_grads[0] = 0
    return weight_grads, (
        pair_probs - one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :]
    ).sum(axis=(0, 1))


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
