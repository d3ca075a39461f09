"""Weakly supervised PII span classifier, trained on labeler votes instead of labeled data.

Spark counts how often each pattern of votes and features occurs in the corpus. These counts are sufficient
statistics and the number of patterns is bounded, so the memory needed for fitting is independent of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from candlewatch.llm.linear import Sparse, fit_logistic, sigmoid

# Priors for the estimation, and their weight as a pseudo-count of candidates. The vote prior is the probability
# of a negative vote, an abstention and a positive vote, for a non-PII span (first row) and a PII span (second row).
_VOTE_PRIOR = np.array([[0.35, 0.63, 0.02], [0.02, 0.58, 0.40]])
_CLASS_PRIOR = 0.3
_PRIOR_WEIGHT = 20.0

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class PatternCounts:
    """Counts of each distinct combination of kind, votes, features (``traits``) and known label (NaN if unknown)."""

    n_kinds: int
    kinds: np.ndarray
    votes: np.ndarray
    traits: np.ndarray
    known: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SpanModel:
    """Fitted parameters of the label model and the final classifier.

    Attributes:
        reliabilities: the probability of each vote, by kind, labeler and true class.
        weights: for each kind, the final classifier's vote and feature weights, followed by its bias.
    """

    reliabilities: np.ndarray
    weights: np.ndarray


def fit_span_model(patterns: PatternCounts) -> SpanModel:
    """Estimate labeler reliabilities, then train a logistic classifier on the resulting soft labels.

    The classifier combines shared weights with per-kind offsets, so rare kinds benefit from the other kinds' data.
    """
    reliabilities, posteriors = estimate_reliabilities(patterns)
    shared = np.column_stack(
        (patterns.votes, patterns.traits, np.ones(len(posteriors)))
    )
    features = np.hstack(
        [
            shared,
            *(
                shared * (patterns.kinds == kind)[:, None]
                for kind in range(patterns.n_kinds)
            ),
        ]
    )
    # Weight by the square root of the counts so that very frequent, easy patterns do not dominate rare ones.
    weights, bias = fit_logistic(
        Sparse.of(features), posteriors, np.sqrt(patterns.counts), _L2_PENALTY
    )
    weights = weights.reshape(-1, shared.shape[1])
    weights[0, -1] += bias
    return SpanModel(reliabilities, weights[0] + weights[1:])


def estimate_reliabilities(patterns: PatternCounts) -> tuple[np.ndarray, np.ndarray]:
    """Estimate reliabilities and per-pattern posteriors by expectation-maximization (Dawid and Skene, 1979)."""
    counts_by_kind = patterns.counts[:, None] * (
        patterns.kinds[:, None] == np.arange(patterns.n_kinds)
    )
    one_hot_votes = patterns.votes[:, :, None] == np.array([-1, 0, 1])
    vote_counts = np.zeros((patterns.n_kinds, one_hot_votes.shape[1], 2, 3))
    class_counts = np.zeros((patterns.n_kinds, 2))
    posteriors = np.full(len(one_hot_votes), np.inf)
    for _ in range(_MAX_ITERATIONS):
        reliabilities = vote_counts + _PRIOR_WEIGHT * _VOTE_PRIOR
        reliabilities /= reliabilities.sum(axis=3, keepdims=True)
        priors = class_counts + _PRIOR_WEIGHT * np.array(
            [1 - _CLASS_PRIOR, _CLASS_PRIOR]
        )
        log_joint = np.log(priors)[patterns.kinds] + np.einsum(
            "plv,plcv->pc", one_hot_votes, np.log(reliabilities)[patterns.kinds]
        )
        prev_posteriors = posteriors
        posteriors = np.where(
            np.isnan(patterns.known),
            sigmoid(log_joint[:, 1] - log_joint[:, 0]),
            patterns.known,
        )
        if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
            break
        class_probs = np.column_stack((1 - posteriors, posteriors))
        vote_counts = np.einsum(
            "pk,pc,plv->klcv", counts_by_kind, class_probs, one_hot_votes
        )
        class_counts = counts_by_kind.T @ class_probs
    return reliabilities, posteriors
