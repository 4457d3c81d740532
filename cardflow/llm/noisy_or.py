"""Fit a noisy-OR model of sentence scores to document labels, using a bounded sample.

A sentence with logit ``z`` has *hazard* ``log(1 + exp(z))``. Hazards are additive: a document with
total hazard ``h`` is toxic with probability ``1 - exp(-h)``, the noisy-OR of its sentences.
"""

from typing import NamedTuple

import numpy as np

from cardflow.llm.arrays import row_indices, row_sums

# Leak term: the baseline hazard for toxicity that no sentence in the document explains.
LEAK = 0.002

# Identity weights for :func:`context_features`, and bounds on the fitted weights. A sentence's own
# logit always contributes, toxic context never lowers its score, and length never raises it.
_NO_CONTEXT = np.array([1.0, 0.0, 0.0, 0.0])
_CONTEXT_LIMITS = np.array([0.75, 0, -2, -20]), np.array([3, 1, 0, 20])

_SATURATION_THRESHOLD = 2.0
_EPSILON = 1e-7


class Bags(NamedTuple):
    """Labelled documents as bags of sentences, for multiple-instance learning.

    ``bounds`` delimits each document's sentences. ``holders`` and ``features`` give the sentence
    index and feature index of each feature occurrence.
    """

    toxic: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    features: np.ndarray

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(self.holders, weights[self.features], self.bounds[-1])


def context_features(logits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return four features per sentence, whose weighted sum is its final logit.

    The features are the sentence's logit, the log toxicity of the document's other sentences, the
    log sentence count, and an intercept. Context matters because a word may be harmless once in a
    long text but toxic in a short text full of similar words. The length feature decays for clearly
    toxic sentences, so padding cannot hide them.
    """
    hazards = np.logaddexp(0, logits)
    doc_indices = row_indices(bounds)
    context_hazards = np.maximum(row_sums(hazards, bounds)[doc_indices] - hazards, 0)
    context_toxicity = np.log(0.05 - np.expm1(-context_hazards))
    length_gate = np.exp(-np.logaddexp(0, logits - _SATURATION_THRESHOLD))
    length_feature = length_gate * np.log(np.diff(bounds)[doc_indices])
    return np.column_stack(
        [logits, context_toxicity, length_feature, np.ones(len(logits))]
    )


def fit_weights(
    bags: Bags, train_mask: np.ndarray, feature_count: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and a bias by iterative scaling on ``train_mask`` documents.

    Each update is proportional to the log ratio of the positive gradient term (toxic documents) to
    the negative one (clean documents and the L1 ``penalty``). Weights start near 0 and are updated
    multiplicatively while small, so the features that explain the most documents grow first and
    suppress spurious ones.
    """
    learning_rate = 0.25
    doc_indices = row_indices(bags.bounds)
    toxic = train_mask & bags.toxic
    clean = train_mask & ~bags.toxic
    weights, bias = np.full(feature_count, 1e-4), -8.0
    for _ in range(12):
        # Sentences with no active feature all have the bias as their logit, so only count them.
        active = (weights[bags.features] > _EPSILON) & train_mask[
            doc_indices[bags.holders]
        ]
        sentences, rows = np.unique(bags.holders[active], return_inverse=True)
        features, docs = bags.features[active], doc_indices[sentences]
        n_inactive = np.diff(bags.bounds) - np.bincount(docs, minlength=len(train_mask))
        for _ in range(20):
            hazards = np.logaddexp(
                0, bias + np.bincount(rows, weights[features], len(sentences))
            )
            totals = (
                LEAK
                + n_inactive * np.logaddexp(0, bias)
                + np.bincount(docs, hazards, len(train_mask))
            )
            scores, toxic_grad = -np.expm1(-hazards), toxic * _clean_odds(totals)
            pos_grad, neg_grad = (
                np.bincount(features, (scores * doc_grad[docs])[rows], feature_count)
                for doc_grad in (toxic_grad, clean)
            )
            weights += (
                np.minimum(weights, 1)
                * learning_rate
                * _log_ratio(pos_grad, neg_grad + penalty)
            )
            score_sums = n_inactive / (1 + np.exp(-bias)) + np.bincount(
                docs, scores, len(train_mask)
            )
            bias = max(
                bias
                + learning_rate
                * _log_ratio(score_sums @ toxic_grad, score_sums @ clean),
                -20,
            )
    return np.where(weights > 1e-3, weights, 0), float(bias)


def fit_context(bags: Bags, logits: np.ndarray) -> np.ndarray:
    """Fit :func:`context_features` weights by Fisher scoring, regularized towards ``_NO_CONTEXT``."""
    features = context_features(logits, bags.bounds)

    def compute_objective_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        hazards = np.logaddexp(0, features @ weights)
        deviation = weights - _NO_CONTEXT
        totals = LEAK + row_sums(hazards, bags.bounds)
        scores = -np.expm1(-hazards)
        jacobian = np.array(
            [row_sums(scores * feature, bags.bounds) for feature in features.T]
        )
        odds = _clean_odds(totals)
        log_likelihood = np.where(bags.toxic, np.log(-np.expm1(-totals)), -totals).sum()
        gradient = jacobian @ np.where(bags.toxic, odds, -1) - deviation
        free_mask = (weights + gradient).clip(*_CONTEXT_LIMITS) != weights
        jacobian *= free_mask[:, None]
        step = np.linalg.solve(
            jacobian * odds @ jacobian.T + np.eye(len(weights)), gradient * free_mask
        )
        return log_likelihood - deviation @ deviation / 2, step

    weights = _NO_CONTEXT
    best_objective, step = compute_objective_and_step(weights)
    for _ in range(25):
        candidate = (weights + step).clip(*_CONTEXT_LIMITS)
        objective, next_step = compute_objective_and_step(candidate)
        if objective > best_objective:
            weights, best_objective, step = candidate, objective, next_step
        else:
            step = step / 2
    return weights


def _clean_odds(total_hazards: np.ndarray) -> np.ndarray:
    return 1 / np.expm1(np.minimum(total_hazards, 50))


def _log_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.log((numerator + _EPSILON) / (denominator + _EPSILON)).clip(-2, 4)
