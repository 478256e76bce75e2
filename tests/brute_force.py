"""Brute-force, single-machine reference implementations for verifying the distributed operators."""

import numpy as np


def neighbors(ids, vectors, k):
    """Return sorted (row_id, rank, neighbor_id, distance) tuples from an exhaustive k-NN search."""
    ids, results = np.asarray(ids), []
    for row_id, vector in zip(ids, vectors):
        distances = np.sqrt(np.cumsum((vectors - vector) ** 2, axis=1)[:, -1])
        nearest_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != row_id
        ][:k]
        results += [
            (row_id, rank, ids[i], distances[i])
            for rank, i in enumerate(nearest_indices, 1)
        ]
    return sorted(results)


def tomek_links(ids, vectors, labels):
    """Return the set of (fraud ID, legitimate ID) pairs that are mutual nearest neighbours."""
    nearest_by_id = {
        row_id: neighbor_id for row_id, _, neighbor_id, _ in neighbors(ids, vectors, 1)
    }
    label_by_id = dict(zip(ids, labels))
    return {
        (a, b)
        for a, b in nearest_by_id.items()
        if nearest_by_id[b] == a and (label_by_id[a], label_by_id[b]) == (1, 0)
    }


def roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked fraud-legitimate pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def balanced_costs(labels, c=1.0):
    """Return each row's misclassification cost with balanced class weights."""
    return c * len(labels) / (2 * np.bincount(labels)[labels])


def kernel_matrix(kernel, gamma, x, y):
    """Compute the pairwise kernel values between the rows of ``x`` and ``y``."""
    dot_products = x @ y.T
    if kernel == "rbf":
        return np.exp(
            -gamma
            * ((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * dot_products)
        )
    return {
        "linear": dot_products,
        "poly": (gamma * dot_products) ** 3,
        "sigmoid": np.tanh(gamma * dot_products),
    }[kernel]


def exact_svm(gram, labels, c=1.0, balanced=True):
    """Solve a soft-margin SVM with SMO and return the dual coefficients, intercept and optimal objective value."""
    signs = 2.0 * labels - 1
    bounds = signs * (balanced_costs(labels, c) if balanced else c)
    lower = np.minimum(bounds, 0)
    upper = np.maximum(bounds, 0)
    coefs = np.zeros(len(signs))
    gradient = signs.copy()
    diagonal = gram.diagonal().copy()
    while True:
        i = np.where(coefs < upper, gradient, -np.inf).argmax()
        violations = np.where(coefs > lower, np.maximum(gradient[i] - gradient, 0), 0)
        if violations.max() < 1e-3:
            return coefs, gradient[i], coefs @ signs - coefs @ gram @ coefs / 2
        curvatures = np.maximum(diagonal[i] + diagonal - 2 * gram[i], 1e-12)
        j = (violations**2 / curvatures).argmax()
        step = min(
            violations[j] / curvatures[j], upper[i] - coefs[i], coefs[j] - lower[j]
        )
        coefs[i] += step
        coefs[j] -= step
        gradient -= step * (gram[i] - gram[j])


def platt_gradient(labels, margins, slope, intercept):
    """Return the mean Platt scaling log loss and its gradient, which is 0 only at the optimum."""
    labels = np.asarray(labels)
    margins = np.asarray(margins)
    fraud_count = labels.sum()
    legit_count = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (fraud_count + 1) / (fraud_count + 2), 1 / (legit_count + 2)
    )
    log_odds = slope * margins + intercept
    errors = (1 + np.tanh(log_odds / 2)) / 2 - targets
    return (np.logaddexp(0, log_odds) - targets * log_odds).mean(), [
        (errors * margins).mean(),
        errors.mean(),
    ]
