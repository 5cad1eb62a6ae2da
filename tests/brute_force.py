"""Brute-force, single-machine reference implementations of the distributed algorithms."""

import numpy as np
import pandas as pd


def roc_auc(scores, labels) -> float | None:
    """Return the fraction of (default, non-default) pairs where the default scores higher; ties count half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, float)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2 if differences.size else None


def standardise(features: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Apply a signed log transform and standardise using statistics from ``train_df``.

    Nulls are filled with 0 first, and constant features map to 0.
    """

    def signed_log1p(df: pd.DataFrame) -> pd.DataFrame:
        filled = df.astype(float).fillna(0)
        return np.sign(filled) * np.log1p(filled.abs())

    mean = signed_log1p(train_df).mean()
    std = signed_log1p(train_df).std(ddof=0)
    return (signed_log1p(features) - mean) / std.where(std >= 1e-9, np.inf)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-log_odds))


def fit_balanced_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the default scorecard by gradient descent and return its coefficients and intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    sample_weights = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    learning_rate = 1 / (
        np.linalg.eigvalsh(design.T * sample_weights @ design).max() / 4 + 0.1
    )
    params = np.zeros(design.shape[1])
    while True:
        gradient = sample_weights * (sigmoid(design @ params) - labels) @ design
        gradient[:-1] += 0.1 * params[:-1]
        if np.abs(gradient).max() < 1e-10:
            return params[:-1], params[-1]
        params -= learning_rate * gradient


def fit_isotonic(values: np.ndarray, labels: np.ndarray) -> dict[float, float]:
    """Return the least-squares non-decreasing fit per distinct value, using the max-min formula."""
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    sums = np.append(0, np.bincount(inverse_indices, labels).cumsum())
    counts = np.append(0, np.bincount(inverse_indices).cumsum())
    return {
        value: max(
            (
                (sums[index + 1 :] - sums[start])
                / (counts[index + 1 :] - counts[start])
            ).min()
            for start in range(index + 1)
        )
        for index, value in enumerate(unique_values)
    }


def min_kmeans_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 60
) -> float:
    """Return the lowest within-cluster sum of squares across random restarts of k-means."""
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(num_restarts):
        centroids = [rng.choice(points)]
        while len(centroids) < num_clusters:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(40):
            assignments = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def is_within_rank_error(
    values: np.ndarray, estimate: float, quantile: float, error: float
) -> bool:
    """Return whether the estimate is an observed value within ``error * n + 1`` ranks of the quantile."""
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=1e-9, atol=1e-9)) + 1
    )
    return bool(
        (np.abs(ranks - len(values) * quantile) <= error * len(values) + 1).any()
    )
