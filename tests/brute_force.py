"""Brute-force reference implementations of the library's statistics, for small arrays."""

import numpy as np
import pandas as pd

from tests.comparing import query
from tillworks.analytics.churn import MODEL_FEATURES
from tillworks.plans.common_sql import SHOPPERS_CTE


def build_model_table(input_dir: str) -> pd.DataFrame:
    """Return each shopper's label, split and log-scaled features, indexed by household."""
    shoppers = query(
        input_dir, f"WITH {SHOPPERS_CTE} SELECT * FROM shoppers ORDER BY household_id"
    ).set_index("household_id")
    return shoppers.assign(
        **{name: np.log1p(shoppers[name].clip(lower=0)) for name in MODEL_FEATURES}
    )


def fit_logistic_regression(x, y) -> np.ndarray:
    """Fit a maximum-likelihood logistic regression with Newton's method and return the intercept and coefficients."""
    design_matrix = np.column_stack([np.ones(len(x)), x])
    y = np.asarray(y)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        p = predict_logistic_probability(weights, x)
        weights += np.linalg.solve(
            design_matrix.T * (p * (1 - p)) @ design_matrix, design_matrix.T @ (y - p)
        )
    return weights


def predict_logistic_probability(weights: np.ndarray, x) -> np.ndarray:
    return 1 / (1 + np.exp(-np.column_stack([np.ones(len(x)), x]) @ weights))


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1).mean() / 2
    )


def knn_mutual_information(x, y, n_neighbours: int = 3) -> float:
    """Estimate mutual information with Ross's k-NN estimator. Assumes that ``x`` has no ties."""
    x, y = np.asarray(x), np.asarray(y)
    class_sizes = np.array([(y == label).sum() for label in y])
    x, y, class_sizes = (
        x[class_sizes > 1],
        y[class_sizes > 1],
        class_sizes[class_sizes > 1],
    )
    digamma = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(x)))])
        - np.euler_gamma
    )
    terms = []
    for value, label, class_size in zip(x, y, class_sizes):
        k = min(n_neighbours, class_size - 1)
        distances = np.abs(x - value)
        n_within_radius = (distances < np.sort(distances[y == label])[k]).sum()
        terms.append(digamma[k] - digamma[class_size] - digamma[n_within_radius])
    return max(0.0, digamma[len(x)] + np.mean(terms))


def mean_jittered_mutual_information(x, y, n_draws: int = 20) -> float:
    noise = np.random.default_rng(0).normal(scale=1e-10, size=(n_draws, len(x)))
    return float(
        np.mean([knn_mutual_information(np.asarray(x) + jitter, y) for jitter in noise])
    )


def lowess(x, y, points: int = 100) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the evaluation grid and the standard and robust LOWESS fits, with NaN where a fit is undefined."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    grid = np.linspace(x.min(), x.max(), points)

    def fit_at(point: float, robustness_weights: np.ndarray) -> float:
        distances = np.abs(x - point)
        radius = np.sort(distances)[2 * len(x) // 3 - 1]
        mask = (distances < radius) & (robustness_weights > 0)
        if len(set(x[mask])) < 2:
            return np.nan
        weights = robustness_weights[mask] * (1 - (distances[mask] / radius) ** 3) ** 3
        return np.polyfit(x[mask] - point, y[mask], 1, w=np.sqrt(weights))[1]

    standard_fit = robust_fit = np.array(
        [fit_at(point, np.ones(len(x))) for point in grid]
    )
    for _ in range(3):
        residuals = np.abs(y - np.interp(x, grid, robust_fit))
        if np.isnan(robust_fit).any() or np.median(residuals) < 1e-6:
            break
        robustness_weights = (
            np.clip(1 - (residuals / (6 * np.median(residuals))) ** 2, 0, None) ** 2
        )
        robust_fit = np.array([fit_at(point, robustness_weights) for point in grid])
    return grid, standard_fit, robust_fit
