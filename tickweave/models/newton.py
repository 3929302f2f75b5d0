"""The arithmetic of Newton's method for a penalised logistic model, applied inside tasks to blocks of rows.

A fit is a dict: ``train_rows``, each feature's ``mean`` and ``scale``, the best ``weights`` so far with their
``objective``, the ``trial`` weights to evaluate next, and ``done``. The intercept is the last weight.
Centring only moves the unpenalised intercept, and keeps the equations well conditioned.
"""

from __future__ import annotations

import numpy as np

MAX_STEPS = 50
# A fit is done when the next step promises less than this share of the objective.
_TOLERANCE = 1e-7


def compute_block_terms(
    fit: dict, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Loss, gradient and Hessian of a block at the trial weights, as one vector that adds up over blocks."""
    design = np.column_stack(
        [(features - fit["mean"]) * fit["scale"], np.ones(len(labels))]
    )
    margins = design @ fit["trial"]
    chances = np.exp(-np.logaddexp(0, -margins))
    loss = np.logaddexp(0, margins * (1 - 2 * labels)).sum()
    hessian = design.T @ (design * (chances * (1 - chances))[:, None])
    return np.concatenate([[loss], design.T @ (chances - labels), hessian.ravel()])


def advance(fit: dict, terms: np.ndarray, l2: float) -> dict:
    """Accept the trial weights and step on from them, or halve the step if they are worse than the best."""
    trial, size = fit["trial"], len(fit["trial"])
    penalty = np.append(np.full(size - 1, l2), 0.0)
    means = terms / fit["train_rows"]
    objective = means[0] + penalty @ trial**2 / 2
    if objective > fit["objective"]:
        return fit | {"trial": (fit["weights"] + trial) / 2}
    gradient = means[1 : size + 1] + penalty * trial
    hessian = means[size + 1 :].reshape(size, size) + np.diag(penalty)
    step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
    done = bool(gradient @ step / 2 < _TOLERANCE * objective)
    return fit | {
        "weights": trial,
        "objective": objective,
        "trial": trial - step,
        "done": done,
    }


def solve(fit: dict, features: np.ndarray, labels: np.ndarray, l2: float) -> dict:
    """Run a fit to its end on rows that are all at hand."""
    for _ in range(MAX_STEPS):
        fit = advance(fit, compute_block_terms(fit, features, labels), l2)
        if fit["done"]:
            break
    return fit
