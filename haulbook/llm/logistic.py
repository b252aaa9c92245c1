"""Calibrated logistic regression on a bounded sample of rows, implemented in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_FOLDS = 5
NEWTON_STEPS = 25
CONJUGATE_GRADIENT_STEPS = 15


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    sample_weight: np.ndarray | float = 1.0,
) -> LinearModel:
    """Minimise the weighted log loss plus a ridge penalty, using the Newton conjugate gradient method."""
    means = (
        features.mean(axis=0)
        if len(features)
        else np.zeros(features.shape[1], features.dtype)
    )
    penalty = np.append(np.full(len(means), ridge), 1e-3)

    def forward(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1].astype(features.dtype) + (
            params[-1] - means @ params[:-1]
        )

    def backward(row_grads: np.ndarray) -> np.ndarray:
        return np.append(
            row_grads.astype(features.dtype) @ features - row_grads.sum() * means,
            row_grads.sum(),
        )

    def compute_loss(params: np.ndarray) -> float:
        log_odds = forward(params)
        return (
            np.sum(sample_weight * (np.logaddexp(0, log_odds) - targets * log_odds))
            + penalty @ params**2 / 2
        )

    coef = np.zeros(len(penalty))
    for _ in range(NEWTON_STEPS):
        probs, loss = sigmoid(forward(coef)), compute_loss(coef)
        neg_gradient = backward(sample_weight * (targets - probs)) - penalty * coef
        step, residual, direction = np.zeros_like(coef), neg_gradient, neg_gradient
        for _ in range(CONJUGATE_GRADIENT_STEPS):
            if (residual_norm_sq := residual @ residual) <= 1e-3 * (
                neg_gradient @ neg_gradient
            ):
                break
            hessian_product = (
                backward(sample_weight * probs * (1 - probs) * forward(direction))
                + penalty * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step, residual = (
                step + step_size * direction,
                residual - step_size * hessian_product,
            )
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        if neg_gradient @ step <= 1e-3 * loss:
            break
        coef = next(
            (
                coef + step / 2**halvings
                for halvings in range(20)
                if compute_loss(coef + step / 2**halvings) < loss
            ),
            coef,
        )
    return LinearModel(
        coef[:-1].astype(features.dtype), float(coef[-1] - means @ coef[:-1])
    )


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, is_trusted: np.ndarray, ridge: float
) -> LinearModel:
    """Fit one model per cross-validation fold, average them and calibrate the result on out-of-fold predictions.

    All rows are used for training, but only `is_trusted` rows are held out for Platt scaling, so pseudo-labels
    are never used as ground truth for calibration. Smoothed targets prevent overconfidence on small samples.
    With no rows, or a model that performs worse than chance, the result predicts only the base rate.
    """
    folds = np.full(len(labels), -1)
    for label in (0, 1):
        indices = np.flatnonzero(is_trusted & (labels == label))
        folds[indices] = np.arange(len(indices)) % NUM_FOLDS
    models = [
        fit_logistic(features, labels, ridge, folds != fold)
        for fold in range(NUM_FOLDS)
    ]
    held_out_log_odds = sum(
        (folds == fold) * model.log_odds(features) for fold, model in enumerate(models)
    )[is_trusted, None]

    num_positive = labels[is_trusted].sum()
    num_negative = (1 - labels[is_trusted]).sum()
    targets = np.where(
        labels[is_trusted] == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (num_negative + 2),
    )
    calibrator = fit_logistic(held_out_log_odds, targets, 1e-3)
    if calibrator.weights[0] < 0:
        calibrator = fit_logistic(0 * held_out_log_odds, targets, 1e-3)
    weights = np.mean([model.weights for model in models], axis=0)
    bias = np.mean([model.bias for model in models])
    return LinearModel(
        calibrator.weights[0] * weights,
        float(calibrator.weights[0] * bias + calibrator.bias),
    )
