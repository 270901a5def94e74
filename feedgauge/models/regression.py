"""Least-squares regression with a prior on each coefficient, vectorised over candidate datasets."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np

_MAX_SWEEPS = 2_000
_SWEEPS_PER_EXTRAPOLATION = 20


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float = 0.0
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full_like(numerator, default),
        where=denominator != 0,
    )


class Prior(NamedTuple):
    """Prior distribution of a regression coefficient.

    'normal' is Gaussian with the given `mean` and standard deviation `scale`. 'lasso' is zero-mean Laplace with the
    given `scale`. 'auto_ridge' is zero-mean Gaussian with its variance estimated by maximum marginal likelihood.
    """

    kind: Literal["flat", "normal", "auto_ridge", "lasso"] = "flat"
    mean: float = 0.0
    scale: float = 0.5
    non_negative: bool = False

    def shrink(self, estimate: np.ndarray, variance: np.ndarray) -> np.ndarray:
        """Return the maximum a posteriori (MAP) coefficient, given a least-squares estimate and its variance."""
        if self.kind == "normal":
            estimate = self.mean + (estimate - self.mean) * self.scale**2 / (
                self.scale**2 + variance
            )
        elif self.kind == "auto_ridge":
            estimate = _safe_divide(np.maximum(estimate**2 - variance, 0), estimate)
        elif self.kind == "lasso":
            estimate = np.sign(estimate) * np.maximum(
                np.abs(estimate) - variance / self.scale, 0
            )
        return np.maximum(estimate, 0) if self.non_negative else estimate

    def cost(self, coefficient: np.ndarray) -> np.ndarray | float:
        """Return the negative log prior density, up to a constant."""
        if self.kind == "normal":
            return np.square((coefficient - self.mean) / self.scale) / 2
        return np.abs(coefficient) / self.scale if self.kind == "lasso" else 0.0


def _extrapolate_remaining_steps(prev_step: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Sum the remaining steps as a geometric series. Correlated columns push the common ratio close to 1."""
    ratio = _safe_divide(
        (prev_step * step).sum(axis=1), np.square(prev_step).sum(axis=1)
    )
    return (
        step * np.where(np.abs(ratio) < 1, _safe_divide(ratio, 1 - ratio), 0)[:, None]
    )


def find_map_estimate(
    gram: np.ndarray, n: int, priors: Sequence[Prior]
) -> tuple[int, np.ndarray, bool]:
    """Return the MAP candidate's index and coefficients, and whether its coordinate descent converged.

    `gram` holds one Gram matrix per candidate, computed over `n` rows of the response and one column per prior.
    """
    loadings = np.zeros(gram.shape[:2])
    loadings[:, 0] = -1

    def compute_residual_variance() -> np.ndarray:
        return np.maximum(
            np.einsum("ci,cij,cj->c", loadings, gram, loadings) / n,
            np.finfo(float).tiny,
        )

    step = np.zeros_like(loadings)
    for sweep in range(_MAX_SWEEPS):
        prev_loadings, prev_step = loadings.copy(), step
        for column, prior in enumerate(priors, start=1):
            sum_sq = gram[:, column, column]
            estimate = _safe_divide(
                sum_sq * loadings[:, column] - (gram[:, column] * loadings).sum(axis=1),
                sum_sq,
            )
            loadings[:, column] = prior.shrink(
                estimate, _safe_divide(compute_residual_variance(), sum_sq, np.inf)
            )
        step = loadings - prev_loadings
        converged = (np.abs(step) <= 1e-8 * np.abs(loadings) + 1e-14).all(axis=1)
        if converged.all():
            break
        if sweep % _SWEEPS_PER_EXTRAPOLATION == _SWEEPS_PER_EXTRAPOLATION // 2:
            loadings[~converged] += _extrapolate_remaining_steps(
                prev_step[~converged], step[~converged]
            )
    coefficients = loadings[:, 1:]
    best = np.argmin(
        n / 2 * np.log(compute_residual_variance())
        + sum(map(Prior.cost, priors, coefficients.T))
    )
    return best, coefficients[best], bool(converged[best])
