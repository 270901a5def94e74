"""Damped local trend model: a linear trend and regressors, plus smoothed level, damped slope and seasonality."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from feedgauge.models.regression import Prior, find_map_estimate

DAMPING = 0.8
# Smoothing weights are parameterised as the level weight, the slope weight as a fraction of it, and the seasonal weight
# as a fraction of the remainder, so the unit cube covers their usual range. A local search refines this initial grid.
_INITIAL_PARAM_GRID = np.array(
    list(
        product(
            (0, 0.01, 0.04, 0.1, 0.2, 0.35, 0.55, 0.8, 1), (0, 0.2, 1), (0, 0.1, 0.4, 1)
        )
    )
)
_SEARCH_DIRECTIONS = np.array(list(product((0, -1, 1), repeat=3)))
_STEP_SIZES = (0.3, 0.15, 0.07, 0.03)
_AXIS_SCALES = np.array([0.25, 1, 0.6])
# Prior standard deviation of the linear trend per season, as a fraction of the series mean: 10% over 30 days.
TREND_PRIOR_SCALE = 0.1 / 30
_ORIGIN_OFFSETS = (-1, 0, 1)
_EPSILON = 1e-9


class Variant(NamedTuple):
    """A named set of regressors and the prior on their coefficients."""

    name: str
    regressors: tuple[str, ...] = ()
    prior: Prior = Prior()


class ExponentialSmoother:
    """Level, slope and seasonal states in error-correction form. States may be arrays to vectorise over candidates."""

    def __init__(
        self,
        level: float,
        season: Sequence,
        weights: Sequence,
        damping: float = DAMPING,
    ) -> None:
        self.level = level
        self.slope = 0.0
        self.season = list(season)
        self.weights = tuple(weights)
        self.damping = damping

    def forecast(self) -> np.ndarray:
        """Return the one-step-ahead forecast."""
        return self.level + self.damping * self.slope + self.season[0]

    def advance(self, error: np.ndarray) -> None:
        """Advance the state by one step, given the forecast `error` (actual minus forecast)."""
        level_weight, slope_weight, season_weight = self.weights
        drift = self.damping * self.slope
        self.level, self.slope = (
            self.level + drift + level_weight * error,
            drift + slope_weight * error,
        )
        self.season.append(self.season.pop(0) + season_weight * error)


class _CandidateModels:
    """One-step errors and final states of each input column under each candidate set of smoothing weights.

    Each column is initialised with its seasonal means. An extra column of ones is initialised at zero, so its errors
    capture the effect of changing the initial level.
    """

    def __init__(self, columns: np.ndarray, period: int, shares: np.ndarray) -> None:
        level, slope, season = shares.T
        self.shares = shares
        self.weights = np.column_stack([level, level * slope, (1 - level) * season])
        initial_season = [
            np.append(columns[step::period].mean(axis=0), 0) for step in range(period)
        ]
        columns = np.column_stack([columns, np.ones(len(columns))])
        self.errors = errors = np.repeat(columns[:, None], len(shares), axis=1)
        self.states = ExponentialSmoother(
            0.0,
            initial_season,
            np.repeat(self.weights.T[:, :, None], columns.shape[1], axis=2),
        )
        for error in errors:
            error -= self.states.forecast()
            self.states.advance(error)
        # Some extreme weights are unstable: an error in the initial level grows instead of decaying.
        self.is_stable = np.abs(errors[period:, :, -1]).max(axis=0) <= 1
        errors[
            :,
            :,
            np.abs(errors[:, 0]).max(axis=0) <= _EPSILON * np.abs(columns).max(axis=0),
        ] = 0

        gram = errors.transpose(1, 2, 0) @ errors.transpose(1, 0, 2)
        self.first_levels = gram[:, -1] / gram[:, -1:, -1]
        self.products = gram - gram[:, :, -1:] * self.first_levels[:, None]


def fit(
    values: np.ndarray,
    regressors: Mapping[str, np.ndarray],
    variants: Sequence[Variant],
    period: int,
) -> list[dict[str, object]]:
    """Return the maximum a posteriori (MAP) model and final state for each variant. Requires two full seasons.

    For fixed weights, one-step errors are linear in the data. The response, time index and regressors are therefore
    smoothed under many candidate weights at once, and each variant reduces to a small regression on their errors. The
    search starts with a coarse grid over the full range, then refines around each variant's best candidate.
    """
    n = len(values)
    scale = np.abs(values).mean() or 1.0
    columns = np.column_stack([values, np.arange(1 - n, 1), *regressors.values()])
    trend_prior = Prior("normal", scale=TREND_PRIOR_SCALE * scale / period)

    def fit_variant(
        variant: Variant, candidates: _CandidateModels, indices: np.ndarray
    ) -> dict[str, object]:
        cols = [
            0,
            1,
            *[2 + list(regressors).index(name) for name in variant.regressors],
        ]
        priors = [trend_prior] + [variant.prior] * len(variant.regressors)
        indices = indices[candidates.is_stable[indices]]
        pos, coefficients, converged = find_map_estimate(
            candidates.products[np.ix_(indices, cols, cols)], n, priors
        )
        best = indices[pos]
        loadings = np.zeros(candidates.errors.shape[2])
        loadings[cols] = np.append(1, -coefficients)
        loadings[-1] = -candidates.first_levels[best] @ loadings
        residuals = candidates.errors[:, best] @ loadings
        rmse = np.sqrt(np.square(residuals).mean())
        return {
            "variant": variant.name,
            "level": candidates.states.level[best] @ loadings - loadings[-1],
            "slope": candidates.states.slope[best] @ loadings,
            "trend": coefficients[0],
            "season": np.array(candidates.states.season)[:, best] @ loadings,
            "betas": dict(zip(variant.regressors, coefficients[1:], strict=True)),
            "shares": candidates.shares[best],
            "weights": candidates.weights[best],
            "residuals": residuals,
            "train_rmse": rmse if rmse > _EPSILON * scale else 0.0,
            "n_params": candidates.weights.shape[1]
            + period
            + 2
            + np.count_nonzero(coefficients[1:]),
            "converged": converged,
        }

    candidates = _CandidateModels(columns, period, _INITIAL_PARAM_GRID)
    models = [
        fit_variant(variant, candidates, np.arange(len(_INITIAL_PARAM_GRID)))
        for variant in variants
    ]
    for step in _STEP_SIZES:
        # Search in square-root space for finer resolution at small weights.
        grids = [
            (np.sqrt(model["shares"]) + step * _AXIS_SCALES * _SEARCH_DIRECTIONS).clip(
                0, 1
            )
            ** 2
            for model in models
        ]
        candidates = _CandidateModels(columns, period, np.concatenate(grids))
        variant_indices = np.arange(len(candidates.shares)).reshape(len(variants), -1)
        models = [
            fit_variant(variant, candidates, idx)
            for variant, idx in zip(variants, variant_indices, strict=True)
        ]
    return models


def smooth(
    values: np.ndarray, period: int, weights: Sequence[float], damping: float
) -> tuple[list, list]:
    """Initialise from the first season, then return the one-step forecast and updated level for each later step."""
    level = values[:period].mean()
    smoother = ExponentialSmoother(level, values[:period] - level, weights, damping)
    fitted, levels = [], []
    for value in values[period:]:
        fitted.append(smoother.forecast())
        smoother.advance(value - fitted[-1])
        levels.append(smoother.level)
    return fitted, levels


def simulate_forecast_errors(
    residuals: np.ndarray,
    period: int,
    weights: Sequence[float],
    shape: tuple[int, int],
    seed: int,
) -> np.ndarray:
    """Simulate deviations from the point forecast, indexed by step and path.

    Each path replays the training residuals in order from a random origin, wrapping around at the end. This reproduces
    the model's multi-step errors, in which spikes decay and off-peak hours keep their low variance; independent draws
    would turn every spike into a permanent level shift. Origins are chosen to resemble the end of training: they fall
    near the same time of day, and only the half with levels closest to the final level are sampled.
    """
    n_steps, n_paths = shape
    errors = residuals[len(residuals) % period :]
    errors = errors - errors.mean()
    candidate_origins = (
        np.arange(0, len(errors), period)[:, None] + _ORIGIN_OFFSETS
    ).ravel()
    level_gaps = np.abs(errors.cumsum().take(candidate_origins - 1, mode="wrap"))
    origins = np.random.default_rng(seed).choice(
        candidate_origins[level_gaps <= np.median(level_gaps)], n_paths
    )
    smoother = ExponentialSmoother(0.0, np.zeros(period), weights)
    deviations = np.empty(shape)
    for step in range(n_steps):
        error = errors.take(origins + step, mode="wrap")
        deviations[step] = smoother.forecast() + error
        smoother.advance(error)
    return deviations
