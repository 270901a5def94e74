"""Local level model: a latent level that follows a random walk, observed with noise."""

import math
from typing import NamedTuple

import numpy as np

# With fewer, the next day's prediction interval could span over eight typical daily changes, too wide to be useful.
MIN_DEGREES_OF_FREEDOM = 4


class Variances(NamedTuple):
    """Maximum-likelihood variances of the daily level change and the observation noise."""

    level_var: float
    noise_var: float
    log_lik: float | None


class LocalLevel(NamedTuple):
    """Fitted forecasting state: the final level, the variance of that estimate, and the level and noise variances.

    Standardised errors follow Student's t with `df` degrees of freedom; `critical` is its two-sided 95% critical value.
    """

    level: float
    level_uncertainty: float
    level_var: float
    noise_var: float
    df: float
    critical: float


def _build_variance_mix_grid(
    diffs: np.ndarray, low: float = 0.0, high: float = 1.0
) -> np.ndarray:
    """Build a grid of mixes from pure noise (0) to pure random walk (1), dense enough to separate likelihood peaks."""
    return np.linspace(low, high, 20 * int(np.sqrt(len(diffs)) + 1))


def _profile_likelihood(
    diffs: np.ndarray, mixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the level variance, noise variance and log-likelihood of each mix at its maximum-likelihood scale.

    The first differences have tridiagonal covariance, so a sine transform decorrelates them for a cheap likelihood.
    """
    n = len(diffs)
    power = (
        np.fft.rfft(np.append(0.0, diffs), 2 * (n + 1)).imag[1:-1] ** 2 * 2 / (n + 1)
    )
    noise_spectrum = 2 - 2 * np.cos(np.pi * np.arange(1, n + 1) / (n + 1))
    level_share, noise_share = mixes**4, 1 - mixes**2
    variances = level_share[:, None] + noise_share[:, None] * noise_spectrum
    scale = (power / variances).mean(axis=1)
    log_lik = -(n * (np.log(2 * np.pi * scale) + 1) + np.log(variances).sum(axis=1)) / 2
    return scale * level_share, scale * noise_share, log_lik


def most_likely_variances(values: np.ndarray) -> Variances:
    """Estimate the variances by maximum likelihood, using a full grid search and two refinements around the best."""
    diffs = np.diff(values)
    if not diffs.any():
        return Variances(0.0, 0.0, None)
    mixes = _build_variance_mix_grid(diffs)
    for _ in range(3):
        level_var, noise_var, log_lik = _profile_likelihood(diffs, mixes)
        best = log_lik.argmax()
        mixes = _build_variance_mix_grid(
            diffs, mixes[max(best - 1, 0)], mixes[min(best + 1, len(mixes) - 1)]
        )
    return Variances(level_var[best], noise_var[best], log_lik[best])


def student_t_critical_value(df: int, coverage: float = 0.95) -> float:
    """Return the two-sided Student's t quantile. With t = sqrt(df) tan(a), the density of a is a power of cos(a)."""

    def integrate_density(angle: float) -> float:
        total = angle if df % 2 else math.sin(angle)
        for power in range(3 - df % 2, df, 2):
            total = (
                math.cos(angle) ** (power - 1) * math.sin(angle) + (power - 1) * total
            ) / power
        return total

    target_area, angle = coverage * integrate_density(math.pi / 2), 0.0
    while (
        step := (target_area - integrate_density(angle)) / math.cos(angle) ** (df - 1)
    ) > 1e-14:
        angle += step
    return math.sqrt(df) * math.tan(angle)


def fit(values: np.ndarray) -> LocalLevel:
    """Run a Kalman filter for each variance mix and average the results by posterior probability.

    A few days of data cannot distinguish a random walk from noise, and the single best mix, often pure noise, would
    give far too narrow intervals. The prior on the noise share is uniform. Student's t accounts for scale uncertainty.
    """
    diffs = np.diff(values)
    df = max(len(diffs), MIN_DEGREES_OF_FREEDOM)
    if not diffs.any():
        return LocalLevel(values[-1], 0.0, 0.0, 0.0, df, student_t_critical_value(df))
    mixes = _build_variance_mix_grid(diffs)
    level_var, noise_var, log_lik = _profile_likelihood(diffs, mixes)
    level, state_var = values[0], noise_var
    for value in values[1:]:
        gain = (state_var + level_var) / (state_var + level_var + noise_var)
        level = level + gain * (value - level)
        state_var = gain * noise_var
    weights = mixes * np.exp(log_lik - log_lik.max())
    weights /= weights.sum()
    mean_level = np.clip(weights @ level, values.min(), values.max())
    variances = (
        np.array([state_var + (level - mean_level) ** 2, level_var, noise_var])
        @ weights
    )
    return LocalLevel(mean_level, *variances, df, student_t_critical_value(df))
