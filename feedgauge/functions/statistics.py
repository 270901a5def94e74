"""Two-sample test statistics computed from summary statistics.

A sample's moments are its size, mean and sample variance, stored in the columns `n_<sample>`, `mean_<sample>` and
`var_<sample>`. A statistic is null if either sample has fewer than two values or the standard error is near zero.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.distributions import MIN_STANDARD_ERROR


class TStatistic(NamedTuple):
    """The t-statistic for a difference in means (first sample minus second) and its degrees of freedom."""

    t: Column
    df: Column


def moment_aggregates(expr: str, sample: str) -> list[Column]:
    """Return count, mean and sample variance aggregates over the non-null values of a SQL expression."""
    return [
        F.expr(f"count({expr}) AS n_{sample}"),
        F.expr(f"avg({expr}) AS mean_{sample}"),
        F.expr(f"var_samp({expr}) AS var_{sample}"),
    ]


def merge_moments(sample: str) -> list[Column]:
    """Return aggregates that merge the moments of disjoint subsets into the moments of the full sample."""
    n = f"n_{sample}"
    mean = f"mean_{sample}"
    variance = f"var_{sample}"
    overall_mean = f"try_divide(sum({n} * {mean}), sum({n}))"
    ss_within = f"coalesce(sum(({n} - 1) * {variance}), 0)"
    ss_between = f"abs(sum({n} * {mean} * {mean}) - sum({n} * {mean}) * {overall_mean})"
    # Cap the between-group sum of squares using the range of the means, so rounding cannot add spurious variance.
    max_ss_between = f"sum({n}) * pow(max({mean}) - min({mean}), 2) / 4"
    return [
        F.expr(f"sum({n}) AS {n}"),
        F.expr(f"{overall_mean} AS {mean}"),
        F.expr(
            f"try_divide({ss_within} + least({ss_between}, {max_ss_between}), sum({n}) - 1) AS {variance}"
        ),
    ]


def _null_unless_testable(expr: str, a: str, b: str, variance: str) -> Column:
    has_min_size = f"least(n_{a}, n_{b}) >= 2"
    has_variance = f"sqrt({variance}) >= {MIN_STANDARD_ERROR}"
    return F.expr(
        f"CASE WHEN {has_min_size} THEN CASE WHEN {has_variance} THEN {expr} END END"
    )


def _t_statistic(a: str, b: str, variance: str, dof: str) -> TStatistic:
    t = f"(mean_{a} - mean_{b}) / sqrt({variance})"
    return TStatistic(
        _null_unless_testable(t, a, b, variance),
        _null_unless_testable(dof, a, b, variance),
    )


def welch_t_statistic(a: str, b: str) -> TStatistic:
    """Compute Welch's t-statistic, which allows unequal variances."""
    variance = f"var_{a} / n_{a} + var_{b} / n_{b}"
    dof = f"pow({variance}, 2) / (pow(var_{a} / n_{a}, 2) / (n_{a} - 1) + pow(var_{b} / n_{b}, 2) / (n_{b} - 1))"
    return _t_statistic(a, b, variance, dof)


def student_t_statistic(a: str, b: str) -> TStatistic:
    """Compute Student's t-statistic using the pooled variance."""
    dof = f"double(n_{a} + n_{b} - 2)"
    variance = f"((n_{a} - 1) * var_{a} + (n_{b} - 1) * var_{b}) / {dof} * (1 / n_{a} + 1 / n_{b})"
    return _t_statistic(a, b, variance, dof)


def mann_whitney_z_score(a: str, b: str, u: str, tie_term: str) -> Column:
    """Compute the absolute z-score of the Mann-Whitney statistic `u`, with tie and continuity corrections.

    `tie_term` is N^3 - sum(t^3), where N is the total sample size and t is the size of each group of equal values.
    """
    n_pairs = f"double(n_{a}) * n_{b}"
    variance = f"{n_pairs} / 12 * {tie_term} / (n_{a} + n_{b}) / (n_{a} + n_{b} - 1)"
    return _null_unless_testable(
        f"greatest(abs({u} - {n_pairs} / 2) - 0.5, 0) / sqrt({variance})",
        a,
        b,
        variance,
    )
