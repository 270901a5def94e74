"""Significance tests between test and control arms, for any number of experiments, metrics and segments at once.

Observations are rows with an `arm` and a value column; null values are ignored. `by` lists the grouping keys that
identify a comparison. All results are exact and avoid single-task sorts and pairwise comparisons of observations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from feedgauge.functions import statistics
from feedgauge.functions.distributions import (
    chi_square_sf,
    flush_underflow,
    normal_sf,
    student_t_two_sided_p_value,
)
from feedgauge.functions.numbers import safe_divide, snap_to_zero
from feedgauge.functions.statistics import (
    TStatistic,
    student_t_statistic,
    welch_t_statistic,
)
from feedgauge.operators.experiments import ARM_KEYS, ARMS, EXPERIMENT_KEYS
from feedgauge.operators.joins import join_group_summary
from feedgauge.operators.ordering import exact_median, add_cumulative_counts

ALPHA = 0.05
SIZE_COLUMNS = ("n_test", "n_control")
MEAN_COLUMNS = ("mean_test", "mean_control")
SCORECARD_COLUMNS = (
    *SIZE_COLUMNS,
    "mean_diff",
    "levene_p",
    "method",
    "t_test_p",
    "rank_p",
    "superiority",
)


def _arm_moment_aggregates(value_col: str, suffix: str = "") -> list[Column]:
    return [
        agg
        for arm in ARMS
        for agg in statistics.moment_aggregates(
            f"IF(arm = '{arm}', {value_col}, NULL)", arm + suffix
        )
    ]


def arm_moments(
    observations: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each arm's size, mean and sample variance: `n_test`, `mean_test`, `var_test`, and likewise for control."""
    return observations.groupBy(*by).agg(*_arm_moment_aggregates(value_col))


def merge_arm_moments() -> list[Column]:
    """Return aggregate expressions that merge the `arm_moments` of disjoint sets of observations."""
    return [agg for arm in ARMS for agg in statistics.merge_moments(arm)]


def with_welch_test(moments: DataFrame) -> DataFrame:
    """Add Welch's `t` (test minus control), its `df` and the two-sided `p_value` to `arm_moments` output."""
    return moments.withColumns(welch_t_statistic(*ARMS)._asdict()).withColumn(
        "p_value", student_t_two_sided_p_value("t", "df")
    )


def with_both_t_tests(moments: DataFrame) -> DataFrame:
    """Expand each `arm_moments` row into one row per `method` ('welch', 'student') with `t`, `df` and `p_value`."""
    tests = stack(
        lit(2),
        lit("welch"),
        *welch_t_statistic(*ARMS),
        lit("student"),
        *student_t_statistic(*ARMS),
    )
    return moments.select("*", tests.alias("method", "t", "df")).withColumn(
        "p_value", student_t_two_sided_p_value("t", "df")
    )


def rank_values(
    observations: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with cumulative counts of `test`, `control` and `entries`."""
    count_exprs = [
        expr(f"count_if(arm = '{arm}' AND {value_col} IS NOT NULL) AS {arm}")
        for arm in ARMS
    ]
    value_counts = (
        observations.groupBy(*by, value_col)
        .agg(*count_exprs)
        .withColumn("entries", lit(1))
    )
    return add_cumulative_counts(value_counts, by, value_col, [*ARMS, "entries"])


def rank_summary(
    observations: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute arm sizes, exact medians, and the test arm's `wins` and `ties` across all test-control pairs."""
    tie_count = "double(test + control)"
    total_count = "(test_total + control_total)"
    return (
        rank_values(observations, by, value_col)
        .groupBy(*by)
        .agg(
            *[F.sum(arm).alias(f"n_{arm}") for arm in ARMS],
            *[exact_median(value_col, arm).alias(f"median_{arm}") for arm in ARMS],
            expr("sum(test * control_below) AS wins"),
            expr("sum(test * control) AS ties"),
            expr(
                f"sum({tie_count} * ({total_count} - {tie_count}) * ({total_count} + {tie_count})) AS rank_spread"
            ),
        )
    )


def with_rank_test(ranks: DataFrame) -> DataFrame:
    """Add Mann-Whitney `u` and `rank_p` to `rank_summary` output, plus `superiority`, the test arm's pairwise win rate."""
    return (
        ranks.selectExpr(
            "*",
            "wins + ties / 2 AS u",
            "try_divide(wins, double(n_test) * n_control) AS superiority",
        )
        .withColumn(
            "rank_z", statistics.mann_whitney_z_score(*ARMS, "u", "rank_spread")
        )
        .withColumn("rank_p", 2 * normal_sf("rank_z"))
    )


def chi_square_test(
    observations: DataFrame, by: Sequence[str], category_col: str
) -> DataFrame:
    """Run Pearson's chi-square test of homogeneity, returning arm sizes, `n_values` (category count), `chi2` and `p_value`.

    The statistic and p-value are null if an arm is empty or there are fewer than two categories.
    """
    count_exprs = [
        expr(f"count_if(arm = '{arm}' AND {category_col} IS NOT NULL) AS {arm}")
        for arm in ARMS
    ]
    arm_sizes = {f"n_{arm}": F.sum(arm).over(Window.partitionBy(*by)) for arm in ARMS}
    contingency_table = (
        observations.groupBy(*by, category_col).agg(*count_exprs).withColumns(arm_sizes)
    )
    squared_diff = expr("pow(double(test) * n_control - double(control) * n_test, 2)")
    chi2 = snap_to_zero(
        F.sum(
            safe_divide(
                squared_diff, expr("double(n_test) * n_control * (test + control)")
            )
        ),
        1e-12,
    )
    results = contingency_table.groupBy(*by, *SIZE_COLUMNS).agg(
        count(category_col).alias("n_values"),
        when(count(category_col) >= 2, chi2).alias("chi2"),
    )
    results = results.withColumn("p_value", chi_square_sf("chi2", "(n_values - 1)"))
    return results.withColumn("p_value", flush_underflow("p_value"))


def _with_named_tests(moments: DataFrame, **tests: TStatistic) -> DataFrame:
    stat_cols = {
        f"{name}_{field}": value
        for name, test in tests.items()
        for field, value in test._asdict().items()
    }
    p_values = {
        f"{name}_p": student_t_two_sided_p_value(f"{name}_t", f"{name}_df")
        for name in tests
    }
    return moments.withColumns(stat_cols).withColumns(p_values)


def compare_arms(
    observations: DataFrame,
    by: Sequence[str],
    value_col: str,
    unit: str,
    max_groups: int | None = None,
) -> DataFrame:
    """Compute `arm_moments`, `mean_diff`, the Mann-Whitney test, `welch_p`, `student_p`, `levene_w` and `levene_p`.

    Levene's test is computed as Student's t-test on absolute deviations from each arm's median. `unit` is the column
    that identifies an observation within its arm, and `max_groups` is a known upper bound on the number of comparisons.
    """
    ranks = rank_summary(observations, by, value_col).drop(*SIZE_COLUMNS)
    summary = (
        join_group_summary(observations, ranks, by, spread_by=unit, max_rows=max_groups)
        .withColumn(
            "distance",
            expr(f"abs({value_col} - IF(arm = 'test', median_test, median_control))"),
        )
        .groupBy(*by)
        .agg(
            *_arm_moment_aggregates(value_col),
            *_arm_moment_aggregates("distance", suffix="_distance"),
            *[F.max(name).alias(name) for name in ranks.columns if name not in by],
        )
    )
    levene = student_t_statistic("test_distance", "control_distance")
    results = _with_named_tests(
        with_rank_test(summary),
        welch=welch_t_statistic(*ARMS),
        student=student_t_statistic(*ARMS),
        levene=levene,
    )
    return results.selectExpr(
        "*", "mean_test - mean_control AS mean_diff", "levene_t * levene_t AS levene_w"
    )


def with_chosen_t_test(comparisons: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add `method` and `t_test_p`: Student's t-test if Levene's test does not reject equal variances, else Welch's."""
    equal_variances = col("levene_p") > alpha
    return comparisons.withColumns(
        {
            "method": when(equal_variances, "student").otherwise("welch"),
            "t_test_p": when(equal_variances, col("student_p")).otherwise(
                col("welch_p")
            ),
        }
    )


def compare_metric_sensitivity(
    results: DataFrame, by: Sequence[str], p_value_col: str
) -> DataFrame:
    """Flag whether each `candidate` metric has a smaller p-value than 'ctr', given one p-value per group and `metric`."""
    is_ctr = col("metric") == "ctr"
    ctr_p = F.max(when(is_ctr, col(p_value_col))).over(Window.partitionBy(*by))
    return (
        results.withColumn("ctr_p", ctr_p)
        .filter(~is_ctr)
        .select(
            *by,
            col("metric").alias("candidate"),
            "ctr_p",
            col(p_value_col).alias("candidate_p"),
            (col(p_value_col) < col("ctr_p")).alias("more_sensitive"),
        )
    )


def cumulative_ctr_moments(daily_counts: DataFrame) -> DataFrame:
    """Compute `arm_moments` of cumulative user CTR through each active `event_date`, from `compute_daily_unit_counts`.

    A unit's CTR is constant between its consecutive active dates. Units are aggregated per interval, and only those
    aggregates are exploded into daily rows, so the cost does not scale with units times days.
    """
    unit_window = Window.partitionBy("user_id", *ARM_KEYS).orderBy("event_date")
    cumulative_ctr = daily_counts.select(
        *ARM_KEYS,
        col("event_date").alias("since"),
        lead("event_date").over(unit_window).alias("until"),
        safe_divide(
            F.sum("likes").over(unit_window), F.sum("views").over(unit_window)
        ).alias("ctr"),
    )
    last_date = coalesce(
        date_sub("until", 1), F.max("since").over(Window.partitionBy(*EXPERIMENT_KEYS))
    )
    interval_moments = arm_moments(
        cumulative_ctr, [*EXPERIMENT_KEYS, "since", "until"], "ctr"
    ).withColumn("last_date", last_date)
    return (
        interval_moments.withColumn(
            "event_date", explode(sequence("since", "last_date"))
        )
        .groupBy(*EXPERIMENT_KEYS, "event_date")
        .agg(F.max("since").alias("since"), *merge_arm_moments())
        .filter(col("since") == col("event_date"))
        .drop("since")
    )
