"""Jobs over the `experiments` table. Each processes all registered experiments in a single scan of the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    least,
    lit,
    percentile_approx,
)

from feedgauge.functions.distributions import flush_underflow
from feedgauge.functions.numbers import snap_to_zero
from feedgauge.operators import experiments, resampling, significance
from feedgauge.operators.events import SEGMENT_KEYS
from feedgauge.operators.experiments import (
    ARM_KEYS,
    BUCKETS,
    EXPERIMENT_KEYS,
    SMOOTHING_VIEWS,
    Registry,
)
from feedgauge.operators.ordering import top_n_per_group, compute_histogram
from feedgauge.operators.resampling import BOOTSTRAP_REPLICATES, SAMPLE_SIZE, SUBSAMPLES
from feedgauge.operators.series import melt_metrics
from feedgauge.operators.significance import (
    MEAN_COLUMNS,
    SCORECARD_COLUMNS,
    SIZE_COLUMNS,
)
from feedgauge.runtime import checkpoint
from feedgauge.sources.inputs import read_feed, read_table

UNIT_METRICS = ("ctr", "smoothed_ctr", "linearized_likes")


def _read_registry(spark: SparkSession, location: str) -> Registry:
    return Registry.of(read_table(spark, location, "experiments"))


def _read_units(
    spark: SparkSession, location: str, with_blanks: bool = False
) -> tuple[DataFrame, int]:
    """Return per-unit metrics and the experiment count. `with_blanks` adds a placeholder unit per experiment."""
    registry = _read_registry(spark, location)
    units = experiments.compute_user_metrics(read_feed(spark, location), registry)
    return registry.with_blank_units(units) if with_blanks else units, registry.size


def experiment_user_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Return likes, views and CTR for each user in each arm."""
    return _read_units(spark, location)[0]


def experiment_units_preview(
    spark: SparkSession, location: str, *, rows: int = 5
) -> DataFrame:
    """Preview the first `rows` units of each experiment, ordered by user ID."""
    preview = top_n_per_group(
        experiment_user_metrics(spark, location),
        EXPERIMENT_KEYS,
        ["user_id", "arm"],
        rows,
        "user_id",
    )
    return preview.select(
        *EXPERIMENT_KEYS, "row_no", "user_id", "arm", "likes", "views", "ctr"
    )


def experiment_arm_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each arm: sample size, pooled and mean CTR, and the number of users present in both arms."""
    return experiments.summarize_arms(experiment_user_metrics(spark, location))


def experiment_balance_check(
    spark: SparkSession,
    location: str,
    *,
    dimensions: Sequence[str] = ("source", "os", "gender", "age"),
) -> DataFrame:
    """Check covariate balance between each experiment's arms with a chi-square test per dimension."""
    registry = _read_registry(spark, location)
    units = experiments.get_earliest_attributes(
        read_feed(spark, location), registry, dimensions
    )
    placeholders = registry.experiments.select(
        *EXPERIMENT_KEYS, explode(lit(list(dimensions))).alias("dimension")
    )
    units = units.unionByName(placeholders, allowMissingColumns=True)
    return significance.chi_square_test(
        units, [*EXPERIMENT_KEYS, "dimension"], "dimension_value"
    )


def experiment_t_tests(spark: SparkSession, location: str) -> DataFrame:
    """Run Welch's and Student's t-tests on user CTR."""
    units, _ = _read_units(spark, location, with_blanks=True)
    moments = significance.arm_moments(units, EXPERIMENT_KEYS, "ctr")
    return significance.with_both_t_tests(moments).select(
        *EXPERIMENT_KEYS, "method", *SIZE_COLUMNS, *MEAN_COLUMNS, "t", "df", "p_value"
    )


def experiment_variance_test(spark: SparkSession, location: str) -> DataFrame:
    """Test user CTR for equal variance across arms using the median-centered Levene test."""
    units, n_experiments = _read_units(spark, location, with_blanks=True)
    return significance.compare_arms(
        checkpoint(units), EXPERIMENT_KEYS, "ctr", "user_id", max_groups=n_experiments
    ).selectExpr(
        *EXPERIMENT_KEYS,
        *SIZE_COLUMNS,
        "median_test",
        "median_control",
        "levene_w AS w",
        "levene_p AS p_value",
    )


def experiment_rank_test(spark: SparkSession, location: str) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR, with the exact probability of superiority of test over control."""
    units, _ = _read_units(spark, location, with_blanks=True)
    ranks = significance.rank_summary(units, EXPERIMENT_KEYS, "ctr")
    return significance.with_rank_test(ranks).selectExpr(
        *EXPERIMENT_KEYS,
        *SIZE_COLUMNS,
        "wins",
        "ties",
        "u",
        "superiority",
        "rank_p AS p_value",
    )


def experiment_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Run all tests on user CTR, smoothed CTR and linearized likes. Levene's test determines which t-test is used."""
    units, n_experiments = _read_units(spark, location, with_blanks=True)
    units = checkpoint(
        experiments.with_derived_metrics(units, max_groups=n_experiments)
    )
    observations = melt_metrics(units, [*ARM_KEYS, "user_id"], UNIT_METRICS)
    n_comparisons = n_experiments * len(UNIT_METRICS)
    results = significance.compare_arms(
        observations, [*EXPERIMENT_KEYS, "metric"], "value", "user_id", n_comparisons
    )
    return significance.with_chosen_t_test(results).select(
        *EXPERIMENT_KEYS, "metric", *SCORECARD_COLUMNS
    )


def ctr_histogram(spark: SparkSession, location: str, *, bins: int = 50) -> DataFrame:
    """Compute a histogram of user CTR per arm, using the same bin edges for both arms of an experiment."""
    units, n_experiments = _read_units(spark, location)
    counts = compute_histogram(
        checkpoint(units),
        "ctr",
        EXPERIMENT_KEYS,
        ["arm"],
        bins,
        spread_by="user_id",
        max_groups=n_experiments,
    )
    return counts.withColumnRenamed("n_values", "n_units")


def approx_ctr_quantiles(
    spark: SparkSession, location: str, *, accuracy: int = 4_000
) -> DataFrame:
    """Estimate user CTR quartiles and the 0.9 quantile without sorting. Relative rank error is at most 1/`accuracy`."""
    quantiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}
    estimates = percentile_approx("ctr", list(quantiles.values()), accuracy)
    return (
        experiment_user_metrics(spark, location)
        .dropna(subset="ctr")
        .groupBy(*ARM_KEYS)
        .agg(
            count("*").alias("n_units"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def smoothed_user_ctr(
    spark: SparkSession, location: str, *, smoothing_views: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Shrink each user's CTR towards their arm's CTR to reduce noise from users with few views."""
    units, n_experiments = _read_units(spark, location)
    units = experiments.with_derived_metrics(
        units, smoothing_views, max_groups=n_experiments
    )
    return units.select(*ARM_KEYS, "user_id", "ctr", "arm_ctr", "smoothed_ctr")


def linearized_user_likes(spark: SparkSession, location: str) -> DataFrame:
    """Linearize the CTR ratio into an additive per-user metric: `likes - control_ctr * views`."""
    units, n_experiments = _read_units(spark, location)
    units = experiments.with_derived_metrics(units, max_groups=n_experiments)
    return units.select(
        *ARM_KEYS, "user_id", "likes", "views", "ctr", "control_ctr", "linearized_likes"
    )


def bucket_ctr_metrics(
    spark: SparkSession, location: str, *, buckets: int = BUCKETS
) -> DataFrame:
    """Hash users into deterministic buckets and return each bucket's pooled CTR and 0.9 quantile of user CTR."""
    metrics = experiments.compute_bucket_metrics(
        experiment_user_metrics(spark, location), buckets, p=0.9
    )
    return metrics.withColumnRenamed("ctr_quantile", "ctr9")


def bucket_tests(
    spark: SparkSession, location: str, *, buckets: int = BUCKETS
) -> DataFrame:
    """Compare the arms using hash buckets instead of users as the unit of analysis."""
    units, n_experiments = _read_units(spark, location, with_blanks=True)
    observations = checkpoint(experiments.compute_bucket_ctr(units, buckets))
    results = significance.compare_arms(
        observations, EXPERIMENT_KEYS, "bucket_ctr", "bucket", max_groups=n_experiments
    )
    return results.select(
        *EXPERIMENT_KEYS, *SIZE_COLUMNS, "levene_p", "welch_p", "rank_p", "superiority"
    )


def metric_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Report whether smoothed CTR and linearized likes yield a smaller Welch p-value than raw CTR."""
    units, n_experiments = _read_units(spark, location, with_blanks=True)
    units = experiments.with_derived_metrics(units, max_groups=n_experiments)
    moments = significance.arm_moments(
        melt_metrics(units, ARM_KEYS, UNIT_METRICS),
        [*EXPERIMENT_KEYS, "metric"],
        "value",
    )
    tests = significance.with_welch_test(moments).withColumn(
        "p_value", flush_underflow("p_value")
    )
    return significance.compare_metric_sensitivity(tests, EXPERIMENT_KEYS, "p_value")


def experiment_segment_effects(
    spark: SparkSession,
    location: str,
    *,
    dimensions: Sequence[str] = ("source", "os", "gender", "age"),
) -> DataFrame:
    """Test the treatment effect within each segment using Welch's t-test. P-values are not adjusted."""
    units = experiments.compute_user_metrics_by_dimension(
        read_feed(spark, location), _read_registry(spark, location), dimensions
    )
    moments = significance.arm_moments(units, [*EXPERIMENT_KEYS, *SEGMENT_KEYS], "ctr")
    tests = significance.with_welch_test(moments.filter(least(*SIZE_COLUMNS) > 0))
    mean_diff = snap_to_zero(col("mean_test") - col("mean_control"), 1e-12)
    return tests.select(
        *EXPERIMENT_KEYS,
        *SEGMENT_KEYS,
        *SIZE_COLUMNS,
        mean_diff.alias("mean_diff"),
        "p_value",
    )


def experiment_daily_progress(spark: SparkSession, location: str) -> DataFrame:
    """Return each arm's mean CTR and Welch's p-value on cumulative data for each day. P-values are not adjusted."""
    daily_counts = experiments.compute_daily_unit_counts(
        read_feed(spark, location), _read_registry(spark, location)
    )
    tests = significance.with_welch_test(
        significance.cumulative_ctr_moments(daily_counts)
    )
    return tests.select(
        *EXPERIMENT_KEYS, "event_date", *SIZE_COLUMNS, *MEAN_COLUMNS, "p_value"
    )


def arm_user_sample(
    spark: SparkSession, location: str, *, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of users from each arm."""
    sample = resampling.sample_units(
        experiment_user_metrics(spark, location), size, seed
    )
    return sample.select(
        *ARM_KEYS, "draw_no", "arm_units", "user_id", "likes", "views", "ctr"
    )


def aa_pvalue_histogram(
    spark: SparkSession,
    location: str,
    *,
    days_before: int = 7,
    replicates: int = SUBSAMPLES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Compute a histogram of A/A test p-values over each experiment's pre-period. It is uniform for a valid split."""
    pre_period = {
        "start_date": date_sub("start_date", days_before),
        "end_date": date_sub("start_date", 1),
    }
    registry = Registry.of(
        read_table(spark, location, "experiments").withColumns(pre_period)
    )
    units = experiments.compute_user_metrics(read_feed(spark, location), registry)
    counts = resampling.p_value_histogram(
        resampling.run_subsample_tests(units, "ctr", replicates, sample_size, seed)
    )
    return counts.select(
        *EXPERIMENT_KEYS, "bin_no", "sample_size", col("n_values").alias("n_tests")
    )


def poisson_bootstrap_ctr(
    spark: SparkSession,
    location: str,
    *,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Generate Poisson bootstrap replicates of each arm's pooled CTR."""
    bootstrap_samples = resampling.poisson_bootstrap(
        experiment_user_metrics(spark, location), replicates, seed
    )
    return bootstrap_samples.select(
        *ARM_KEYS,
        "replicate",
        "n_units",
        "weighted_likes",
        "weighted_views",
        "global_ctr",
    )


def bootstrap_ctr_difference(
    spark: SparkSession,
    location: str,
    *,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Return a 95% bootstrap interval for the difference in pooled CTR, and whether the arms' replicates overlap."""
    bootstrap_samples = resampling.poisson_bootstrap(
        experiment_user_metrics(spark, location), replicates, seed
    )
    return resampling.bootstrap_difference(bootstrap_samples)
