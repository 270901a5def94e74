"""End-to-end A/A and A/B analyses for caller-specified groups and dates, including chart data tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from feedgauge.functions.calendar import DateRange
from feedgauge.operators import experiments, resampling, significance
from feedgauge.operators.experiments import ARM_KEYS, EXPERIMENT_KEYS, Registry
from feedgauge.operators.ordering import compute_histogram
from feedgauge.operators.resampling import BOOTSTRAP_REPLICATES, SAMPLE_SIZE, SUBSAMPLES
from feedgauge.operators.series import melt_metrics
from feedgauge.operators.significance import SCORECARD_COLUMNS, SIZE_COLUMNS
from feedgauge.plans import defaults
from feedgauge.runtime import checkpoint, run_concurrently, resolve_output_dir
from feedgauge.sources.inputs import parameter_table, read_feed
from feedgauge.sources.tables import SnapshotTable

GROUP_PAIR_COLUMNS = ("test_group", "control_group")
COMPARISON_KEY = (*EXPERIMENT_KEYS, "metric")
METRICS = ("ctr", "smoothed_ctr", "linearized_likes", "bucket_ctr", "global_ctr")


class _Study:
    """Test-control group pairs over a shared date range, backed by an ad hoc experiment registry."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dates: DateRange,
        pairs: Sequence[tuple[int, int]],
    ) -> None:
        dates.require_both_ends()
        self._spark = spark
        self._pairs = pairs
        self._max_comparisons = len(pairs) * len(METRICS)
        period = {"start_date": dates.first, "end_date": dates.last}
        rows = [
            {
                "experiment_id": experiment_id,
                "test_group": test,
                "control_group": control,
                **period,
            }
            for experiment_id, (test, control) in enumerate(pairs)
        ]
        groups = [group for pair in pairs for group in pair]
        registry = Registry(
            parameter_table(spark, rows), len(rows), dates, (min(groups), max(groups))
        )
        self.units = registry.with_blank_units(
            experiments.compute_user_metrics(read_feed(spark, location), registry)
        )

    def with_derived_metrics(self) -> DataFrame:
        """Return the units with smoothed and linearized metrics, checkpointed to avoid recomputation."""
        return checkpoint(
            experiments.with_derived_metrics(self.units, max_groups=len(self._pairs))
        )

    def compare(self, observations: DataFrame) -> DataFrame:
        """Run the significance tests for each group pair and metric."""
        return significance.compare_arms(
            observations, COMPARISON_KEY, "value", "unit", self._max_comparisons
        )

    def histograms(self, observations: DataFrame) -> DataFrame:
        """Compute per-arm histograms for each group pair and metric."""
        return compute_histogram(
            observations,
            "value",
            COMPARISON_KEY,
            ["arm"],
            spread_by="unit",
            max_groups=self._max_comparisons,
        )

    def publish(self, results: DataFrame, path: str) -> DataFrame:
        """Add each experiment's test and control group IDs to `results`, write the table and read it back."""
        groups = zip(GROUP_PAIR_COLUMNS, zip(*self._pairs, strict=True), strict=True)
        group_cols = {
            name: get(lit(list(group_ids)), col("experiment_id").cast("int"))
            for name, group_ids in groups
        }
        return SnapshotTable(self._spark, path).publish(results.withColumns(group_cols))


def _to_observations(df: DataFrame, unit: str, *metrics: str) -> DataFrame:
    return melt_metrics(
        df.withColumn("unit", col(unit).cast("bigint")), [*ARM_KEYS, "unit"], metrics
    )


def aa_subsample_tests(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.AA_DATES,
    groups: tuple[int, int] = defaults.AA_GROUPS,
    replicates: int = SUBSAMPLES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return one row per subsample t-test in the A/A check of groups a and b."""
    units = _Study(spark, location, dates, [groups]).units
    column_mapping = {
        "mean_test": "mean_a",
        "mean_control": "mean_b",
        "var_test": "var_a",
        "var_control": "var_b",
    }
    tests = resampling.run_subsample_tests(
        units, "ctr", replicates, sample_size, seed
    ).withColumnsRenamed(column_mapping)
    return tests.select(
        "replicate", "sample_size", *column_mapping.values(), "t", "p_value"
    )


def aa_split_check(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.AA_DATES,
    groups: tuple[int, int] = defaults.AA_GROUPS,
    replicates: int = SUBSAMPLES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Validate user randomization: subsamples of two untreated groups should have a false positive rate of about 5%.

    Also writes `aa_p_value_histogram` and `aa_ctr_histogram`.
    """
    study = _Study(spark, location, dates, [groups])
    output_dir = resolve_output_dir(spark, target)
    units = checkpoint(study.units)

    def analyze_subsamples() -> DataFrame:
        tests = checkpoint(
            resampling.run_subsample_tests(units, "ctr", replicates, sample_size, seed)
        )
        study.publish(
            resampling.p_value_histogram(tests), f"{output_dir}/aa_p_value_histogram"
        )
        return resampling.false_positive_rate(tests)

    def analyze_full_sample() -> DataFrame:
        study.publish(
            study.histograms(_to_observations(units, "user_id", "ctr")),
            f"{output_dir}/aa_ctr_histogram",
        )
        return checkpoint(
            significance.with_welch_test(
                significance.arm_moments(units, EXPERIMENT_KEYS, "ctr")
            )
        )

    false_positive_rate, full_sample_test = run_concurrently(
        spark, analyze_subsamples, analyze_full_sample
    )
    return full_sample_test.join(false_positive_rate, "experiment_id", "left").select(
        col("n_test").alias("n_a"),
        col("n_control").alias("n_b"),
        "t",
        "p_value",
        resampling.capped_subsample_size("n_test", "n_control", sample_size).alias(
            "sample_size"
        ),
        coalesce("false_positive_rate", lit(0.0)).alias("false_positive_rate"),
    )


def ab_ctr_analysis(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.AB_DATES,
    groups: tuple[int, int] = defaults.AB_GROUPS,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Compare `groups` (test, control) on user CTR, smoothed CTR and bucket CTR, with four statistics per metric.

    Also writes `ab_bootstrap_draws`, and `ab_histograms` for the three metrics and the bootstrapped `global_ctr`.
    """
    study = _Study(spark, location, dates, [groups])
    output_dir = resolve_output_dir(spark, target)
    units = study.with_derived_metrics()
    buckets = checkpoint(
        _to_observations(experiments.compute_bucket_ctr(units), "bucket", "bucket_ctr")
    )
    observations = _to_observations(
        units, "user_id", "ctr", "smoothed_ctr"
    ).unionByName(buckets)

    def run_significance_tests() -> DataFrame:
        results = study.compare(observations)
        return checkpoint(
            results.select(
                "metric", *SIZE_COLUMNS, "welch_p", "levene_p", "rank_p", "superiority"
            )
        )

    def publish_chart_data() -> None:
        draws = resampling.poisson_bootstrap(
            units.dropna(subset="arm"), replicates, seed
        )
        draws = _to_observations(
            study.publish(draws, f"{output_dir}/ab_bootstrap_draws"),
            "replicate",
            "global_ctr",
        )
        study.publish(
            study.histograms(observations.unionByName(draws)),
            f"{output_dir}/ab_histograms",
        )

    return run_concurrently(spark, run_significance_tests, publish_chart_data)[0]


def ab_linearized_analysis(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.AB_DATES,
    pairs: Sequence[tuple[int, int]] = defaults.LINEARIZED_PAIRS,
    target: str | None = None,
) -> DataFrame:
    """Compare test-control group pairs on CTR and linearized likes, using Levene's test to select the t-test.

    Also writes `linearized_sensitivity`, which shows whether linearization lowered the p-value, and
    `linearized_histograms`.
    """
    study = _Study(spark, location, dates, pairs)
    output_dir = resolve_output_dir(spark, target)
    units = study.with_derived_metrics()
    observations = _to_observations(units, "user_id", "ctr", "linearized_likes")

    def publish_scorecard() -> DataFrame:
        results = significance.with_chosen_t_test(study.compare(observations))
        scorecard = study.publish(
            results.select(*COMPARISON_KEY, *SCORECARD_COLUMNS),
            f"{output_dir}/linearized_scorecard",
        )
        study.publish(
            significance.compare_metric_sensitivity(
                scorecard, EXPERIMENT_KEYS, "t_test_p"
            ),
            f"{output_dir}/linearized_sensitivity",
        )
        return scorecard.select(*GROUP_PAIR_COLUMNS, "metric", *SCORECARD_COLUMNS)

    def publish_chart_data() -> None:
        study.publish(
            study.histograms(observations), f"{output_dir}/linearized_histograms"
        )

    return run_concurrently(spark, publish_scorecard, publish_chart_data)[0]
