import itertools
from collections import Counter

import numpy as np
import pytest

from feedgauge.operators import resampling
from feedgauge.plans import experiments_sql
from feedgauge.plans.ab_studies import aa_split_check, aa_subsample_tests
from feedgauge.plans.experiments import (
    aa_pvalue_histogram,
    arm_user_sample,
    bootstrap_ctr_difference,
    poisson_bootstrap_ctr,
)
from feedgauge.sources.tables import SnapshotTable
from tests.support import (
    make_action,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

ARM_KEYS = ["experiment_id", "arm"]
AA_REGISTRY = """(SELECT 1 AS experiment_id, 2 AS test_group, 3 AS control_group,
                         DATE '2024-06-21' AS start_date, DATE '2024-06-27' AS end_date)"""
PRIOR_WEEK_REGISTRY = "(SELECT * REPLACE (start_date - 7 AS start_date, start_date - 1 AS end_date) FROM experiments)"


def query_expected_units(location, registry="experiments"):
    return run_sql(
        location, f"{experiments_sql.unit_ctes(registry)} FROM units"
    ).to_pandas()


def make_units_df(spark, test_counts, control_counts):
    """Build the units DataFrame for one experiment from each arm's (likes, views) pairs."""
    rows = [
        (1, arm, user_id, int(likes), int(views), float(likes / views))
        for arm, counts in (("test", test_counts), ("control", control_counts))
        for user_id, (likes, views) in enumerate(counts)
    ]
    return spark.createDataFrame(
        rows, ["experiment_id", "arm", "user_id", "likes", "views", "ctr"]
    )


def generate_random_arm(seed, n_users, ctr=0.2):
    rng = np.random.default_rng(seed)
    views = rng.integers(1, 60, n_users)
    return list(zip(rng.binomial(views, ctr), views, strict=True))


@pytest.mark.parametrize(
    "draw",
    [
        lambda units_df, seed: resampling.sample_units(units_df, 20, seed),
        lambda units_df, seed: resampling.run_subsample_tests(
            units_df, replicates=300, seed=seed
        ),
        lambda units_df, seed: resampling.poisson_bootstrap(units_df, 50, seed),
    ],
    ids=["sample", "subsamples", "bootstrap"],
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, draw):
    units_df = make_units_df(
        spark, generate_random_arm(1, 200), generate_random_arm(2, 150)
    )
    baseline_df = draw(units_df, 5)
    assert_same_rows(draw(units_df.orderBy("views").repartition(3), 5), baseline_df)
    assert collect_sorted_rows(draw(units_df, 6)) != collect_sorted_rows(baseline_df)


def test_samples_contain_unique_source_units_without_user_id_bias(spark, tables):
    units = query_expected_units(tables)
    samples = arm_user_sample(spark, tables, size=60).toPandas()
    assert len(samples.merge(units, on=list(units.columns))) == len(samples)
    below_median = []
    for key, arm_units in units.groupby(ARM_KEYS):
        arm_sample = samples.groupby(ARM_KEYS).get_group(key)
        assert sorted(arm_sample["draw_no"]) == list(
            range(1, min(60, len(arm_units)) + 1)
        )
        assert arm_sample["user_id"].is_unique
        assert set(arm_sample["arm_units"]) == {len(arm_units)}
        below_median += list(arm_sample["user_id"] < arm_units["user_id"].median())
    assert np.mean(below_median) == pytest.approx(0.5, abs=0.05)


def test_every_subset_is_equally_likely(spark):
    likes = [1, 2, 4, 8, 16]
    results = resampling.run_subsample_tests(
        make_units_df(spark, [(n, 1) for n in likes], [(0, 1)] * 4)
    ).toPandas()
    counts_by_mean = Counter(results["mean_test"])
    assert set(counts_by_mean) == {
        sum(pair) / 2 for pair in itertools.combinations(likes, 2)
    }
    assert list(counts_by_mean.values()) == pytest.approx([1000] * 10, abs=150)


def test_subsample_results_are_independent_of_shard_size(spark, monkeypatch):
    units_df = make_units_df(
        spark, generate_random_arm(1, 200), generate_random_arm(2, 150)
    )
    expected = resampling.run_subsample_tests(units_df, replicates=300).toArrow()
    monkeypatch.setattr(resampling, "VALUES_PER_SHARD", 7)
    assert_same_rows(resampling.run_subsample_tests(units_df, replicates=300), expected)


def test_zero_variance_subsamples_have_null_statistics_and_fall_in_last_bin(spark):
    results_df = resampling.run_subsample_tests(
        make_units_df(spark, [(1, 10)] * 6, [(1, 3)] * 6), replicates=10
    )
    assert set(collect_sorted_rows(results_df, "t", "p_value")) == {(None, None)}
    assert collect_sorted_rows(
        resampling.p_value_histogram(results_df).where("n_values > 0"),
        "bin_no",
        "n_values",
    ) == [(49, 10)]


@pytest.mark.parametrize(("test_ctr", "expected"), [(0.2, 0.05), (0.25, 1.0)])
def test_rejection_rate_is_alpha_for_equal_arms_and_high_for_injected_effect(
    spark, test_ctr, expected
):
    units_df = make_units_df(
        spark, generate_random_arm(1, 20_000, test_ctr), generate_random_arm(1, 20_000)
    )
    rejection_rate = (
        resampling.false_positive_rate(resampling.run_subsample_tests(units_df))
        .first()
        .false_positive_rate
    )
    assert rejection_rate == pytest.approx(expected, abs=0.01)


def test_subsample_statistics_match_sampling_without_replacement(spark, tables):
    units = query_expected_units(tables, AA_REGISTRY).dropna()
    results = aa_subsample_tests(spark, tables).toPandas()
    sample_size = units.groupby("arm").size().min() // 2
    assert sorted(results["replicate"]) == list(range(1, 10_001))
    assert set(results["sample_size"]) == {sample_size}
    for arm, suffix in (("test", "a"), ("control", "b")):
        ctr = units.loc[units["arm"] == arm, "ctr"]
        standard_error = np.sqrt(ctr.var() / sample_size * (1 - sample_size / len(ctr)))
        assert results[f"mean_{suffix}"].mean() == pytest.approx(
            ctr.mean(), abs=5 * standard_error / 100
        )
        assert results[f"mean_{suffix}"].std() == pytest.approx(
            standard_error, rel=0.05
        )
        assert results[f"var_{suffix}"].mean() == pytest.approx(ctr.var(), rel=0.05)
    non_null = results.dropna()
    expected_t = (non_null["mean_a"] - non_null["mean_b"]) / np.sqrt(
        (non_null["var_a"] + non_null["var_b"]) / sample_size
    )
    assert np.allclose(non_null["t"], expected_t)


def test_split_check_summarises_subsample_tests(spark, tables, tmp_path):
    a, b = (
        query_expected_units(tables, AA_REGISTRY)
        .dropna()
        .query(f"arm == '{arm}'")["ctr"]
        for arm in ("test", "control")
    )
    (summary,) = aa_split_check(spark, tables, target=str(tmp_path)).collect()
    assert (summary.n_a, summary.n_b, summary.sample_size) == (
        len(a),
        len(b),
        min(len(a), len(b)) // 2,
    )
    assert summary.t == pytest.approx(
        (a.mean() - b.mean()) / np.sqrt(a.var() / len(a) + b.var() / len(b))
    )
    assert (
        summary.false_positive_rate
        == (aa_subsample_tests(spark, tables).toPandas()["p_value"] <= 0.05).mean()
    )
    for table_name, total in (
        ("aa_p_value_histogram", 10_000),
        ("aa_ctr_histogram", len(a) + len(b)),
    ):
        assert (
            SnapshotTable(spark, f"{tmp_path}/{table_name}")
            .read()
            .toPandas()["n_values"]
            .sum()
            == total
        )


def test_groups_too_small_to_sample_return_one_row_with_null_statistics(
    spark, tmp_path
):
    location = write_tables(
        tmp_path, feed_actions=[make_action(1, "2024-06-22", exp_group=2)]
    )
    assert collect_sorted_rows(aa_split_check(spark, location)) == [
        (1, 0, None, None, 0, 0.0)
    ]
    assert aa_subsample_tests(spark, location).isEmpty()


def test_p_value_histogram_is_complete_for_experiments_with_enough_pre_period_users(
    spark, tables
):
    sample_sizes = (
        query_expected_units(tables, PRIOR_WEEK_REGISTRY)
        .dropna()
        .groupby(ARM_KEYS)
        .size()
        .unstack(fill_value=0)
        .min(axis=1)
        // 2
    )
    histograms = (
        aa_pvalue_histogram(spark, tables, replicates=1_000)
        .toPandas()
        .groupby("experiment_id")
    )
    assert (
        histograms["sample_size"].max().to_dict()
        == sample_sizes[sample_sizes >= 2].to_dict()
    )
    assert set(histograms["n_tests"].sum()) == {1_000}
    assert set(histograms["bin_no"].nunique()) == {50}


def test_bootstrap_sums_match_mean_and_std_under_poisson_weights(spark, tables):
    replicates_by_arm = (
        poisson_bootstrap_ctr(spark, tables).toPandas().groupby(ARM_KEYS)
    )
    units_by_arm = query_expected_units(tables).groupby(ARM_KEYS)
    assert set(replicates_by_arm.groups) == set(units_by_arm.groups)
    for key, units in units_by_arm:
        replicates = replicates_by_arm.get_group(key)
        assert sorted(replicates["replicate"]) == list(range(1, 2_001))
        assert set(replicates["n_units"]) == {len(units)}
        assert (
            replicates["global_ctr"].isna() == (replicates["weighted_views"] == 0)
        ).all()
        for metric in ("likes", "views"):
            expected_std = np.sqrt(np.square(units[metric]).sum())
            assert replicates[f"weighted_{metric}"].mean() == pytest.approx(
                units[metric].sum(), abs=0.12 * expected_std
            )
            assert replicates[f"weighted_{metric}"].std() == pytest.approx(
                expected_std, rel=0.1
            )


def test_bootstrap_confidence_intervals_match_per_user_reference_bootstrap(
    spark, tables
):
    def bootstrap_ctrs(units):
        weights = np.random.default_rng(list(units.index)).poisson(
            1, (10_000, len(units))
        )
        views = weights @ units["views"].to_numpy()
        return weights @ units["likes"].to_numpy() / np.where(views > 0, views, np.nan)

    units_by_arm = query_expected_units(tables).groupby(ARM_KEYS)
    totals = units_by_arm[["likes", "views"]].sum().query("views > 0")
    ctr = (totals["likes"] / totals["views"]).unstack().dropna()
    results = bootstrap_ctr_difference(spark, tables).collect()
    assert {row.experiment_id: row.ctr_diff for row in results} == pytest.approx(
        dict(ctr["test"] - ctr["control"])
    )
    for row in results:
        test_ctrs, control_ctrs = (
            bootstrap_ctrs(units_by_arm.get_group((row.experiment_id, arm)))
            for arm in ("test", "control")
        )
        ci_low_min, ci_low_max, ci_high_min, ci_high_max = np.nanpercentile(
            test_ctrs - control_ctrs, [1, 4.5, 95.5, 99]
        )
        assert ci_low_min <= row.ci_low <= ci_low_max
        assert ci_high_min <= row.ci_high <= ci_high_max


def test_bootstrap_detects_injected_ctr_drop(spark):
    units_df = make_units_df(
        spark, generate_random_arm(1, 3_000, 0.17), generate_random_arm(2, 3_000)
    )
    result = resampling.bootstrap_difference(
        resampling.poisson_bootstrap(units_df)
    ).first()
    assert -0.04 < result.ci_low < result.ctr_diff < result.ci_high < -0.02
    assert result.draws_overlap is False
