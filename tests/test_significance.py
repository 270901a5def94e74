import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from feedgauge.operators import experiments, joins, significance
from feedgauge.operators.ordering import (
    exact_quantile,
    top_n_per_group,
    compute_histogram,
    add_cumulative_counts,
)
from feedgauge.plans import experiments_sql
from feedgauge.plans.ab_studies import ab_ctr_analysis, ab_linearized_analysis
from feedgauge.plans.experiments import (
    ctr_histogram,
    experiment_scorecard,
    experiment_user_metrics,
)
from feedgauge.sources.tables import SnapshotTable
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def make_observations_df(spark, **cases):
    rows = [
        (case, arm, unit, float(value))
        for case, samples in cases.items()
        for arm, values in zip(experiments.ARMS, samples, strict=True)
        for unit, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "case string, arm string, unit int, value double"
    )


def compare(spark, **cases):
    results_df = significance.compare_arms(
        make_observations_df(spark, **cases), ["case"], "value", unit="unit"
    )
    return {row["case"]: row for row in results_df.collect()}


def test_significance_tests_match_reference_values(spark):
    sample_a = [1, 2, 3, 4, 5]
    sample_b = [2, 4, 6, 8, 10, 12]
    results = compare(spark, given=(sample_a, sample_b), swapped=(sample_b, sample_a))
    expected = {
        "welch_p": 0.049284,
        "student_p": 0.053946,
        "levene_w": 4.230174,
        "levene_p": 0.069848,
    }
    for result in results.values():
        assert {name: result[name] for name in expected} == pytest.approx(
            expected, abs=1e-6
        )
        assert result.rank_p == pytest.approx(0.081440, abs=1e-6)
    assert (results["given"].u, results["swapped"].u) == (5, 25)
    assert results["given"].superiority == pytest.approx(4 / 30)


def test_p_values_are_null_for_degenerate_samples(spark):
    results = compare(
        spark,
        single=([1], [1, 2, 3]),
        constant=([0.1] * 7, [0.1] * 3),
        pairs=([0.1, 0.7], [0.2, 0.3]),
    )
    for case in ("single", "constant"):
        assert [
            results[case][name]
            for name in ("welch_p", "student_p", "levene_p", "rank_p")
        ] == [None] * 4
    assert results["pairs"].levene_p is None
    assert results["pairs"].welch_p is not None


def test_ranks_and_medians_match_brute_force_across_signs_and_magnitudes(spark):
    rng = np.random.default_rng(1)
    extremes = [
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e-300,
        1e100,
        -1e100,
        1.0,
        2.0,
        np.nextafter(2, 0),
        -1.0,
    ]
    cases = {
        "ties": (rng.integers(-3, 4, 301), rng.integers(-3, 4, 200)),
        "narrow": (1 + rng.random(150) * 1e-9, 1 + rng.random(150) * 1e-9),
        "wide": (rng.choice(extremes, 80), rng.choice(extremes, 81)),
    }
    results = compare(spark, **cases)
    for case, (test, control) in cases.items():
        assert results[case].wins == np.greater.outer(test, control).sum()
        assert results[case].ties == np.equal.outer(test, control).sum()
        assert results[case].median_test == statistics.median(test)
        assert results[case].median_control == statistics.median(control)


@pytest.mark.parametrize(
    ("n", "p", "expected"),
    [(10, 0.9, 10), (100, 0.29, 30), (10, 1.0, 10), (10, 0.0, 1)],
)
def test_exact_quantile_does_not_interpolate(spark, n, p, expected):
    counts_df = make_observations_df(spark, only=(range(1, n + 1), [])).withColumn(
        "n", lit(1)
    )
    assert (
        add_cumulative_counts(counts_df, ["case"], "value", ["n"])
        .agg(exact_quantile("value", "n", p))
        .first()[0]
        == expected
    )


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark):
    df = make_observations_df(spark, spread=([0, 0.3, 0.3], [0.9]), flat=([2, 2], []))
    counts = (
        compute_histogram(df, "value", ["case"], series=["arm"], bins=3)
        .toPandas()
        .sort_values("bin_no")
    )
    assert counts.groupby(["case", "arm"])["n_values"].agg(list).to_dict() == {
        ("flat", "test"): [2, 0, 0],
        ("spread", "control"): [0, 0, 1],
        ("spread", "test"): [1, 2, 0],
    }


@pytest.mark.parametrize("n", [2, 1200])
def test_top_n_per_group_handles_large_and_small_groups(spark, n):
    df = make_observations_df(spark, large=(range(3000), []), small=([5], []))
    top_rows = collect_sorted_rows(
        top_n_per_group(df, ["case"], [desc("value")], n, spread_by="unit"),
        "case",
        "row_no",
        "value",
    )
    assert top_rows == [
        *[("large", row_no, 3000 - row_no) for row_no in range(1, n + 1)],
        ("small", 1, 5),
    ]


def test_results_match_sql_when_registry_exceeds_broadcast_limit(
    spark_far_from_utc, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    for job, reference_sql in [
        (experiment_user_metrics, experiments_sql.EXPERIMENT_USER_METRICS),
        (experiment_scorecard, experiments_sql.EXPERIMENT_SCORECARD),
        (ctr_histogram, experiments_sql.CTR_HISTOGRAM),
    ]:
        assert_same_rows(
            job(spark_far_from_utc, awkward), run_sql(awkward, reference_sql)
        )


def test_ctr_analysis_writes_bootstrap_draws_and_histograms(spark, sample, tmp_path):
    summary = (
        ab_ctr_analysis(spark, sample, target=str(tmp_path))
        .toPandas()
        .set_index("metric")
    )
    draws_df = SnapshotTable(spark, f"{tmp_path}/ab_bootstrap_draws").read()
    assert collect_sorted_rows(draws_df.groupBy("test_group", "arm").count()) == [
        (2, "control", 2000),
        (2, "test", 2000),
    ]
    bins = SnapshotTable(spark, f"{tmp_path}/ab_histograms").read().toPandas()
    totals = bins.pivot_table("n_values", "metric", "arm", aggfunc="sum")
    assert totals["test"].to_dict() == {
        **summary["n_test"].to_dict(),
        "global_ctr": 2000,
    }
    assert totals["control"].to_dict() == {
        **summary["n_control"].to_dict(),
        "global_ctr": 2000,
    }


def test_linearized_analysis_identifies_more_sensitive_metric(spark, sample, tmp_path):
    scorecard = ab_linearized_analysis(spark, sample, target=str(tmp_path)).toPandas()
    p_values = pd.pivot(
        scorecard, index="test_group", columns="metric", values="t_test_p"
    )
    sensitivity_df = SnapshotTable(spark, f"{tmp_path}/linearized_sensitivity").read()
    expected = (p_values["linearized_likes"] < p_values["ctr"]).to_dict()
    assert (
        dict(collect_sorted_rows(sensitivity_df, "test_group", "more_sensitive"))
        == expected
    )
    assert (
        SnapshotTable(spark, f"{tmp_path}/linearized_histograms").read().count()
        == 2 * 2 * 2 * 50
    )
