"""Sampling, repeated subsample tests and the Poisson bootstrap for experiment units.

Units with equal counts are interchangeable, so they are aggregated into frequency tables before sampling: the cost
scales with the number of distinct values, not users times replicates. Every draw is seeded from its own data, so
results do not depend on row order, partitioning or task retries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    when,
)

from feedgauge.functions.hashing import deterministic_random_bigint
from feedgauge.functions.numbers import safe_divide, sum_columns
from feedgauge.operators.experiments import (
    ARM_KEYS,
    ARMS,
    CONTROL,
    EXPERIMENT_KEYS,
    TEST,
    value_for_arm,
)
from feedgauge.operators.joins import join_null_safe
from feedgauge.operators.ordering import top_n_per_group, compute_histogram
from feedgauge.operators.series import collect_sorted_points
from feedgauge.operators.significance import (
    ALPHA,
    merge_arm_moments,
    rank_values,
    with_welch_test,
)
from feedgauge.runtime import repartition_across_cores, pickle_modules_by_value

SAMPLE_SIZE = 500
SUBSAMPLES = 10_000
BOOTSTRAP_REPLICATES = 2_000
VALUES_PER_SHARD = 20_000
REPLICATES_PER_BLOCK = 250

pickle_modules_by_value(__name__)


def sample_units(units: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Sample `size` units per arm uniformly without replacement, adding `draw_no` and the arm size as `arm_units`."""
    randomized = units.withColumn(
        "_lot", deterministic_random_bigint(seed, *ARM_KEYS, "user_id")
    )
    sampled = top_n_per_group(
        randomized, ARM_KEYS, ["_lot", "user_id"], size, spread_by="user_id"
    )
    # Count the same columns the sample needs, so both branches reuse one scan and shuffle of the log.
    arm_sizes = units.groupBy(*ARM_KEYS).agg(expr("count(likes, views) AS arm_units"))
    return (
        join_null_safe(sampled, arm_sizes, ARM_KEYS)
        .drop("_lot")
        .withColumnRenamed("row_no", "draw_no")
    )


def _shard_moments(
    values: np.ndarray, edges: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return count, mean and variance per row of `ranks`, using only ranks that `edges` map to the shard's `values`."""
    in_shard = (ranks >= edges[0]) & (ranks < edges[-1])
    sampled = values[np.searchsorted(edges[1:-1], ranks, side="right")]
    n = in_shard.sum(axis=1)
    mean = sampled.sum(axis=1, where=in_shard) / np.maximum(n, 1)
    variance = np.square(sampled - mean[:, None]).sum(
        axis=1, where=in_shard
    ) / np.maximum(n - 1, 1)
    return n, np.where(n > 0, mean, np.nan), variance


def _draw_subsamples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield partial moments per shard. All shards of a block sample the same ranks, and each aggregates its own."""
    for batch in batches:
        for block in batch.to_dict("records"):
            rng = np.random.default_rng(block["seed"])
            replicates = np.arange(
                block["first_replicate"], block["last_replicate"] + 1
            )
            moments = {"experiment_id": block["experiment_id"], "replicate": replicates}
            for arm in ARMS:
                arm_size, size = block[f"{arm}_total"], block["sample_size"]
                ranks = np.sort(
                    [
                        rng.choice(arm_size, size, replace=False, shuffle=False)
                        for _ in replicates
                    ]
                )
                edges = block[f"{arm}_below"] + np.append(0, np.cumsum(block[arm]))
                moment_cols = (f"n_{arm}", f"mean_{arm}", f"var_{arm}")
                moments.update(
                    zip(
                        moment_cols,
                        _shard_moments(block["values"], edges, ranks),
                        strict=True,
                    )
                )
            yield pd.DataFrame(moments)


def capped_subsample_size(n_test: str, n_control: str, max_size: int) -> Column:
    """Return half the size of the smaller arm, capped at `max_size`, so that subsamples differ from each other."""
    return least(floor(least(n_test, n_control) / 2), lit(max_size)).cast("int")


def run_subsample_tests(
    units: DataFrame,
    value: str = "ctr",
    replicates: int = SUBSAMPLES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Run Welch's t-test on repeated subsamples of both arms, each drawn uniformly without replacement.

    Returns one row per experiment and `replicate`, with `sample_size`, the sample moments, `t` and `p_value`.
    Experiments too small for a sample size of two are excluded. Each task draws one block of replicates from one shard
    of an experiment's distinct values, and Spark merges the per-shard moments.
    """
    size = capped_subsample_size("test_total", "control_total", sample_size)
    shards = (
        rank_values(units.dropna(subset=value), EXPERIMENT_KEYS, value)
        .groupBy(
            *EXPERIMENT_KEYS,
            "test_total",
            "control_total",
            floor(col("entries_below") / VALUES_PER_SHARD),
        )
        .agg(
            collect_sorted_points(value, *ARMS).alias("tally"),
            *[F.min(f"{a}_below").alias(f"{a}_below") for a in ARMS],
        )
        .where(size >= 2)
    )
    first_replicate = explode(
        sequence(lit(1), lit(replicates), lit(REPLICATES_PER_BLOCK))
    )
    blocks = shards.withColumn("first_replicate", first_replicate).select(
        *EXPERIMENT_KEYS,
        *[f"{arm}_{suffix}" for arm in ARMS for suffix in ("below", "total")],
        *[col("tally")[arm].alias(arm) for arm in ARMS],
        col("tally")[value].alias("values"),
        size.alias("sample_size"),
        "first_replicate",
        least(col("first_replicate") + REPLICATES_PER_BLOCK - 1, lit(replicates)).alias(
            "last_replicate"
        ),
        deterministic_random_bigint(seed, *EXPERIMENT_KEYS, "first_replicate").alias(
            "seed"
        ),
    )
    moments_schema = ", ".join(
        f"n_{arm} bigint, mean_{arm} double, var_{arm} double" for arm in ARMS
    )
    shard_moments = repartition_across_cores(blocks).mapInPandas(
        _draw_subsamples, f"experiment_id bigint, replicate int, {moments_schema}"
    )
    samples = (
        repartition_across_cores(shard_moments, "replicate")
        .groupBy(*EXPERIMENT_KEYS, "replicate")
        .agg(*merge_arm_moments())
    )
    return with_welch_test(samples.withColumn("sample_size", col("n_test").cast("int")))


def false_positive_rate(test_results: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return the fraction of significant subsample tests per experiment. Undefined tests count as not significant."""
    rate = count_if(col("p_value") <= alpha) / count("*")
    return test_results.groupBy(*EXPERIMENT_KEYS).agg(rate.alias("false_positive_rate"))


def p_value_histogram(test_results: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of each experiment's subsample p-values. An undefined test counts as a p-value of 1."""
    p_values = test_results.fillna({"p_value": 1.0})
    return compute_histogram(
        p_values,
        "p_value",
        [*EXPERIMENT_KEYS, "sample_size"],
        bins=bins,
        bounds=(0.0, 1.0),
    )


def _apply_poisson_weights(
    batches: Iterator[pd.DataFrame], replicates: int
) -> Iterator[pd.DataFrame]:
    """Yield Poisson-weighted partial sums per arm.

    The sum of k Poisson(1) weights is Poisson(k), so each group of k identical units needs one draw per replicate.
    """
    for batch in batches:
        partial_sums = []
        for arm_key, frequencies in batch.groupby(list(ARM_KEYS)):
            likes, views = np.zeros((2, replicates), dtype=np.int64)
            for row in frequencies.itertuples():
                weights = np.random.default_rng(row.seed).poisson(
                    row.n_units, replicates
                )
                likes += weights * row.likes
                views += weights * row.views
            n_units = frequencies["n_units"]
            totals = (
                n_units.sum(),
                n_units @ frequencies["likes"],
                n_units @ frequencies["views"],
            )
            partial_sums.append((*arm_key, *totals, likes, views))
        yield pd.DataFrame(partial_sums)


def poisson_bootstrap(
    units: DataFrame, replicates: int = BOOTSTRAP_REPLICATES, seed: int = 0
) -> DataFrame:
    """Compute weighted sums and `global_ctr` per arm and `replicate`, using independent Poisson(1) unit weights.

    Each row also has the arm's unweighted `n_units`, `likes` and `views`.
    """
    frequencies = units.groupBy(*ARM_KEYS, "likes", "views").agg(
        count("*").alias("n_units")
    )
    seeded = frequencies.withColumn(
        "seed", deterministic_random_bigint(seed, *ARM_KEYS, "likes", "views")
    )
    partial_sums = (
        repartition_across_cores(seeded, "seed")
        .sortWithinPartitions(*ARM_KEYS)
        .mapInPandas(
            partial(_apply_poisson_weights, replicates=replicates),
            "experiment_id bigint, arm string, n_units bigint, likes bigint, views bigint, "
            "weighted_likes array<bigint>, weighted_views array<bigint>",
        )
    )
    draws = posexplode(arrays_zip("weighted_likes", "weighted_views")).alias(
        "place", "draw"
    )
    return (
        partial_sums.select(*ARM_KEYS, "n_units", "likes", "views", draws)
        .select("*", "draw.*")
        .groupBy(*ARM_KEYS, (col("place") + 1).alias("replicate"))
        .agg(
            *sum_columns(
                "n_units", "likes", "views", "weighted_likes", "weighted_views"
            )
        )
        .withColumn("global_ctr", safe_divide("weighted_likes", "weighted_views"))
    )


def bootstrap_difference(draws: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return `ctr_diff`, its percentile interval and `draws_overlap` for each experiment with views in both arms."""
    paired = (
        draws.withColumn("observed", safe_divide("likes", "views"))
        .groupBy(*EXPERIMENT_KEYS, "replicate")
        .agg(
            (
                F.max(value_for_arm(TEST, "observed"))
                - F.max(value_for_arm(CONTROL, "observed"))
            ).alias("ctr_diff"),
            *[F.max(value_for_arm(arm, "global_ctr")).alias(arm) for arm in ARMS],
        )
    )
    difference = col(TEST) - col(CONTROL)
    test, control = (when(difference.isNotNull(), col(arm)) for arm in ARMS)
    return (
        paired.dropna(subset="ctr_diff")
        .groupBy(*EXPERIMENT_KEYS, "ctr_diff")
        .agg(
            percentile(difference, alpha / 2).alias("ci_low"),
            percentile(difference, 1 - alpha / 2).alias("ci_high"),
            ((F.min(test) <= F.max(control)) & (F.min(control) <= F.max(test))).alias(
                "draws_overlap"
            ),
        )
    )
