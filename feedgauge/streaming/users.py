"""Streaming jobs with per-user state: experiment comparisons and cohort retention.

Spark manages the state, and each micro-batch processes only the users it changes. Each user's old contribution is
retracted from a small table of running totals and the new one is added, so returning users are not double counted.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    stack,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from feedgauge.functions.numbers import zero_if_null, safe_divide
from feedgauge.operators import experiments, retention, significance
from feedgauge.operators.events import with_action_counts, prepare_events
from feedgauge.operators.experiments import (
    ARM_KEYS,
    ARMS,
    EXPERIMENT_KEYS,
    Registry,
    value_for_arm,
)
from feedgauge.operators.retention import FIRST_WEEK_DAYS
from feedgauge.runtime import resolve_output_dir, pickle_modules_by_value
from feedgauge.sources.inputs import read_table, stream_table
from feedgauge.sources.tables import PartitionedTable
from feedgauge.streaming.run import (
    RunningTotalsTable,
    aggregate_changed_keys,
    run_stream,
    with_running_totals,
)

pickle_modules_by_value(__name__)

_UNIT = (*ARM_KEYS, "user_id")
_UNIT_COUNTERS = ("likes", "views")
# Decimal sums make retractions exact, so rounding error does not accumulate across batches.
_EXACT_DECIMAL_TYPE = "decimal(38, 20)"
_VARIANCE_TOLERANCE = 1e-15
# Stored state depends on the group count and member dtype. Changing either makes existing checkpoints incompatible.
_USER_GROUPS = 16_384
_MEMBER_DTYPE = np.dtype([("user_id", "<i8"), ("start", "<i4"), ("mask", "u1")])
_CELLS_PER_COHORT = FIRST_WEEK_DAYS + 1


def _moment_deltas(changed_units: DataFrame) -> DataFrame:
    """Compute each changed unit's deltas to its arm's CTR count, sum and sum of squares."""
    current_ctr = safe_divide("likes_total", "views_total")
    previous_ctr = safe_divide(
        col("likes_total") - col("likes"), col("views_total") - col("views")
    )
    signed_ctrs = changed_units.select(
        *ARM_KEYS,
        stack(lit(2), lit(1), current_ctr, lit(-1), previous_ctr).alias("n", "ctr"),
    ).dropna()
    return signed_ctrs.selectExpr(
        *ARM_KEYS,
        "n",
        f"CAST(n * ctr AS {_EXACT_DECIMAL_TYPE}) total",
        f"CAST(n * ctr * ctr AS {_EXACT_DECIMAL_TYPE}) squares",
    )


def _arm_moment_columns(arm: str) -> list[Column]:
    n, total, sum_of_squares = (
        F.max(value_for_arm(arm, name)).cast("double")
        for name in ("n", "total", "squares")
    )
    mean = safe_divide(total, n)
    population_variance = safe_divide(sum_of_squares, n) - mean * mean
    sample_variance = when(
        population_variance > _VARIANCE_TOLERANCE * mean * mean + 1e-20,
        safe_divide(population_variance * n, n - 1),
    ).otherwise(0.0)
    return [
        zero_if_null(n).alias(f"n_{arm}"),
        mean.alias(f"mean_{arm}"),
        sample_variance.alias(f"var_{arm}"),
    ]


def _compare_arms(moments: DataFrame) -> DataFrame:
    test_results = significance.with_welch_test(moments)
    return test_results.select(
        *EXPERIMENT_KEYS,
        *significance.SIZE_COLUMNS,
        *significance.MEAN_COLUMNS,
        "p_value",
    )


def stream_experiment_monitor(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each experiment's comparison of per-user CTR in `experiment_monitor`."""
    output_dir = resolve_output_dir(spark, target)
    registry = Registry.of(read_table(spark, location, "experiments"))
    feed = registry.narrow(
        stream_table(spark, location, "feed_actions", files_per_batch)
    )
    counts = registry.assign(with_action_counts(prepare_events(feed)))
    running_totals = RunningTotalsTable(
        spark, f"{output_dir}/experiment_monitor_sums", ARM_KEYS
    )
    schema = _compare_arms(
        significance.arm_moments(
            experiments.compute_unit_totals(counts), EXPERIMENT_KEYS, "ctr"
        )
    ).schema
    table = PartitionedTable(
        spark, f"{output_dir}/experiment_monitor", schema, EXPERIMENT_KEYS
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        arm_totals = running_totals.add(
            _moment_deltas(aggregate_changed_keys(batch_df, _UNIT, _UNIT_COUNTERS)),
            batch_id,
        )
        table.replace_partitions(
            _compare_arms(
                arm_totals.groupBy(*EXPERIMENT_KEYS).agg(
                    *_arm_moment_columns(ARMS[0]), *_arm_moment_columns(ARMS[1])
                )
            )
        )

    writer = with_running_totals(counts, _UNIT, _UNIT_COUNTERS).writeStream.outputMode(
        "update"
    )
    run_stream(
        writer.foreachBatch(upsert_batch), output_dir, "experiment_monitor", every
    )
    return table.read()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to reduce skew before the shuffle, as custom state has no partial aggregation."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _explode_first_week_activity(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per member and active day in their first week, along with the matching day offsets."""
    member_indices, day_offsets = np.nonzero(
        np.unpackbits(members["mask"][:, None], axis=1, bitorder="little")
    )
    return members[member_indices], day_offsets


def _merge_activity(members: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    """Merge new activity into the members' start dates and activity bitmasks.

    A start date can only move earlier, so activity after the first week is safe to discard.
    """
    user_ids = rows["user_id"].to_numpy()
    active_days = rows["day"].to_numpy()
    has_new_activity = np.isin(members["user_id"], user_ids)
    existing_activity, day_offsets = _explode_first_week_activity(
        members[has_new_activity]
    )
    user_ids, user_indices = np.unique(
        np.append(user_ids, existing_activity["user_id"]), return_inverse=True
    )
    active_days = np.append(active_days, existing_activity["start"] + day_offsets)
    start_days = np.full(len(user_ids), active_days.max())
    masks = np.zeros(len(user_ids), int)
    np.minimum.at(start_days, user_indices, active_days)
    day_offsets = active_days - start_days[user_indices]
    np.bitwise_or.at(
        masks,
        user_indices[day_offsets <= FIRST_WEEK_DAYS],
        1 << day_offsets[day_offsets <= FIRST_WEEK_DAYS],
    )
    updated_members = np.empty(len(user_ids), _MEMBER_DTYPE)
    updated_members["user_id"], updated_members["start"], updated_members["mask"] = (
        user_ids,
        start_days,
        masks,
    )
    return np.append(members[~has_new_activity], updated_members)


def _cell_deltas(
    previous_members: np.ndarray, updated_members: np.ndarray
) -> pd.DataFrame:
    """Compute the net change in retained users per retention matrix cell, omitting unchanged cells."""
    previous_cells, updated_cells = (
        members["start"] * _CELLS_PER_COHORT + day_offsets
        for members, day_offsets in map(
            _explode_first_week_activity, (previous_members, updated_members)
        )
    )
    cells, cell_indices = np.unique(
        np.append(previous_cells, updated_cells), return_inverse=True
    )
    deltas = np.bincount(
        cell_indices, np.repeat([-1, 1], [len(previous_cells), len(updated_cells)])
    )
    delta_rows = np.column_stack([*np.divmod(cells, _CELLS_PER_COHORT), deltas]).astype(
        np.int32
    )
    return pd.DataFrame(
        delta_rows[deltas != 0], columns=["start", "days", "retained_users"]
    )


def _update_retention_state(
    _group: tuple, activity: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a user group's state and emit the resulting retention matrix deltas."""
    previous_members = np.frombuffer(
        state.get[0] if state.exists else b"", _MEMBER_DTYPE
    )
    updated_members = reduce(_merge_activity, activity, previous_members)
    state.update((updated_members.tobytes(),))
    deltas = _cell_deltas(previous_members, updated_members)
    if not deltas.empty:
        yield deltas


def _first_week_table(matrix: DataFrame) -> DataFrame:
    """Select the output columns and add the constant `span` partition column.

    All cells share one partition, so overwriting it also removes stale rows for cells that have become empty.
    """
    return matrix.select(
        "start_dt", "days", "cohort_size", "retained_users", "retention_rate", _span()
    )


def _span() -> Column:
    return lit("first_week").alias("span")


def stream_cohort_retention(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update `cohort_retention` for days 0 to 7. A late event can move a user to an earlier cohort.

    Each user's state is a start date and an eight-day activity bitmask. The overhead of a Python call far exceeds the
    cost of updating one user, so users are hash-partitioned into groups that share a call and a state row. A
    micro-batch loads only the groups that contain its users.
    """
    output_dir = resolve_output_dir(spark, target)
    feed = prepare_events(
        stream_table(spark, location, "feed_actions", files_per_batch)
    )
    user_days = feed.select("user_id", unix_date("event_date").alias("day"))
    cell_deltas = (
        user_days.mapInArrow(_deduplicate_batches, user_days.schema)
        .withColumn("user_group", pmod(xxhash64("user_id"), _USER_GROUPS))
        .groupBy("user_group")
        .applyInPandasWithState(
            _update_retention_state,
            "start int, days int, retained_users int",
            "members binary",
            "update",
            "NoTimeout",
        )
        .select(
            _span(),
            date_from_unix_date("start").alias("start_dt"),
            "days",
            "retained_users",
        )
    )
    running_totals = RunningTotalsTable(
        spark, f"{output_dir}/cohort_retention_sums", ["span", "start_dt", "days"]
    )
    schema = _first_week_table(
        retention.build_retention_matrix(retention.assign_cohorts(feed))
    ).schema
    table = PartitionedTable(
        spark, f"{output_dir}/cohort_retention", schema, partition_by=("span",)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        cells = running_totals.add(batch_df, batch_id).where("retained_users > 0")
        table.replace_partitions(_first_week_table(retention.with_cohort_sizes(cells)))

    run_stream(
        cell_deltas.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        "cohort_retention",
        every,
    )
    return table.read().drop("span")
