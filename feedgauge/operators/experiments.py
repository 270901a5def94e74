"""Experiment units and their metrics. A unit is one user within one arm of one experiment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from feedgauge.functions.calendar import DateRange
from feedgauge.functions.hashing import user_bucket
from feedgauge.functions.numbers import safe_divide, snap_to_zero, sum_columns
from feedgauge.operators.events import (
    SEGMENT_KEYS,
    with_action_counts,
    unpivot_dimensions,
    prepare_events,
    filter_date_range,
)
from feedgauge.operators.joins import join_group_summary
from feedgauge.operators.ordering import exact_quantile, add_cumulative_counts

TEST, CONTROL = ARMS = ("test", "control")
EXPERIMENT_KEYS = ("experiment_id",)
ARM_KEYS = ("experiment_id", "arm")
SMOOTHING_VIEWS = 5
BUCKETS = 50


def value_for_arm(arm: str, column: str) -> Column:
    """Return the column's value for rows in the given arm, and null otherwise."""
    return when(col("arm") == arm, col(column))


@dataclass(frozen=True)
class Registry:
    """A table of experiments, each comparing `test_group` with `control_group` from `start_date` through `end_date`.

    `size` determines whether the table and its summaries can be broadcast. The `dates` and `groups` ranges are pushed
    down as filters when scanning the log.
    """

    experiments: DataFrame
    size: int
    dates: DateRange
    groups: tuple[int | None, int | None]

    @classmethod
    def of(cls, experiments: DataFrame) -> "Registry":
        """Build a registry by computing the row count, date range and group range of an experiments table."""
        group_columns = ("test_group", "control_group")
        size, min_date, max_date, min_group, max_group = experiments.agg(
            count("*"),
            F.min("start_date"),
            F.max("end_date"),
            F.min(least(*group_columns)),
            F.max(greatest(*group_columns)),
        ).first()
        return cls(
            experiments, size, DateRange(min_date, max_date), (min_group, max_group)
        )

    def narrow(self, feed: DataFrame) -> DataFrame:
        """Filter the feed to the registry's date and group ranges, using predicates that can be pushed down."""
        return filter_date_range(feed, self.dates).filter(
            col("exp_group").between(*self.groups)
        )

    def assign(self, df: DataFrame, keep_unassigned: bool = False) -> DataFrame:
        """Join each row to every arm that matches its group and date, adding `experiment_id` and `arm`."""
        arm_groups = stack(
            lit(2), lit(TEST), "test_group", lit(CONTROL), "control_group"
        )
        arms = self.experiments.select(
            "experiment_id",
            "start_date",
            "end_date",
            arm_groups.alias("arm", "exp_group"),
        )
        is_running = col("event_date").between(col("start_date"), col("end_date"))
        join_type = "left" if keep_unassigned else "inner"
        assigned = join_group_summary(
            df,
            arms,
            ["exp_group"],
            "user_id",
            join_type,
            is_running,
            max_rows=len(ARMS) * self.size,
        )
        return assigned.drop("exp_group", "start_date", "end_date")

    def with_blank_units(self, units: DataFrame) -> DataFrame:
        """Add a null placeholder unit per experiment to retain empty experiments. Statistical tests ignore it."""
        return units.unionByName(
            self.experiments.select(*EXPERIMENT_KEYS), allowMissingColumns=True
        )


def compute_daily_unit_counts(
    feed: DataFrame, registry: Registry, attributes: Sequence[str] = ()
) -> DataFrame:
    """Count `likes` and `views` per unit, attribute combination and `event_date`.

    The log is aggregated and partitioned by user before the join to experiments, so neither a very active account nor
    the number of overlapping experiments increases the shuffle size.
    """
    counts = with_action_counts(prepare_events(registry.narrow(feed)))
    daily_user_counts = counts.groupBy(
        "user_id", "exp_group", "event_date", *attributes
    ).agg(*sum_columns("likes", "views"))
    return registry.assign(daily_user_counts.repartition("user_id"))


def compute_unit_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `likes`, `views` and `ctr` per unit from counts assigned to arms. CTR is null if there are no views."""
    totals = counts.groupBy(*ARM_KEYS, *by, "user_id").agg(
        *sum_columns("likes", "views")
    )
    return totals.withColumn("ctr", safe_divide("likes", "views"))


def compute_user_metrics(feed: DataFrame, registry: Registry) -> DataFrame:
    """Compute `likes`, `views` and `ctr` for every unit of every experiment. A user in both arms is a unit in each."""
    return compute_unit_totals(compute_daily_unit_counts(feed, registry))


def compute_user_metrics_by_dimension(
    feed: DataFrame, registry: Registry, dimensions: Sequence[str]
) -> DataFrame:
    """Compute unit metrics separately for each value of each dimension, using only that segment's rows."""
    unit_totals = compute_unit_totals(
        compute_daily_unit_counts(feed, registry, dimensions), dimensions
    )
    return compute_unit_totals(
        unpivot_dimensions(unit_totals, dimensions), SEGMENT_KEYS
    )


def get_earliest_attributes(
    feed: DataFrame, registry: Registry, dimensions: Sequence[str]
) -> DataFrame:
    """Return each unit's earliest `dimension_value` per `dimension`, breaking ties by the smallest string value."""
    grouped_events = prepare_events(registry.narrow(feed)).groupBy(
        "user_id", "exp_group", "event_date", *dimensions
    )
    earliest_events = registry.assign(
        grouped_events.agg(F.min("time").alias("time")).repartition("user_id")
    )
    earliest_value = F.min(struct("time", "dimension_value"))["dimension_value"].alias(
        "dimension_value"
    )
    return (
        unpivot_dimensions(earliest_events, dimensions)
        .groupBy(*ARM_KEYS, "user_id", "dimension")
        .agg(earliest_value)
    )


def summarize_arms(units: DataFrame) -> DataFrame:
    """Compute each arm's size, totals, pooled and mean CTR, and counts of users with no views or in both arms."""
    in_both_arms = count("*").over(Window.partitionBy("experiment_id", "user_id")) > 1
    return (
        units.withColumn("shared", in_both_arms)
        .groupBy(*ARM_KEYS)
        .agg(
            count("*").alias("n_units"),
            count_if(col("views") == 0).alias("no_view_units"),
            count_if("shared").alias("shared_units"),
            *sum_columns("likes", "views"),
            safe_divide(F.sum("likes"), F.sum("views")).alias("global_ctr"),
            avg("ctr").alias("mean_ctr"),
        )
    )


def with_derived_metrics(
    units: DataFrame,
    smoothing_views: float = SMOOTHING_VIEWS,
    max_groups: int | None = None,
) -> DataFrame:
    """Add the pooled `arm_ctr` and `control_ctr`, and two metrics that are less noisy than per-user CTR.

    `smoothed_ctr` adds `smoothing_views` pseudo-views to each unit at its arm's CTR. `linearized_likes` is the unit's
    likes minus the likes expected from its views at the control CTR. `max_groups` is a known upper bound on the number
    of experiments, which can avoid shuffling the units.
    """
    pooled_ctr = units.groupBy(*EXPERIMENT_KEYS).agg(
        *[
            safe_divide(
                F.sum(value_for_arm(arm, "likes")), F.sum(value_for_arm(arm, "views"))
            ).alias(f"{arm}_ctr")
            for arm in ARMS
        ]
    )
    likes, views = col("likes"), col("views")
    arm_ctr = value_for_arm(TEST, "test_ctr").otherwise(col("control_ctr"))
    metrics = {
        "arm_ctr": arm_ctr,
        "smoothed_ctr": safe_divide(
            likes + smoothing_views * arm_ctr, views + smoothing_views
        ),
        "linearized_likes": snap_to_zero(likes - col("control_ctr") * views, 1e-9),
    }
    return (
        join_group_summary(
            units, pooled_ctr, EXPERIMENT_KEYS, "user_id", max_rows=max_groups
        )
        .withColumns(metrics)
        .drop("test_ctr")
    )


def _bucket_ctr_expr() -> Column:
    return safe_divide(F.sum("likes"), F.sum("views")).alias("bucket_ctr")


def compute_bucket_ctr(units: DataFrame, num_buckets: int = BUCKETS) -> DataFrame:
    """Compute the pooled `bucket_ctr` per arm and deterministic user hash bucket."""
    return units.groupBy(
        *ARM_KEYS, user_bucket("user_id", num_buckets).alias("bucket")
    ).agg(_bucket_ctr_expr())


def compute_bucket_metrics(
    units: DataFrame, num_buckets: int = BUCKETS, p: float = 0.9
) -> DataFrame:
    """Compute `n_units`, the pooled `bucket_ctr` and the exact `ctr_quantile` at `p`, per arm and hash bucket."""
    keys = [*ARM_KEYS, "bucket"]
    ctr_frequencies = (
        units.withColumn("bucket", user_bucket("user_id", num_buckets))
        .groupBy(*keys, "ctr")
        .agg(
            count("*").alias("n_units"),
            count("ctr").alias("n_values"),
            *sum_columns("likes", "views"),
        )
    )
    return (
        add_cumulative_counts(ctr_frequencies, keys, "ctr", ["n_values"])
        .groupBy(*keys)
        .agg(
            *sum_columns("n_units"),
            _bucket_ctr_expr(),
            exact_quantile("ctr", "n_values", p).alias("ctr_quantile"),
        )
    )
