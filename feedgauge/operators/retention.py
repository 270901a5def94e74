"""Cohort assignment and retention metrics.

Events are first deduplicated map-side to distinct user-days, so a high-volume account causes no more skew than any
other daily active user. A single shuffle by user then yields both the start dates and the sets of active dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from feedgauge.functions.calendar import DateRange
from feedgauge.functions.numbers import safe_divide, rounded_percent
from feedgauge.operators.events import prepare_events
from feedgauge.operators.series import fill_gaps

FIRST_WEEK_DAYS = 7


def get_active_user_days(
    events: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per user, attribute set and active `event_date`, partitioned by user."""
    return (
        prepare_events(events)
        .select("user_id", *attributes, "event_date")
        .distinct()
        .repartition("user_id")
    )


def build_cohort_members(user_days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per user and segment, with `start_dt` (first date in the segment) and `active_days` (in any)."""
    is_first = (
        row_number().over(Window.partitionBy("user_id", *by).orderBy("event_date")) == 1
    )
    return (
        user_days.withColumn(
            "start", when(is_first, struct(*by, col("event_date").alias("start_dt")))
        )
        .groupBy("user_id")
        .agg(
            collect_list("start").alias("starts"),
            collect_set("event_date").alias("active_days"),
        )
        .select("user_id", inline("starts"), "active_days")
    )


def assign_cohorts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign the users in an event log to cohorts, segmented by the `by` columns. See `build_cohort_members`."""
    return build_cohort_members(get_active_user_days(events, by), by)


def _select_matrix_columns(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    return cells.select(
        *by,
        "start_dt",
        "cohort_size",
        date_add("start_dt", "days").alias("action_dt"),
        "days",
        "retained_users",
        safe_divide("retained_users", "cohort_size").alias("retention_rate"),
    )


def build_retention_matrix(
    members: DataFrame, by: Sequence[str] = (), max_days: int | None = None
) -> DataFrame:
    """Build the retention matrix, with one cell per cohort and date on which a member was active.

    `days` is negative for activity in another segment before the cohort start. If `max_days` is set, only days 0
    through `max_days` are counted.
    """
    activity = members.withColumn("action_dt", explode("active_days"))
    activity = activity.withColumn("days", datediff("action_dt", "start_dt"))
    if max_days is not None:
        activity = activity.filter(col("days").between(0, max_days))
    return with_cohort_sizes(
        activity.groupBy(*by, "start_dt", "days").agg(
            count("*").alias("retained_users")
        ),
        by,
    )


def with_cohort_sizes(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cohort sizes and retention rates. All members are active on day 0, so its `retained_users` is the size."""
    cohort_size = F.max(when(col("days") == 0, col("retained_users"))).over(
        Window.partitionBy(*by, "start_dt")
    )
    return _select_matrix_columns(cells.withColumn("cohort_size", cohort_size), by)


def fill_missing_cells(
    matrix: DataFrame, by: Sequence[str], through: date | int
) -> DataFrame:
    """Return a dense matrix from day 0 through the given date or day number, zero-filling cells with no activity."""
    last_day = (
        datediff(lit(through), "start_dt")
        if isinstance(through, date)
        else lit(through)
    )
    observed = matrix.filter(col("days").between(0, last_day))
    cells = fill_gaps(
        observed,
        [*by, "start_dt", "cohort_size"],
        "days",
        ["retained_users"],
        last=last_day,
    )
    return _select_matrix_columns(cells, by)


def first_week_retention(
    members: DataFrame,
    by: Sequence[str],
    start_dates: DateRange = DateRange(),
    dense_through: date | int | None = None,
) -> DataFrame:
    """Return day 1 to 7 retention for cohorts starting in `start_dates`, zero-filled up to `dense_through` if set."""
    cells = build_retention_matrix(
        members.filter(start_dates.contains("start_dt")), by, FIRST_WEEK_DAYS
    )
    if dense_through is not None:
        cells = fill_missing_cells(cells, by, dense_through)
    return cells.filter(col("days").between(1, FIRST_WEEK_DAYS))


def weighted_retention(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean retention weighted by cohort size, returning `retained`, `weight` and `retention_pct`."""
    retained = F.sum("retained_users")
    weight = F.sum("cohort_size")
    return cells.groupBy(*by).agg(
        retained.alias("retained"),
        weight.alias("weight"),
        rounded_percent(retained, weight).alias("retention_pct"),
    )


def retention_curve(
    cells: DataFrame, by: Sequence[str], size_name: str = "users"
) -> DataFrame:
    """Aggregate cohorts by day number, returning total size as `size_name`, `retained_users` and `retention_rate`."""
    size = F.sum("cohort_size")
    retained = F.sum("retained_users")
    return cells.groupBy(*by, "days").agg(
        size.alias(size_name),
        retained.alias("retained_users"),
        safe_divide(retained, size).alias("retention_rate"),
    )


def merge_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge spans into one enclosing span per user and segment. Input order and duplicates do not affect the result."""
    return spans.groupBy("user_id", *by).agg(
        F.min("start_dt").alias("start_dt"), F.max("last_dt").alias("last_dt")
    )


def compute_activity_spans(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each user's first and last active date per segment, as `start_dt` and `last_dt`."""
    return merge_spans(
        prepare_events(events).withColumns(
            dict.fromkeys(["start_dt", "last_dt"], col("event_date"))
        ),
        by,
    )
