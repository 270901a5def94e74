"""Weekly growth accounting: new, retained, returning and churned users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from feedgauge.functions.calendar import floor_to_monday, week_start
from feedgauge.operators.events import prepare_events


def _select_event_weeks(events: DataFrame) -> DataFrame:
    return prepare_events(events).select(
        "user_id", week_start("event_date").alias("week_dt")
    )


def get_active_weeks(events: DataFrame) -> DataFrame:
    """Return one row per user and active week, where `week_dt` is the Monday of that week."""
    return _select_event_weeks(events).distinct()


def get_active_weeks_by_product(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's active weeks per `product`: 'feed', 'messenger', and 'app' for activity in either."""
    event_weeks = _select_event_weeks(feed).withColumn("in_feed", lit(True))
    event_weeks = event_weeks.unionByName(
        _select_event_weeks(messages).withColumn("in_feed", lit(False))
    )
    in_feed = col("in_feed")
    products = array(
        when(bool_or(in_feed), "feed"), when(bool_or(~in_feed), "messenger"), lit("app")
    )
    active_weeks = event_weeks.groupBy("user_id", "week_dt").agg(
        products.alias("product")
    )
    return active_weeks.withColumn("product", explode("product")).dropna(
        subset="product"
    )


def _with_adjacent_active_weeks(
    active_weeks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    user_window = Window.partitionBy("user_id", *by).orderBy("week_dt")
    return active_weeks.withColumns(
        {
            "previous_active": lag("week_dt").over(user_window),
            "next_active": lead("week_dt").over(user_window),
        }
    )


def _next_week() -> Column:
    return date_add("week_dt", 7)


def _is_active_next_week() -> Column:
    return col("next_active").eqNullSafe(_next_week())


def _churns_next_week(run_date: date) -> Column:
    """Return whether the user is inactive next week, provided that week has started by `run_date`."""
    return ~_is_active_next_week() & (_next_week() <= floor_to_monday(run_date))


def _user_status(split_returning: bool = False) -> Column:
    previous_active = col("previous_active")
    status = when(previous_active == date_sub("week_dt", 7), "retained")
    if split_returning:
        status = status.when(previous_active.isNotNull(), "returning")
    return status.otherwise("new")


def compute_growth_accounting(
    active_weeks: DataFrame,
    run_date: date,
    by: Sequence[str] = (),
    split_returning: bool = False,
) -> DataFrame:
    """Count users per week and status as `cnt_users`.

    Active users are 'retained' if they were active the previous week, and 'new' otherwise. With `split_returning`,
    users who reactivate after a gap are 'returning' instead. Users who churned since the previous week are 'gone' and
    have negative counts, so a stacked chart shows them below the axis.
    """
    active = struct(
        col("week_dt"),
        _user_status(split_returning).alias("status"),
        lit(1).alias("sign"),
    )
    churned = struct(
        _next_week().alias("week_dt"),
        lit("gone").alias("status"),
        lit(-1).alias("sign"),
    )
    transitions = when(_churns_next_week(run_date), array(active, churned)).otherwise(
        array(active)
    )
    statuses = _with_adjacent_active_weeks(active_weeks, by).select(
        *by, inline(transitions)
    )
    return statuses.groupBy(*by, "week_dt", "status").agg(
        F.sum("sign").alias("cnt_users")
    )


def build_weekly_activity_history(active_weeks: DataFrame) -> DataFrame:
    """Return each active week with the user's `status`, an `active_next_week` flag and all their active `weeks`."""
    return _with_adjacent_active_weeks(active_weeks).select(
        "user_id",
        "week_dt",
        sort_array(collect_list("week_dt").over(Window.partitionBy("user_id"))).alias(
            "weeks"
        ),
        _user_status().alias("status"),
        _is_active_next_week().alias("active_next_week"),
    )


def find_churn_periods(active_weeks: DataFrame, run_date: date) -> DataFrame:
    """Return one row per user and churn period: the first inactive `gone_week` and the next active `return_week`."""
    churned = _with_adjacent_active_weeks(active_weeks).filter(
        _churns_next_week(run_date)
    )
    return churned.select(
        "user_id",
        _next_week().alias("gone_week"),
        col("next_active").alias("return_week"),
    )
