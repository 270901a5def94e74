"""Jobs for cohort retention, audience growth accounting and churn."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedgauge.functions.calendar import (
    DateRange,
    to_epoch_seconds,
    timestamp_literal,
    week_start,
)
from feedgauge.functions.numbers import zero_if_null, safe_divide
from feedgauge.operators import audience, retention
from feedgauge.operators.events import (
    SEGMENT_KEYS,
    unpivot_dimensions,
    filter_date_range,
)
from feedgauge.operators.experiments import ARM_KEYS, Registry
from feedgauge.operators.impact import get_campaign_periods
from feedgauge.operators.joins import join_periods, never_broadcast
from feedgauge.plans import defaults
from feedgauge.runtime import resolve_output_dir
from feedgauge.sources.cohorts import CohortTable
from feedgauge.sources.inputs import read_feed, read_messages, read_table

SOURCE = ("source",)


def _first_week_end(day: date | None) -> date | None:
    """Return the last date needed to compute first-week retention for users who start on or before `day`."""
    return (
        None
        if day is None
        else day + min(timedelta(retention.FIRST_WEEK_DAYS), date.max - day)
    )


def _recent_cohorts(
    feed: DataFrame, run_date: date, lookback_days: int | None, cohort_dates: DateRange
) -> DataFrame:
    """Assign cohorts by first active date in the lookback window, so users active before it are treated as new."""
    lookback_start = (
        None if lookback_days is None else run_date - timedelta(lookback_days)
    )
    return retention.assign_cohorts(
        filter_date_range(
            feed, DateRange(lookback_start, _first_week_end(cohort_dates.last))
        ),
        SOURCE,
    )


def retention_by_source(
    spark: SparkSession,
    location: str,
    *,
    run_date: date = defaults.RUN_DATE,
    lookback_days: int | None = defaults.LOOKBACK_DAYS,
    cohort_week: DateRange = defaults.COHORT_WEEK,
    dense: bool = False,
) -> DataFrame:
    """Compute first-week retention by traffic source to compare paid and organic users.

    The percentage is weighted by cohort size. Days on which a cohort has no retained users are excluded, unless
    `dense` is set, which zero-fills them through the run date.
    """
    members = _recent_cohorts(
        read_feed(spark, location), run_date, lookback_days, cohort_week
    )
    matrix = retention.first_week_retention(
        members, SOURCE, cohort_week, dense_through=run_date if dense else None
    )
    return retention.weighted_retention(matrix, SOURCE)


def retention_cohort_week(
    spark: SparkSession,
    location: str,
    *,
    run_date: date = defaults.RUN_DATE,
    lookback_days: int | None = defaults.LOOKBACK_DAYS,
    sources: Sequence[str] = ("ads", "organic"),
    cohort_week: DateRange = defaults.COHORT_WEEK,
) -> DataFrame:
    """Compute day 1 to 7 retention for each daily cohort in `cohort_week`, for the given sources."""
    members = _recent_cohorts(
        read_feed(spark, location), run_date, lookback_days, cohort_week
    )
    return retention.first_week_retention(
        members.filter(col("source").isin(*sources)), SOURCE, cohort_week
    )


def retention_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Build the full cohort-by-day retention matrix for each source over all history."""
    return retention.build_retention_matrix(
        retention.assign_cohorts(read_feed(spark, location), SOURCE), SOURCE
    )


def retention_curve_dense(
    spark: SparkSession, location: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Compute each source's retention curve through `run_date`, zero-filling days with no retained users."""
    members = retention.assign_cohorts(
        filter_date_range(read_feed(spark, location), DateRange(last=run_date)), SOURCE
    )
    matrix = retention.fill_missing_cells(
        retention.build_retention_matrix(members, SOURCE), SOURCE, through=run_date
    )
    return retention.retention_curve(matrix, SOURCE, size_name="observable_users")


def retention_by_segment(
    spark: SparkSession,
    location: str,
    *,
    dimensions: Sequence[str] = ("os", "gender", "age"),
) -> DataFrame:
    """Compute weighted first-week retention per cohort week and dimension value."""
    user_days = unpivot_dimensions(
        retention.get_active_user_days(read_feed(spark, location), dimensions),
        dimensions,
    )
    matrix = retention.first_week_retention(
        retention.build_cohort_members(user_days, SEGMENT_KEYS), SEGMENT_KEYS
    )
    matrix_with_week = matrix.withColumn("cohort_week", week_start("start_dt"))
    return retention.weighted_retention(
        matrix_with_week, [*SEGMENT_KEYS, "cohort_week"]
    )


def campaign_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compare the first-week retention of users acquired before, during and after each campaign."""
    periods = get_campaign_periods(read_table(spark, location, "campaigns"))
    dates = DateRange(last=_first_week_end(periods.agg(F.max("last_day")).first()[0]))
    members = retention.assign_cohorts(
        filter_date_range(read_feed(spark, location), dates), SOURCE
    )
    matrix = retention.build_retention_matrix(
        members, SOURCE, retention.FIRST_WEEK_DAYS
    )
    is_day_zero = col("days") == 0
    retained_users = col("retained_users")
    return (
        join_periods(matrix, periods, "start_dt")
        .groupBy("campaign_id", "period", *SOURCE)
        .agg(
            F.sum(when(is_day_zero, retained_users)).alias("new_users"),
            zero_if_null(F.sum(when(~is_day_zero, retained_users))).alias(
                "retained_days"
            ),
        )
        .withColumn(
            "retention_rate",
            safe_divide("retained_days", retention.FIRST_WEEK_DAYS * col("new_users")),
        )
    )


def experiment_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute each arm's retention on days 1 to 7 after first exposure, counting activity outside the experiment too."""
    registry = Registry.of(read_table(spark, location, "experiments"))
    feed = filter_date_range(
        read_feed(spark, location),
        DateRange(registry.dates.first, _first_week_end(registry.dates.last)),
    )
    user_days = registry.assign(
        retention.get_active_user_days(feed, ["exp_group"]), keep_unassigned=True
    )
    exposed_users = retention.build_cohort_members(user_days, ARM_KEYS).dropna(
        subset="arm"
    )
    matrix = retention.first_week_retention(
        exposed_users, ARM_KEYS, dense_through=retention.FIRST_WEEK_DAYS
    )
    return retention.retention_curve(matrix, ARM_KEYS, size_name="arm_users")


def cohort_table_upsert(
    spark: SparkSession,
    location: str,
    *,
    loaded_since: datetime = defaults.FIRST_LOAD_UNTIL,
    target: str | None = None,
) -> DataFrame:
    """Upsert each user's first and last active date per source into the `cohorts` table, including late events.

    Merges rows loaded at or after `loaded_since`. A missing table is first initialized from the rows loaded earlier.
    """
    table = CohortTable(spark, f"{resolve_output_dir(spark, target)}/cohorts", SOURCE)
    feed = read_feed(spark, location)
    is_new = col("loaded_at") >= timestamp_literal(to_epoch_seconds(loaded_since))
    if not table.exists():
        table.merge(feed.filter(~is_new))
    table.merge(feed.filter(is_new))
    return table.read()


def weekly_audience(
    spark: SparkSession,
    location: str,
    *,
    run_date: date = defaults.RUN_DATE,
    split_returning: bool = False,
) -> DataFrame:
    """Count new, retained and churned (`gone`) feed users per week. Churned counts are negative."""
    active_weeks = audience.get_active_weeks(read_feed(spark, location))
    return audience.compute_growth_accounting(
        active_weeks, run_date, split_returning=split_returning
    )


def weekly_audience_by_product(
    spark: SparkSession, location: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Compute weekly growth accounting for the feed, messenger and whole app, separating new and returning users."""
    active_weeks = audience.get_active_weeks_by_product(
        read_feed(spark, location), read_messages(spark, location)
    )
    return audience.compute_growth_accounting(
        active_weeks, run_date, by=["product"], split_returning=True
    )


def user_week_calendar(spark: SparkSession, location: str) -> DataFrame:
    """List every user's active weeks in the feed, with the user's status in each."""
    return audience.build_weekly_activity_history(
        audience.get_active_weeks(read_feed(spark, location))
    )


def lapsed_users(
    spark: SparkSession, location: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """List churned feed users per week, with their return week and whether they sent messages in the churn week."""
    churn_periods = audience.find_churn_periods(
        audience.get_active_weeks(read_feed(spark, location)), run_date
    )
    messaging_weeks = audience.get_active_weeks(read_messages(spark, location)).select(
        "user_id", col("week_dt").alias("gone_week"), lit(True).alias("still_messaging")
    )
    return churn_periods.join(
        never_broadcast(messaging_weeks), ["user_id", "gone_week"], "left"
    ).fillna({"still_messaging": False})
