"""Raw event validation and load audit metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from feedgauge.functions.calendar import SECONDS_PER_HOUR, add_seconds, utc_date
from feedgauge.functions.numbers import zero_if_null
from feedgauge.operators.events import has_user_and_time

LATE_ARRIVAL_THRESHOLD = SECONDS_PER_HOUR
AUDIT_COUNTERS = ("kept_rows", "rejected_rows", "repeated_rows", "late_rows", "users")


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return events missing `user_id` or `time`, with a rejection `reason` and an `event_date` if `time` is set."""
    missing_fields = [when(col(name).isNull(), name) for name in ("user_id", "time")]
    reason = concat(lit("no_"), concat_ws("_or_", *missing_fields))
    return events.filter(~has_user_and_time()).withColumns(
        {"reason": reason, "event_date": utc_date("time")}
    )


def build_load_audit(valid_events: DataFrame, rejected_events: DataFrame) -> DataFrame:
    """Count valid, rejected, duplicate and late rows and distinct users per `event_date` (null if `time` is missing).

    Rows are duplicates if they match on every column except `loaded_at`. Detecting them shuffles entire rows, so the
    other counts, which benefit from map-side aggregation, are computed separately.
    """
    is_late = col("loaded_at") > add_seconds("time", LATE_ARRIVAL_THRESHOLD)
    totals = valid_events.groupBy("event_date").agg(
        count("*").alias("kept_rows"),
        count_if(is_late).alias("late_rows"),
        count_distinct("user_id").alias("users"),
    )
    occurrences = valid_events.groupBy(
        [name for name in valid_events.columns if name != "loaded_at"]
    ).count()
    duplicates = occurrences.filter("count > 1").selectExpr(
        "event_date", "count - 1 AS repeated_rows"
    )
    rejects = rejected_events.select("event_date", lit(1).alias("rejected_rows"))
    counts = totals.unionByName(duplicates, allowMissingColumns=True).unionByName(
        rejects, allowMissingColumns=True
    )
    return counts.groupBy("event_date").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in AUDIT_COUNTERS]
    )
