"""The daily report: six feed and messenger counters by OS, gender and age.

The functions take dated rows with counters (see `with_action_counts` and `with_message_counts`), either raw or
pre-aggregated, so batch and streaming jobs can share them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from feedgauge.functions.numbers import zero_if_null, sum_columns
from feedgauge.operators.events import (
    SEGMENT_KEYS,
    with_action_counts,
    unpivot_dimensions,
    prepare_events,
    with_message_counts,
)
from feedgauge.operators.joins import never_broadcast

DIMENSIONS = ("os", "gender", "age")
COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
REPORT_KEY = ("event_date", *SEGMENT_KEYS)


def build_report_facts(
    feed: DataFrame, messages: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union the feed and message logs into one fact table for the report. Feed rows have null `messages`.

    The report does not use feed user IDs, so they are set to zero, which Spark groups by much faster than null.
    """
    shared_cols = ["event_date", *DIMENSIONS, *extra_cols]
    id_cols = ["user_id", "receiver_id"]
    feed_facts = with_action_counts(prepare_events(feed)).select(
        *shared_cols, *[lit(0).alias(name) for name in id_cols], "views", "likes"
    )
    message_facts = with_message_counts(prepare_events(messages)).select(
        *shared_cols, *id_cols, "messages"
    )
    return feed_facts.unionByName(message_facts, allowMissingColumns=True)


def aggregate_facts(facts: DataFrame) -> DataFrame:
    """Sum the counters of facts with the same keys, keeping the latest `loaded_at` in each group."""
    counters = ("views", "likes", "messages")
    keys = facts.drop(*counters, "loaded_at").columns
    return facts.groupBy(keys).agg(
        *sum_columns(*counters), F.max("loaded_at").alias("loaded_at")
    )


def compute_message_degrees(
    counts: DataFrame,
    attributes: Sequence[str] = (),
    include_receive_only: bool = False,
) -> DataFrame:
    """Count messages and distinct contacts, sent and received, per `event_date`, sender and attribute set.

    A user's full received counts for the day are attributed to every attribute set they sent under. Receive-only
    users are excluded unless `include_receive_only` is set, in which case they have null attributes. Both directions
    are first aggregated per user pair, which avoids skew from accounts with many senders.
    """

    def aggregate_direction(
        direction: str, keys: Sequence[Column | str], contact_col: str
    ) -> DataFrame:
        return counts.groupBy("event_date", *keys).agg(
            F.sum("messages").alias(f"messages_{direction}"),
            count_distinct(contact_col).alias(f"users_{direction}"),
        )

    sent = aggregate_direction(
        "sent", ["user_id", *attributes], contact_col="receiver_id"
    )
    received = aggregate_direction(
        "received", [col("receiver_id").alias("user_id")], contact_col="user_id"
    ).dropna(subset="user_id")
    joined = sent.join(
        never_broadcast(received),
        ["event_date", "user_id"],
        "full" if include_receive_only else "left",
    )
    return joined.fillna(0, [name for name in joined.columns if name in COUNTERS])


def compute_activity_totals(
    feed_counts: DataFrame,
    messenger_counts: DataFrame,
    keys: Sequence[str],
    include_receive_only: bool = False,
) -> DataFrame:
    """Sum the six counters per key, using zero where a log has no rows. Null keys match across the logs."""
    combined = feed_counts.select(*keys, "views", "likes").unionByName(
        compute_message_degrees(messenger_counts, DIMENSIONS, include_receive_only),
        allowMissingColumns=True,
    )
    return combined.groupBy(*keys).agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in COUNTERS]
    )


def build_dimension_report(
    facts: DataFrame, include_receive_only: bool = False
) -> DataFrame:
    """Aggregate `build_report_facts` output to the six counters per `event_date`, `dimension` and `dimension_value`.

    `users_sent` and `users_received` sum each user's distinct contacts, so they count user pairs, not distinct users.
    """
    is_feed = col("messages").isNull()
    keys = ["event_date", *DIMENSIONS]
    granular_totals = compute_activity_totals(
        facts.filter(is_feed), facts.filter(~is_feed), keys, include_receive_only
    )
    return (
        unpivot_dimensions(granular_totals, DIMENSIONS)
        .groupBy(*REPORT_KEY)
        .agg(*sum_columns(*COUNTERS))
    )


def detect_report_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return `incoming` rows that are new or changed relative to `stored`, with `change_type` 'insert' or 'update'."""
    counters = struct(*COUNTERS)
    stored_counters = col("_before")
    joined = incoming.join(
        stored.select(*REPORT_KEY, counters.alias("_before")), list(REPORT_KEY), "left"
    )
    changed = joined.filter(~stored_counters.eqNullSafe(counters))
    return changed.withColumn(
        "change_type", when(stored_counters.isNull(), "insert").otherwise("update")
    ).drop("_before")


def deduplicate_report(stored: DataFrame) -> DataFrame:
    """Keep the row with the greatest counters for each report key, which reflects the most complete load.

    `copies` is the number of stored rows for the key, and `versions` is the number of distinct ones.
    """
    versions = stored.groupBy(*REPORT_KEY, *COUNTERS).count()
    deduplicated = versions.groupBy(*REPORT_KEY).agg(
        F.max(struct(*COUNTERS)).alias("_best"),
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
    )
    return deduplicated.select(*REPORT_KEY, "_best.*", "copies", "versions")


def check_date_completeness(report: DataFrame) -> DataFrame:
    """Flag each `event_date` as `date_complete` if all dimensions are present and their counter totals match."""
    totals = report.groupBy("event_date", "dimension").agg(
        struct(*[F.sum(col(name).cast("decimal(20, 0)")) for name in COUNTERS]).alias(
            "totals"
        )
    )
    dimension_totals = when(col("dimension").isin(*DIMENSIONS), col("totals"))
    is_complete = (count(dimension_totals) == len(DIMENSIONS)) & (
        F.min(dimension_totals) == F.max(dimension_totals)
    )
    return totals.groupBy("event_date").agg(is_complete.alias("date_complete"))
