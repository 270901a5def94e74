"""Incremental updates to the daily report from the feed and message streams.

Views and likes are additive. The message counters also depend on earlier events for the same date, so Spark keeps state
per user and date (a "mailbox"), which counts messages in two kinds of entry:

- an outgoing entry for each profile (combination of dimension values) the user sent messages under;
- an incoming entry for each sender and profile the user received messages from.

A mailbox's contribution to the report depends only on its own entries, and each micro-batch emits the delta in that
contribution. Most mailboxes are tiny, so each date's mailboxes are hash-partitioned into groups that share a state row.
A batch loads only the groups it updates.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    from_json,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from feedgauge.functions.numbers import zero_if_null, sum_columns
from feedgauge.operators.events import (
    with_action_counts,
    unpivot_dimensions,
    prepare_events,
    with_message_counts,
)
from feedgauge.operators.report import COUNTERS, DIMENSIONS, REPORT_KEY
from feedgauge.plans.reports import report_table
from feedgauge.runtime import resolve_output_dir, pickle_modules_by_value
from feedgauge.sources.inputs import stream_table
from feedgauge.streaming.run import RunningTotalsTable, run_stream

pickle_modules_by_value(__name__)

# Stored state depends on the group count and entry dtype. Changing either makes existing checkpoints incompatible.
_MAILBOX_GROUPS = 256
_ENTRY_DTYPE = np.dtype(
    [
        ("user_id", "<i8"),
        ("incoming", "?"),
        ("sender_id", "<i8"),
        ("profile", "<i4"),
        ("messages", "<i8"),
    ]
)
_ENTRY_KEY = ("user_id", "incoming", "sender_id", "profile")
_MESSAGE_COUNTERS = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to reduce skew before the shuffle, as custom state has no partial aggregation."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names[:-1], use_threads=False)
        yield from grouped.aggregate([("messages", "sum")]).rename_columns(
            batch.column_names
        ).to_batches()


def _mailbox_entries(messages: DataFrame) -> DataFrame:
    """Build outgoing entries for senders and incoming entries for receivers, with the sender's `profile` as JSON."""
    message_counts = with_message_counts(prepare_events(messages))
    common_exprs = [
        "unix_date(event_date) AS day",
        "user_id AS sender_id",
        *DIMENSIONS,
        "bigint(messages) AS messages",
    ]
    outgoing = message_counts.selectExpr("user_id", "false AS incoming", *common_exprs)
    incoming = message_counts.dropna(subset="receiver_id").selectExpr(
        "receiver_id AS user_id", "true AS incoming", *common_exprs
    )
    entries = outgoing.unionByName(incoming)
    preaggregated = entries.mapInArrow(_preaggregate_batches, entries.schema)
    return preaggregated.withColumn("profile", to_json(struct(*DIMENSIONS))).drop(
        *DIMENSIONS
    )


def _encode_entries(pdf: pd.DataFrame, profile_ids: dict[str, int]) -> np.ndarray:
    """Convert rows to entries with dictionary-encoded profiles, adding unseen profiles to `profile_ids` in place."""
    codes, profiles = pd.factorize(pdf["profile"].to_numpy())
    encoded_profiles = np.array(
        [profile_ids.setdefault(profile, len(profile_ids)) for profile in profiles]
    )[codes]
    entries = np.empty(len(pdf), _ENTRY_DTYPE)
    for name in _ENTRY_DTYPE.names:
        entries[name] = encoded_profiles if name == "profile" else pdf[name].to_numpy()
    return entries


def _first_per_key_mask(entries: np.ndarray, *key: str) -> np.ndarray:
    """Return a boolean mask of the first entry for each key. Entries must be sorted by key."""
    is_first = np.ones(len(entries), bool)
    is_first[1:] = np.any(
        [entries[name][1:] != entries[name][:-1] for name in key], axis=0
    )
    return is_first


def _merge_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum messages by key, returning the merged entries in key order and each input entry's index into them."""
    order = np.lexsort([entries[name] for name in reversed(_ENTRY_KEY)])
    is_first = _first_per_key_mask(entries[order], *_ENTRY_KEY)
    merged = entries[order[is_first]]
    inverse_indices = np.empty_like(order)
    merged["messages"] = np.add.reduceat(
        entries["messages"][order], np.flatnonzero(is_first)
    )
    inverse_indices[order] = np.cumsum(is_first) - 1
    return merged, inverse_indices


def _compute_message_counters(entries: np.ndarray) -> np.ndarray:
    """Compute the message counters per entry, attributing a mailbox's received totals to each outgoing entry."""
    is_incoming = entries["incoming"]
    messages = entries["messages"]
    mailbox_indices = np.cumsum(_first_per_key_mask(entries, "user_id")) - 1
    is_first_for_sender = _first_per_key_mask(
        entries, "user_id", "incoming", "sender_id"
    )

    def sum_received(counts: np.ndarray) -> np.ndarray:
        return (
            np.bincount(mailbox_indices, counts * is_incoming)[mailbox_indices]
            * ~is_incoming
        )

    counters = (
        sum_received(messages),
        messages * ~is_incoming,
        sum_received(is_first_for_sender),
        is_incoming,
    )
    return np.column_stack(counters).astype(np.int64)


def _update_mailbox_state(
    group: tuple, mail: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a group's state and emit one delta row per entry whose counters changed, regardless of grouping."""
    profiles, serialized_entries = state.get if state.exists else ([], b"")
    profile_ids = {profile: profile_id for profile_id, profile in enumerate(profiles)}
    previous_entries = np.frombuffer(serialized_entries, _ENTRY_DTYPE)
    updated_entries, inverse_indices = _merge_entries(
        np.concatenate(
            [previous_entries, *(_encode_entries(pdf, profile_ids) for pdf in mail)]
        )
    )
    state.update((list(profile_ids), updated_entries.tobytes()))
    deltas = _compute_message_counters(updated_entries)
    deltas[inverse_indices[: len(previous_entries)]] -= _compute_message_counters(
        previous_entries
    )
    is_changed = deltas.any(axis=1)
    counter_deltas = dict(zip(_MESSAGE_COUNTERS, deltas[is_changed].T, strict=True))
    changed_profiles = np.array(list(profile_ids), object)[
        updated_entries["profile"][is_changed]
    ]
    yield pd.DataFrame({"day": group[0], "profile": changed_profiles, **counter_deltas})


def _message_deltas(messages: DataFrame) -> DataFrame:
    """Compute each micro-batch's message counter deltas by `event_date` and dimension values."""
    output_schema = ", ".join(
        ["day int", "profile string", *(f"{name} bigint" for name in _MESSAGE_COUNTERS)]
    )
    deltas = (
        _mailbox_entries(messages)
        .withColumn("mailbox_group", pmod(xxhash64("user_id"), _MAILBOX_GROUPS))
        .groupBy("day", "mailbox_group")
        .applyInPandasWithState(
            _update_mailbox_state,
            output_schema,
            "profiles array<string>, entries binary",
            "update",
            "NoTimeout",
        )
        .withColumn(
            "profile", from_json("profile", messages.select(*DIMENSIONS).schema)
        )
    )
    return deltas.select(
        date_from_unix_date("day").alias("event_date"), "profile.*", *_MESSAGE_COUNTERS
    )


def _report_deltas(batch_df: DataFrame) -> DataFrame:
    aggregated = batch_df.groupBy("event_date", *DIMENSIONS).agg(
        *sum_columns(*COUNTERS)
    )
    return unpivot_dimensions(
        aggregated.withColumns({name: zero_if_null(name) for name in COUNTERS}),
        DIMENSIONS,
    )


def stream_daily_report(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update `daily_report`, handling arbitrarily late events and sends and receives in any order."""
    output_dir = resolve_output_dir(spark, target)
    feed = stream_table(spark, location, "feed_actions", files_per_batch)
    messages = stream_table(spark, location, "message_actions", files_per_batch)
    feed_counts = with_action_counts(prepare_events(feed)).select(
        "event_date", *DIMENSIONS, "views", "likes"
    )
    running_totals = RunningTotalsTable(
        spark, f"{output_dir}/daily_report_sums", REPORT_KEY
    )
    table = report_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(running_totals.add(_report_deltas(batch_df), batch_id))

    deltas = _message_deltas(messages).unionByName(
        feed_counts, allowMissingColumns=True
    )
    run_stream(
        deltas.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        "daily_report",
        every,
    )
    return table.read()
