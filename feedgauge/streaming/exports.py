"""Streaming ingestion of message exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.operators import exports
from feedgauge.runtime import checkpoint, run_concurrently, resolve_output_dir
from feedgauge.sources.inputs import stream_table
from feedgauge.sources.schemas import MESSAGE_LINE_SCHEMA
from feedgauge.streaming.run import BatchTable, run_stream


def stream_message_exports(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append valid lines from message exports to `exported_messages` and return a summary of line counts per export.

    Invalid lines and unreadable exports are written to `quarantined_messages` with the reason. The summary is
    stored in `message_export_account`.
    """
    output_dir = resolve_output_dir(spark, target)
    raw_exports = stream_table(spark, location, "log_exports", files_per_batch).filter(
        col("log_name") == "messages"
    )
    parsed = exports.parse_exports(raw_exports, MESSAGE_LINE_SCHEMA)
    messages_table = BatchTable(
        spark,
        f"{output_dir}/exported_messages",
        exports.good_lines(parsed).schema,
        by_date=True,
    )
    quarantine_table = BatchTable(
        spark,
        f"{output_dir}/quarantined_messages",
        exports.get_quarantined_lines(parsed).schema,
    )
    summary_table = BatchTable(
        spark,
        f"{output_dir}/message_export_account",
        exports.summarize_exports(parsed).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = checkpoint(batch_df)
        run_concurrently(
            spark,
            partial(messages_table.write, exports.good_lines(lines), batch_id),
            partial(
                quarantine_table.write, exports.get_quarantined_lines(lines), batch_id
            ),
            partial(summary_table.write, exports.summarize_exports(lines), batch_id),
        )

    run_stream(
        parsed.writeStream.foreachBatch(write_batch),
        output_dir,
        "message_exports",
        every,
    )
    return summary_table.read().drop("batch_id")
