"""Ingestion jobs for raw event logs, tab-separated exports and warehouse queries."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedgauge.functions.calendar import DateRange, to_epoch_seconds, timestamp_literal
from feedgauge.operators import exports, quality
from feedgauge.operators.events import prepare_events, filter_date_range
from feedgauge.runtime import checkpoint, run_concurrently, resolve_output_dir
from feedgauge.sources import warehouse
from feedgauge.sources.inputs import check_schema, read_table, table_path
from feedgauge.sources.schemas import FEED_LINE_SCHEMA, INPUT_SCHEMAS
from feedgauge.sources.tables import PartitionedTable

LOG_TABLES = {"feed": "feed_actions", "messages": "message_actions"}
LINE_KEY = ("export_id", "line_no")
USER_TOTALS_QUERY = """
SELECT user_id, SUM(viewed) AS views, SUM(liked) AS likes, SUM(sent) AS messages_sent
FROM (
    SELECT user_id,
           CASE WHEN action = 'view' THEN 1 ELSE 0 END AS viewed,
           CASE WHEN action = 'like' THEN 1 ELSE 0 END AS liked,
           0 AS sent
    FROM {feed_actions}
    UNION ALL
    SELECT user_id, 0 AS viewed, 0 AS liked, 1 AS sent FROM {message_actions}
) events
WHERE user_id IS NOT NULL
GROUP BY user_id
"""


def _load_log(
    spark: SparkSession, location: str, dates: DateRange, folder: str, log_name: str
) -> DataFrame:
    table_name = LOG_TABLES[log_name]
    events = filter_date_range(read_table(spark, location, table_name), dates).select(
        INPUT_SCHEMAS[table_name].names
    )

    def overwrite_partitions(df: DataFrame, path: str) -> DataFrame:
        table = PartitionedTable(spark, path, df.schema, large=True)
        table.replace_partitions(df)
        return filter_date_range(table.read(), dates)

    valid_events, rejected_events = run_concurrently(
        spark,
        partial(
            overwrite_partitions, prepare_events(events), table_path(folder, table_name)
        ),
        partial(
            overwrite_partitions,
            quality.get_rejected_events(events),
            f"{folder}/rejected_{table_name}",
        ),
    )
    return quality.build_load_audit(valid_events, rejected_events).select(
        lit(log_name).alias("log_name"), "*"
    )


def event_logs_load(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = DateRange(),
    target: str | None = None,
) -> DataFrame:
    """Validate both raw logs, write them partitioned by event date, and count valid, rejected, duplicate and late rows.

    Rows missing a user ID or timestamp go to `rejected_<log>` with a rejection reason. Other jobs can use `target` as
    their `location` to benefit from partition pruning. Nothing is written if a column is missing or has the wrong
    type. If `dates` is given, only events in that range are reloaded.
    """
    output_dir = resolve_output_dir(spark, target)
    if output_dir.rstrip("/") == location.rstrip("/"):
        raise ValueError("the target must not be the folder of the raw logs")
    for table_name in LOG_TABLES.values():
        check_schema(spark, location, table_name)
    audits = run_concurrently(
        spark,
        *[
            partial(_load_log, spark, location, dates, output_dir, log_name)
            for log_name in LOG_TABLES
        ],
    )
    return reduce(DataFrame.unionByName, audits)


def feed_exports_ingest(
    spark: SparkSession,
    location: str,
    *,
    exported_since: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Parse the feed exports, append valid lines to the `exported_feed` table as typed rows, and return that table.

    Invalid lines and unreadable exports go to `quarantined_feed` with a rejection reason. Previously ingested lines
    are skipped, so runs may cover the same exports. Set `exported_since` to avoid rereading older exports.
    """
    output_dir = resolve_output_dir(spark, target)
    feed_exports = read_table(spark, location, "log_exports").filter(
        col("log_name") == "feed"
    )
    if exported_since is not None:
        feed_exports = feed_exports.filter(
            col("exported_at") >= timestamp_literal(to_epoch_seconds(exported_since))
        )
    parsed = checkpoint(exports.parse_exports(feed_exports, FEED_LINE_SCHEMA))
    valid_lines = exports.good_lines(parsed)
    quarantined_lines = exports.get_quarantined_lines(parsed)
    table = PartitionedTable(
        spark, f"{output_dir}/exported_feed", valid_lines.schema, large=True
    )
    quarantine = PartitionedTable(
        spark,
        f"{output_dir}/quarantined_feed",
        quarantined_lines.schema,
        ["export_date"],
        large=True,
    )
    run_concurrently(
        spark,
        partial(table.append_new, valid_lines, LINE_KEY),
        partial(quarantine.append_new, quarantined_lines, LINE_KEY),
    )
    return table.read().drop("event_date")


def export_type_inference(spark: SparkSession, location: str) -> DataFrame:
    """Infer the column types of each export. Useful for exports that arrive without a schema."""
    return exports.infer_types(read_table(spark, location, "log_exports"))


def warehouse_query_read(
    spark: SparkSession,
    location: str,
    *,
    query: str = USER_TOTALS_QUERY,
    partition_column: str = "user_id",
    partitions: int | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a SQL query against the logs. The default query returns each user's views, likes and sent messages.

    The query references the logs as {feed_actions} and {message_actions}. If `location` is a JDBC URL, the query is
    pushed down to the database and read in parallel by `partition_column`; otherwise Spark runs it on the stored logs.
    """
    if location.startswith("jdbc:"):
        return warehouse.query_database(
            spark, location, query, partition_column, partitions, jdbc_options
        )
    return warehouse.query_logs(spark, location, query)
