"""Parallel readers for Spark SQL and JDBC query results."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources.inputs import read_table

LOG_TABLE_NAMES = ("feed_actions", "message_actions")
_LOG_PLACEHOLDER = re.compile(rf"\{{({'|'.join(LOG_TABLE_NAMES)})\}}")


def query_logs(spark: SparkSession, location: str, query: str) -> DataFrame:
    """Run Spark SQL over the logs at `location`, referenced in the query as {feed_actions} and {message_actions}."""
    logs = {
        name: read_table(spark, location, name)
        for name in set(_LOG_PLACEHOLDER.findall(query))
    }
    if not logs:
        return spark.sql(query)
    escaped_query = _LOG_PLACEHOLDER.sub(
        r"\1", query.replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(escaped_query, **logs)


def query_database(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a query on a JDBC database and fetch the result over parallel connections.

    Each connection reads one range of `partition_column`, an integer, date or timestamp column of the result.
    Its bounds are queried first and only set the partition stride: out-of-range rows and nulls are still read.
    `options`, such as the user and fetch size, are passed to the JDBC source.
    """
    statement = _LOG_PLACEHOLDER.sub(r"\1", query)

    def read_jdbc(subquery: str, **partition_options: object) -> DataFrame:
        reader = spark.read.format("jdbc").options(**(options or {}))
        return reader.options(
            url=url, dbtable=f"({subquery}) query_result", **partition_options
        ).load()

    bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM ({statement}) q"
    lower_bound, upper_bound = (
        read_jdbc(bounds_query)
        .selectExpr("CAST(lowest AS STRING)", "CAST(highest AS STRING)")
        .first()
    )
    if lower_bound is None:
        return read_jdbc(statement)
    return read_jdbc(
        statement,
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
    )
