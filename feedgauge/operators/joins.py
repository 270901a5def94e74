"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    trunc,
    xxhash64,
)

from feedgauge.runtime import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data, which Spark might broadcast based on file size."""
    return rows.hint("merge")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Inner or left join on null-safe key equality and an optional `condition`, keeping one copy of each join key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add `_salt`, with one value per shuffle partition. It is a hash of `spread_by`, so it is stable on retries."""
    return rows.withColumn(
        "_salt",
        pmod(xxhash64(spread_by), get_shuffle_partitions(rows.sparkSession)).cast(
            "int"
        ),
    )


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    condition: Column | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join `rows` to a `summary` with few rows per group, avoiding skew from large groups.

    `max_rows` is a caller-verified upper bound on the summary's row count. If it is small enough, the summary is
    broadcast and `rows` is not shuffled. Otherwise a shuffle hash join is salted on `spread_by`, which distributes a
    hot key across all tasks, and the summary is replicated for each salt value.
    """
    if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, broadcast(summary), keys, how, condition)
    salts = sequence(lit(0), lit(get_shuffle_partitions(rows.sparkSession) - 1))
    salted_summary = summary.withColumn("_salt", explode(salts)).hint("shuffle_hash")
    return join_null_safe(
        add_salt(rows, spread_by), salted_summary, [*keys, "_salt"], how, condition
    ).drop("_salt")


def join_periods(rows: DataFrame, periods: DataFrame, day: str) -> DataFrame:
    """Join each row to every period whose range, `first_day` through `last_day`, contains its `day`.

    Periods are exploded into one row per month they overlap, which turns the range join into an equi-join. Periods
    that are empty or have a null bound match nothing.
    """
    months = sequence(
        trunc("first_day", "month"),
        trunc("last_day", "month"),
        expr("INTERVAL 1 MONTH"),
    )
    periods_by_month = periods.filter(col("first_day") <= col("last_day")).withColumn(
        "_month", explode(months)
    )
    joined = rows.withColumn("_month", trunc(day, "month")).join(
        periods_by_month, "_month"
    )
    in_period = col(day).between(col("first_day"), col("last_day"))
    return joined.filter(in_period).drop("_month", "first_day", "last_day")
