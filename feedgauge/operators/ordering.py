"""Exact ranks, quantiles, histograms and top-N rows for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    row_number,
    struct,
)

from feedgauge.functions.numbers import sum_columns
from feedgauge.operators.joins import (
    join_group_summary,
    join_null_safe,
    never_broadcast,
    add_salt,
)

RANGES_PER_DOUBLING = 64
_EXPONENT_OFFSET = 1075
_EDGE_TOLERANCE = 1e-9


def _value_range_id(value: str) -> Column:
    """Return the ascending ID of the value's log-scale range. Ranges are about 1% wide and need no data scan."""
    magnitude = (
        f"floor((log2(abs({value})) + {_EXPONENT_OFFSET}) * {RANGES_PER_DOUBLING})"
    )
    return expr(
        f"CASE WHEN {value} > 0 THEN {magnitude} WHEN {value} < 0 THEN -{magnitude} ELSE 0 END"
    )


def add_cumulative_counts(
    value_counts: DataFrame, by: Sequence[str], value: str, counters: Sequence[str]
) -> DataFrame:
    """Add `<counter>_below`, a counter's sum over smaller values, and `<counter>_total`, its sum over the group.

    `value_counts` has one row per group and distinct value. Cumulative sums run in parallel over narrow value ranges.
    Only the range totals are shuffled to one partition per group, to compute each range's offset.
    """
    partitioned = value_counts.withColumn("_range", _value_range_id(value)).repartition(
        *by, "_range"
    )
    group_window = Window.partitionBy(*by)
    range_window = group_window.orderBy("_range")
    value_window = Window.partitionBy(*by, "_range").orderBy(value)
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*sum_columns(*counters))
        .select(
            *by,
            "_range",
            *[
                (F.sum(name).over(range_window) - col(name)).alias(f"_{name}_offset")
                for name in counters
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in counters
            ],
        )
    )
    running_sums = partitioned.withColumns(
        {f"_{name}_so_far": F.sum(name).over(value_window) for name in counters}
    )
    return join_null_safe(
        running_sums, never_broadcast(offsets), [*by, "_range"], "left"
    ).selectExpr(
        *value_counts.columns,
        *[
            f"_{name}_offset + _{name}_so_far - {name} AS {name}_below"
            for name in counters
        ],
        *[f"{name}_total" for name in counters],
    )


def _value_at_rank(rank: str, value: str, counter: str) -> str:
    return (
        f"max(IF({rank} - {counter}_below BETWEEN 0 AND {counter} - 1, {value}, NULL))"
    )


def exact_median(value: str, counter: str) -> Column:
    """Aggregate `add_cumulative_counts` output to the median, averaging the middle two values for an even count."""
    lower = f"({counter}_total - 1) DIV 2"
    upper = f"{counter}_total DIV 2"
    return expr(
        f"({_value_at_rank(lower, value, counter)} + {_value_at_rank(upper, value, counter)}) / 2"
    )


def exact_quantile(value: str, counter: str, p: float) -> Column:
    """Aggregate `add_cumulative_counts` output to the value at zero-based rank floor(p * n), without interpolation."""
    return expr(
        _value_at_rank(
            f"least(floor({counter}_total * {p:.9f}), {counter}_total - 1)",
            value,
            counter,
        )
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    spread_by: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a one-based `row_no`.

    For `n` up to the window group limit threshold (1,000 by default), Spark shuffles only each task's top `n`. Above
    it, groups are salted on `spread_by`, and only the top `n` rows per salt value reach the final ranking.
    """

    def take_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("row_no", row_no).filter(col("row_no") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(add_salt(df, spread_by), "_salt", *by).drop("_salt")
    return take_top_n(df, *by)


def compute_histogram(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    series: Sequence[str] = (),
    bins: int = 50,
    bounds: tuple[float, float] | None = None,
    spread_by: str | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Count non-null values in equal-width bins: `bin_no`, `bin_low`, `bin_high` and `n_values`, including empty bins.

    There is one histogram per `by` and `series`, and those with the same `by` share bin edges. Bins span `bounds` if
    given, otherwise min to max, or one unit if all values are equal. A value on an edge goes to the upper bin, and
    out-of-range values are clamped to the outer bins. `spread_by` names a high-cardinality column for salting large
    groups, and `max_groups` is a known upper bound on the number of `by` groups.
    """
    values = df.dropna(subset=value)
    if bounds is None:
        span = expr(f"coalesce(nullifzero(max({value}) - min({value})), 1) AS _span")
        extents = values.groupBy(*by).agg(F.min(value).alias("_low"), span)
        values = join_group_summary(
            values, extents, by, spread_by or value, max_rows=max_groups
        )
    else:
        values = values.withColumns(
            {"_low": lit(bounds[0]), "_span": lit(bounds[1] - bounds[0])}
        )

    keys = [*by, *series, "_low", "_span"]
    bin_index = f"floor({bins} * ({value} - _low) / _span + {_EDGE_TOLERANCE})"
    return (
        values.groupBy(
            *keys, expr(f"int(greatest(0, least({bin_index}, {bins - 1}))) AS bin_no")
        )
        .count()
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("_counts"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr(
            *by,
            *series,
            "bin_no",
            f"_low + bin_no * _span / {bins} AS bin_low",
            f"_low + (bin_no + 1) * _span / {bins} AS bin_high",
            "coalesce(try_element_at(_counts, bin_no), 0) AS n_values",
        )
    )
