import math
import struct

import pytest
import xxhash
from pyspark.sql.functions import col, concat_ws

from feedgauge.functions.calendar import (
    SECONDS_PER_QUARTER_HOUR,
    bucket_start,
    format_time_of_day,
    utc_date,
)
from feedgauge.functions.distributions import normal_sf, student_t_two_sided_p_value
from feedgauge.functions.hashing import user_bucket
from feedgauge.functions.messages import format_alert, format_digest
from feedgauge.functions.numbers import interpolated_quantile, rounded_percent
from feedgauge.sources.inputs import parameter_table
from tests.support import parse_utc


def evaluate(spark, expression, **columns):
    """Evaluate a Column expression over the given column values and return the results as a list."""
    rows = [
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    ]
    return [row[0] for row in parameter_table(spark, rows).select(expression).collect()]


@pytest.mark.parametrize("buckets", [50, 7])
def test_user_bucket_matches_unsigned_xxh64(spark, buckets):
    user_ids = [-(2**63), -1, 0, 2**63 - 1, *range(5_000_000_000, 5_000_000_060)]
    expected = [
        xxhash.xxh64_intdigest(struct.pack("<q", user_id)) % buckets
        for user_id in user_ids
    ]
    assert evaluate(spark, user_bucket("id", buckets), id=user_ids) == expected


def test_student_t_p_values_match_closed_forms_including_extreme_tails(spark):
    values = [0.0, 1e-9, 0.5, -1.0, 7.0, 1e6]
    p_values_one_dof = evaluate(
        spark, student_t_two_sided_p_value("t", "df"), t=values, df=[1.0] * 6
    )
    assert p_values_one_dof == pytest.approx(
        [2 * math.atan2(1, abs(t)) / math.pi for t in values], rel=1e-10, abs=0
    )
    p_values_large_dof = evaluate(
        spark, student_t_two_sided_p_value("t", "df"), t=values, df=[1e9] * 6
    )
    assert p_values_large_dof == pytest.approx(
        [math.erfc(abs(t) / math.sqrt(2)) for t in values], rel=1e-5, abs=0
    )


def test_normal_sf_preserves_tail_precision(spark):
    values = [-1.0, 0.0, 1.96, 30.0, 1e9]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in values]
    assert evaluate(spark, normal_sf("z"), z=values) == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_percentages_round_half_to_even(spark):
    percent = rounded_percent(col("part"), col("whole"))
    assert evaluate(spark, percent, part=[45, 47, 1], whole=[200, 200, 0]) == [
        22,
        24,
        None,
    ]


def test_quantile_interpolates_short_arrays(spark):
    quantile = interpolated_quantile(col("values"), 0.25)
    assert evaluate(spark, quantile, values=[[11.0, 12.0, 13.0], [5.0], []]) == [
        11.5,
        5.0,
        None,
    ]


def test_bucket_start_floors_pre_epoch_timestamps(spark):
    start = bucket_start("time", SECONDS_PER_QUARTER_HOUR)
    label = concat_ws(" ", utc_date(start).cast("string"), format_time_of_day(start))
    assert evaluate(spark, label, time=[parse_utc("1969-12-31 23:59:59.5")]) == [
        "1969-12-31 23:45"
    ]


def test_digest_text(spark):
    day = parse_utc("2024-08-03").date()
    texts = evaluate(
        spark,
        format_digest("day", "dau", "views", "likes"),
        day=[day] * 2,
        dau=[7] * 2,
        views=[2000, 0],
        likes=[421, 1],
    )
    assert (
        texts[0]
        == "Метрики за 03.08.2024:\n\n-DAU: 7\n-Просмотры: 2000\n-Лайки: 421\n-CTR: 21.0%"
    )
    assert texts[1].endswith("-CTR: n/a")


def test_alert_text_rounds_half_to_even(spark):
    text = format_alert("metric", "value", "deviation")
    assert evaluate(
        spark,
        text,
        metric=["ctr"] * 2,
        value=[0.125, 0.155],
        deviation=[1 - 799 / 800, None],
    ) == [
        "Метрика ctr\nТекущее значение 0.12\nОтклонение от предыдущего 0.12%.",
        "Метрика ctr\nТекущее значение 0.16\nОтклонение от предыдущего n/a.",
    ]
