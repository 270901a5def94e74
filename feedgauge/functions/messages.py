"""Message formatting for digests and alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, date_format, format_string, rint, when

from feedgauge.functions.numbers import safe_divide

# Message templates in the format recipients expect. The digest takes the date, DAU, views, likes and CTR; the alert
# takes the metric, its current value and its deviation from the previous value.
DIGEST_FORMAT = "Метрики за %s:\n\n-DAU: %d\n-Просмотры: %d\n-Лайки: %d\n-CTR: %s"
ALERT_FORMAT = "Метрика %s\nТекущее значение %s\nОтклонение от предыдущего %s."
NULL_PLACEHOLDER = "n/a"


def _format_number(pattern: str, number: Column) -> Column:
    return when(number.isNotNull(), format_string(pattern, number)).otherwise(
        NULL_PLACEHOLDER
    )


def _format_two_decimals(value: Column) -> Column:
    """Round half to even at two decimals. Rounding to ten first keeps floating-point error from breaking ties."""
    return bround(bround(value, 10), 2)


def format_digest(day: str, dau: str, views: str, likes: str) -> Column:
    """Format the daily digest message from one row of KPIs."""
    ctr = _format_number("%.1f%%", rint(safe_divide(col(likes) * 1000, views)) / 10)
    return format_string(
        DIGEST_FORMAT, date_format(day, "dd.MM.yyyy"), dau, views, likes, ctr
    )


def format_alert(metric: str, value: str, deviation: str) -> Column:
    """Format the alert message for one metric. `deviation` is a fraction, e.g. 0.25 for 25%."""
    percent = _format_number("%.2f%%", _format_two_decimals(col(deviation) * 100))
    return format_string(
        ALERT_FORMAT,
        metric,
        _format_number("%.2f", _format_two_decimals(col(value))),
        percent,
    )
