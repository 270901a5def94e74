"""UTC dates, weeks and time buckets.

Everything is computed from epoch seconds, which is faster than timezone-aware conversion and independent of the
session time zone.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_QUARTER_HOUR = 15 * SECONDS_PER_MINUTE
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    @classmethod
    def days_before(cls, run_date: date, days: int) -> "DateRange":
        """Return a lookback window of `days` full days, ending the day before `run_date`."""
        return cls(run_date - timedelta(days), run_date - timedelta(1))

    def require_both_ends(self) -> None:
        """Raise `ValueError` if either bound is missing."""
        if self.first is None or self.last is None:
            raise ValueError(f"a first and a last date are needed, not {self}")

    def seconds(self) -> tuple[int | None, int | None]:
        """Return the bounds as epoch seconds, with an exclusive upper bound."""
        return (
            None if self.first is None else to_epoch_seconds(self.first),
            (
                None
                if self.last is None
                else to_epoch_seconds(self.last) + SECONDS_PER_DAY
            ),
        )

    def contains(self, day: str) -> Column:
        """Return a predicate that is true when the date column `day` is within the range."""
        in_range = col(day).isNotNull()
        if self.first is not None:
            in_range &= col(day) >= self.first
        if self.last is not None:
            in_range &= col(day) <= self.last
        return in_range


def to_epoch_seconds(value: date | datetime) -> int:
    """Convert to epoch seconds. Dates are treated as midnight UTC, and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        return (value - date(1970, 1, 1)).days * SECONDS_PER_DAY
    return int((value if value.tzinfo else value.replace(tzinfo=UTC)).timestamp())


def floor_to_monday(day: date) -> date:
    """Return the Monday on or before `day`."""
    return day - timedelta(day.weekday())


def timestamp_literal(epoch_seconds: int) -> Column:
    """Create a timestamp literal from epoch seconds."""
    return timestamp_seconds(lit(epoch_seconds))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp. Interval arithmetic would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("bigint") * 1_000_000)


def bucket_index(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole buckets between the Unix epoch and `ts`."""
    return floor(unix_seconds(ts) / bucket_seconds)


def bucket_start(ts: Column | str, bucket_seconds: int) -> Column:
    """Floor `ts` to a multiple of `bucket_seconds`."""
    return timestamp_seconds(bucket_index(ts, bucket_seconds) * bucket_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_index(ts, SECONDS_PER_DAY).cast("int"))


def utc_day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on `day`."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """Truncate a date column to the Monday of its week."""
    return trunc(day, "week")


def format_time_of_day(ts: Column | str) -> Column:
    """Format the UTC time of day as HH:mm."""
    return format_string(
        "%02d:%02d",
        pmod(bucket_index(ts, SECONDS_PER_HOUR), 24),
        pmod(bucket_index(ts, SECONDS_PER_MINUTE), 60),
    )


def day_label(day: Column | str) -> Column:
    """Format a date as dd.MM for chart axis labels."""
    return date_format(day, "dd.MM")
