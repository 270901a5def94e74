"""Strict parsers for exported text fields. Spark's casts would also accept padding, plus signs and partial dates."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, TimestampType

NULL_MARKERS = ("", "\\N")
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def text_or_null(field: Column) -> Column:
    """Convert empty strings and null markers to null."""
    return when(~field.isin(*NULL_MARKERS), field)


def is_decimal(text: Column) -> Column:
    """Check whether the text consists of digits with an optional minus sign and an optional fractional part."""
    return _is_full_match(text, r"-?[0-9]+(\.[0-9]+)?")


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign, returning null if malformed or out of range for `data_type`."""
    return when(_is_full_match(text, "-?[0-9]+"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp as UTC, returning null if invalid."""
    utc_text = concat(text, lit("Z"))
    return when(
        _is_full_match(text, _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"),
        utc_text.try_cast("timestamp"),
    )


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse the text as one of the event log column types, returning null for invalid values."""
    match data_type:
        case StringType():
            return text
        case IntegerType() | LongType():
            return parse_integer(text, data_type)
        case TimestampType():
            return parse_timestamp(text)
    raise TypeError(f"exports cannot hold {data_type.simpleString()}")
