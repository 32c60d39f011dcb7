"""Date and ``timestamp_ntz`` expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    month,
    regexp_extract,
    substring_index,
    trunc,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_PADDED_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def leading_date(text: Column) -> Column:
    """Parse the first whitespace-delimited token as a date, or return null if invalid.

    Zero-padding of the month and day is optional.
    """
    return _extract_date(
        text, rf"\A{_WHITESPACE_PATTERN}*+({_DATE_PATTERN})(?:{_WHITESPACE_PATTERN}|\z)"
    )


def whole_text_date(text: Column) -> Column:
    """Parse the entire string as a date, or return null if invalid.

    The date may be followed by a space or ``T`` and a valid time, which is discarded.
    """
    return _extract_date(text, rf"\A *+({_DATE_PATTERN})(?:[ T]{_TIME_PATTERN})? *+\z")


def strict_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as ``timestamp_ntz``, or return null if invalid."""
    return when(
        text.rlike(rf"\A{_PADDED_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_date(timestamp: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return timestamp.cast("date").cast("string")


def month_start(timestamp: Column) -> Column:
    """Truncate to the first day of the month, which is a cheaper grouping key than a string."""
    return trunc(timestamp.cast("date"), "month")


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return substring_index(format_date(timestamp), "-", 2)


def month_index(date: Column) -> Column:
    """Return an index that increases by one for each calendar month."""
    return year(date) * 12 + month(date)


def epoch() -> Column:
    """Return the Unix epoch as ``timestamp_ntz``."""
    return lit("1970-01-01").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed difference ``end - start`` in seconds for ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a ``timestamp_ntz`` value."""
    return floor(
        floor(seconds_between(epoch(), timestamp)).cast("bigint") / bucket_seconds
    )


def _extract_date(text: Column, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast("date")
