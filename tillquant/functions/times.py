"""Date and time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    month,
    struct,
    timestamp_seconds,
    to_csv,
    unix_micros,
    when,
    year,
)

from tillquant.functions.rounding import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def parse_iso_timestamp(text: Column) -> Column:
    """The instant that text like ``2024-06-19T08:05:09.042Z`` names. Null for other formats and impossible dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def iso_timestamp(timestamp: Column) -> Column:
    """An instant as text like ``2024-06-19T08:05:09.042Z``."""
    # Unlike ``date_format``, ``to_csv`` accepts an explicit time zone.
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))


def tumbling_window_index(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing the timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), window_seconds * MICROS_PER_SECOND)


def window_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing the timestamp."""
    return timestamp_seconds(
        tumbling_window_index(timestamp, window_seconds) * window_seconds
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        tumbling_window_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(date) * 12 + month(date)
