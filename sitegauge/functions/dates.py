"""Helpers for source-format dates: timezone-naive ``yyyy-MM-dd`` strings with an optional ``HH:mm:ss``.

All functions use ``timestamp_ntz`` and ``date``, so results are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_REGEX = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Month label for rows with a null date.
MISSING_MONTH_LABEL = "NaT"


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp; return null if it is null, empty or malformed."""
    # Spark's cast also accepts padding, short fields, time zones and year 0, so validate the format first.
    # For 10-byte strings, checking two dashes and a final digit is enough, at a third of the cost of a regex.
    is_date_format = (
        (F.instr(text, "-") == 5)
        & (F.substring(text, 8, 1) == "-")
        & F.substring(text, 10, 1).between("0", "9")
    )
    has_valid_format = F.when(F.octet_length(text) == 10, is_date_format).otherwise(
        text.rlike(DATETIME_REGEX)
    )
    return F.when(has_valid_format & (text >= "0001"), text.try_cast("timestamp_ntz"))


def is_malformed(text: Column) -> Column:
    """Return whether ``text`` is non-empty and not a valid date; null for null input."""
    return (text != "") & parse_time(text).isNull()


def reject_malformed(text: Column, column_name: str) -> Column:
    """Fail the job with the column name and value if ``text`` is malformed; otherwise return null."""
    error_message = F.concat(F.lit(f"Malformed date in {column_name}: "), text)
    return F.when(is_malformed(text), F.raise_error(error_message))


def parse_time_strict(text: Column, column_name: str) -> Column:
    """Like :func:`parse_time`, but malformed text fails the job."""
    return F.coalesce(parse_time(text), reject_malformed(text, column_name))


def time_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal that is constant across actions."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, ignoring daylight saving time."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``, floored: -1 hour gives -1 and 47 hours gives 1."""
    return F.floor(elapsed_micros(start, end) / 86_400_000_000)


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(month: Column) -> Column:
    """Format a date as ``yyyy-MM``, or ``NaT`` if it is null."""
    return F.coalesce(
        F.substring(month.cast("string"), 1, 7), F.lit(MISSING_MONTH_LABEL)
    )


def add_days(timestamp: Column, days: Column) -> Column:
    """Add ``days`` calendar days to the date of ``timestamp``."""
    return F.date_add(timestamp.cast("date"), days.cast("int"))


def format_date(date: Column) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return date.cast("date").cast("string")


def format_time(timestamp: Column) -> Column:
    """Format a timestamp in the source format: whole seconds, with the time omitted at midnight."""
    return F.replace(F.substring(timestamp.cast("string"), 1, 19), F.lit(" 00:00:00"))


def to_source_format(text: Column, pattern: str) -> Column:
    """Convert ``text`` matching the Spark datetime ``pattern`` to the source format; leave other text unchanged."""
    matches_pattern = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(
        matches_pattern, format_time(F.to_timestamp_ntz(text, F.lit(pattern)))
    ).otherwise(text)
