"""Date parsing and UTC timestamp conversions.

Timestamps are ``timestamp_ntz`` values interpreted as UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankstrata.functions.text import full_match_or_null

# Date formats used in source files and in silver.
SOURCE_DATE_FORMAT = "M/d/yyyy"
SILVER_DATE_FORMAT = "MM/dd/yyyy"

# Spark's parser alone would also accept "001/5/2020" and signed years.
_SOURCE_DATE_PATTERN = r"\d{1,2}/\d{1,2}/(?!0000)\d{4}"
_EPOCH = datetime(1970, 1, 1)


def parse_day(column: str) -> Column:
    """Parse a month-first date string such as ``1/5/2020``; return null for other formats or invalid dates."""
    return F.try_to_date(
        full_match_or_null(F.col(column), _SOURCE_DATE_PATTERN), SOURCE_DATE_FORMAT
    )


def normalize_date(column: str) -> Column:
    """Format a source date as a zero-padded string such as ``01/05/2020``; return null if parsing fails."""
    return F.date_format(parse_day(column), SILVER_DATE_FORMAT)


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime | None) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal, or null for None."""
    return F.lit(dt and to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def epoch_micros(column: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the Unix epoch."""
    # timestamp_diff would convert through the session time zone and shift timestamps in a daylight saving gap.
    elapsed = (
        F.col(column) if isinstance(column, str) else column
    ) - timestamp_ntz_literal(_EPOCH)
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))


def ntz_to_timestamp(column: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware ``timestamp``, as file times and watermarks require."""
    return F.timestamp_micros(epoch_micros(column))


def timestamp_to_ntz(column: Column | str) -> Column:
    """Convert a timezone-aware ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of ``ntz_to_timestamp``."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(
        timedelta(microseconds=1)
    ) * F.unix_micros(column)
