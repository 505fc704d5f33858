"""Formatting helpers for timezone-naive timestamps (TIMESTAMP_NTZ) that represent UTC.

`date_format` converts these through the session time zone, which shifts values that fall in a daylight saving
gap. Casting to string avoids this.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, translate

SECONDS_PER_HOUR = 3600


def _format_to_seconds(timestamp: Column) -> Column:
    return substring_index(timestamp.cast("string"), ".", 1)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format the timestamp as ISO 8601, e.g. 2026-03-02T07:05:09."""
    return translate(_format_to_seconds(timestamp), " ", "T")


def time_key(timestamp: Column) -> Column:
    """Format the timestamp as a compact key, e.g. 20260302_070509."""
    return translate(_format_to_seconds(timestamp), " -:", "_")


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal in UTC."""
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")
