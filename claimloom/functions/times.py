"""Validation and conversion of creation timestamps, which arrive as unreliable epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# 2100-01-01T00:00:00Z. Anything later is a typo or a timestamp in milliseconds.
LATEST_EPOCH_SECOND = 4_102_444_800


def _in_range(created_utc: Column) -> Column:
    return created_utc.between(1, LATEST_EPOCH_SECOND)


def is_plausible_time(created_utc: Column, ingest_ts: Column) -> Column:
    """Check that the timestamp is in range and not after ingestion. Never returns null."""
    not_after_ingest = ingest_ts.isNull() | (created_utc <= F.unix_seconds(ingest_ts))
    return created_utc.isNotNull() & _in_range(created_utc) & not_after_ingest


def utc_date(created_utc: Column) -> Column:
    """Return the UTC date regardless of the session time zone, or null if out of range."""
    epoch_day = F.floor(created_utc / SECONDS_PER_DAY).try_cast("int")
    return F.when(_in_range(created_utc), F.date_from_unix_date(epoch_day))
