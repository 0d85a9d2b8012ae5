"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def parse_utc_timestamp(text: str) -> Column:
    """Parse an ISO date or datetime as a timestamp literal, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return lit(parsed.replace(tzinfo=parsed.tzinfo or timezone.utc))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC as ``yyyyMMdd_HHmmss``, which sorts chronologically."""
    return translate(substring(to_utc_ntz(timestamp).cast("string"), 1, 19), " -:", "_")


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned period."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
