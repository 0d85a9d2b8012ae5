"""Parse raw values as text, numbers or timestamps.

A single string column holds numbers, flags, dates and comments. Spark's casts are too permissive
for this (``12d``, ``NaN``, ``2021``), so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, trim, when

# At or above this magnitude, doubles cannot reliably distinguish adjacent values.
MAGNITUDE_LIMIT = 1e15

# Possessive quantifiers keep matching linear-time on very long runs of digits.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def has_text(value: Column | str) -> Column:
    """Return a filter condition that excludes null, empty and space-only values."""
    return trim(value) != ""


def number_of(value: Column | str) -> Column:
    """Parse a trimmed value as a double, mapping ``true``/``false`` to 1/0; null if invalid."""
    text = trim(value)
    number = text.try_cast("double")
    return (
        when(
            text.rlike(_DECIMAL_PATTERN), when(F.abs(number) < MAGNITUDE_LIMIT, number)
        )
        .when(text.rlike(r"(?i)\Atrue\z"), 1.0)
        .when(text.rlike(r"(?i)\Afalse\z"), 0.0)
    )


def moment_of(value: Column | str) -> Column:
    """Parse a trimmed ISO date or datetime as a UTC timestamp; null if invalid."""
    text = trim(value)
    suffix = (
        when(text.rlike(_DATE_PATTERN + r"\z"), "T00:00:00Z")
        .when(text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"), "Z")
        .when(text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"Z\z"), "")
    )
    return when(text.contains("-"), concat(text, suffix).try_cast("timestamp"))
