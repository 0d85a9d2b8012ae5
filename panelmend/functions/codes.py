"""Key columns and indicator code helpers for panel cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    endswith,
    left,
    length,
    lit,
    when,
)

# Identifies one entity's value for one indicator in one year.
CELL_KEY = ["doncode", "kpi_year", "kpi_code"]

# Identifies one entity's time series for one indicator.
SERIES_KEY = ["doncode", "kpi_code"]

# Appended to a measure's code when it is published.
PUBLISHED_SUFFIX = "_IP"


def is_date_code(code: str) -> bool:
    """Return whether ``code`` has date values rather than numbers or flags."""
    return "Date" in code


def published_code(code: Column | str = "kpi_code") -> Column:
    """Return the code under which a measure is published."""
    return concat(code, lit(PUBLISHED_SUFFIX))


def plain_code(code: Column | str = "kpi_code") -> Column:
    """Strip the trailing published suffix, leaving occurrences elsewhere in the code intact."""
    base_code = left(code, length(code) - len(PUBLISHED_SUFFIX))
    return coalesce(when(endswith(code, lit(PUBLISHED_SUFFIX)), base_code), code)


def row_key() -> Column:
    """Build a panel row key: the entity code followed by the year formatted as a float."""
    return concat("doncode", col("kpi_year").cast("string"), lit(".0"))
