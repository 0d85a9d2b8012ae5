"""Time series lags and aggregates without window functions.

Each cell stores its full series in two columns: ``series``, an array with one element per loaded
year, and ``slot``, the index of the cell's own year. Imputation is then row-level arithmetic, with
no sort or shuffle. An element is null if the year has no text and NaN if the text is not numeric;
these functions treat both as null.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    get,
    lit,
    shiftright,
    sort_array,
    try_divide,
    when,
)


def lag_number(lag: int) -> Column:
    """Return the value ``lag`` years before the row's year, or null if that year is not loaded."""
    return expr(f"nanvl(get(series, slot - {lag:d}), NULL)")


def history(num_years: int, within: Column | None = None) -> list[Column]:
    """Return the values for the preceding ``num_years`` years, oldest first.

    ``within`` sets a per-row lookback limit in years; older values are returned as null.
    """
    lags = range(num_years, 0, -1)
    if within is None:
        return [lag_number(lag) for lag in lags]
    return [when(within >= lag, lag_number(lag)) for lag in lags]


def loaded_numbers(loaded_years: range) -> list[Column]:
    """Return the values for all loaded years, oldest first, regardless of the row's year."""
    return [expr(f"nanvl(series[{index}], NULL)") for index in range(len(loaded_years))]


def count_non_null(values: Sequence[Column]) -> Column:
    """Count the non-null values."""
    return reduce(add, [value.isNotNull().cast("int") for value in values])


def mean_non_null(values: Sequence[Column]) -> Column:
    """Return the mean of the non-null values, summed in a fixed order for determinism."""
    zero = lit(0.0)
    total = reduce(add, [coalesce(value, zero) for value in values])
    return try_divide(total, count_non_null(values))


def last_non_null(values: Sequence[Column]) -> Column:
    """Return the last non-null value."""
    return coalesce(*reversed(values))


def median_non_null(values: Sequence[Column]) -> Column:
    """Return the exact median of the non-null values."""
    nulls_last = sort_array(array(*values), asc=False)
    count = count_non_null(values)
    middle = [get(nulls_last, shiftright(rank, 1)) for rank in (count - 1, count)]
    return (middle[0] + middle[1]) / 2


def nullify_non_positive(values: Sequence[Column]) -> list[Column]:
    """Replace zero and negative values with null."""
    return [when(value > 0, value) for value in values]
