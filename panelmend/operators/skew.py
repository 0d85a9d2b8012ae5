"""Skew-aware joins and window functions.

``HotKeys.find`` detects keys with too many rows for one task. Their rows are salted for joins, or
range-partitioned into slices for window functions, while all other keys are processed as usual.
The choice of hot keys affects only how the work is distributed, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelmend.functions.frames import is_in_numbers
from panelmend.session import materialize

# Session config key for the minimum row count of a hot key.
HOT_ROWS_SETTING = "spark.panelmend.hotKeyRows"
_DEFAULT_HOT_ROWS = 10_000

# The sampling fraction is chosen so that a key at the threshold yields about this many rows.
_MIN_HOT_KEY_SAMPLES = 100

# A hot key must also fill at least a quarter of an average shuffle partition, which limits the
# number of hot keys to this many per partition.
_HOT_KEYS_PER_PARTITION = 4

_SALT = "_salt"
_SLICE = "_slice"

# Slice ID for groups that are not split.
_UNSLICED = -1


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent ``keys`` values, and the number of salts or slices (``ways``)."""

    keys: Sequence[str]
    hashes: Sequence[int]
    ways: int

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample of ``rows``; this scans the key columns once."""
        conf = rows.sparkSession.conf
        min_hot_rows = int(conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        min_samples = min(_MIN_HOT_KEY_SAMPLES, min_hot_rows)
        max_hot_keys = _HOT_KEYS_PER_PARTITION * num_partitions
        # The rollup adds a grand total row with a null hash.
        counts = dict(
            rows.select(xxhash64(*keys).alias("hash"))
            .sample(min_samples / min_hot_rows, seed=0)
            .rollup("hash")
            .count()
            .orderBy(desc("count"))
            .take(max_hot_keys + 1)
        )
        threshold = max(min_samples, counts.pop(None, 0) / max_hot_keys)
        return cls(
            keys,
            [key for key, count in counts.items() if count >= threshold],
            num_partitions,
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str,
        spread_by: str,
        distinct: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to a ``lookup`` with few rows per key; ``how`` is ``inner`` or ``left``.

        Hot-key rows are salted by the ``spread_by`` column, and their lookup rows are replicated
        for every salt. Duplicate rows get the same salt, so ``distinct`` needs no extra shuffle.
        """
        join_keys = list(self.keys)
        if self.hashes:
            num_salts = when(self.is_hot(), self.ways).otherwise(1)
            rows = rows.withColumn(_SALT, pmod(F.hash(spread_by), num_salts))
            lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
            join_keys.append(_SALT)
        joined = rows.join(lookup, join_keys, how)
        return (joined.distinct() if distinct else joined).drop(_SALT)

    def in_order(self, rows: DataFrame, order_by: Sequence[str]) -> "OrderedGroups":
        """Prepare ``rows`` for window functions partitioned by key and sorted by ``order_by``.

        The key and ordering columns must be non-null and together uniquely identify each row.
        """
        unsliced = rows.withColumn(_SLICE, lit(_UNSLICED))
        if not self.hashes:
            return OrderedGroups(unsliced, self.keys, order_by, sliced=False)
        # Materialize so that every downstream use sees the same slice boundaries.
        sliced = materialize(
            rows.where(self.is_hot())
            .repartitionByRange(self.ways, *self.keys, *order_by)
            .withColumn(_SLICE, spark_partition_id())
        )
        combined = unsliced.where(~self.is_hot()).unionByName(sliced)
        return OrderedGroups(combined, self.keys, order_by, sliced=True)

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return is_in_numbers(f"xxhash64({', '.join(self.keys)})", self.hashes)


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups that may be range-partitioned into slices.

    Each function is evaluated within a slice, then combined with aggregates of the other slices.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous non-null ``value`` in the group, like ``lag`` ignoring nulls."""
        return self._with_nearest(name, value, asc, max_by)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next non-null ``value`` in the group, like ``lead`` ignoring nulls."""
        return self._with_nearest(name, value, desc, min_by)

    def with_position(
        self, name: str, counted: Column | None = None
    ) -> "OrderedGroups":
        """Add an inclusive running count of the group's rows, or of those matching ``counted``."""
        count = F.count("*") if counted is None else count_if(counted)
        window = (
            self._slices()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = self.rows.withColumn(name, count.over(window))
        if self.sliced:
            rows = self._carry_in(rows, count, F.sum("edge"), asc)
            rows = rows.withColumn(name, col(name) + coalesce("carried", lit(0)))
        return replace(self, rows=rows.drop("carried"))

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows; subsequent window functions see only those that match."""
        return replace(self, rows=self.rows.where(condition))

    def result(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return self.rows.drop(_SLICE)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE)

    def _with_nearest(
        self, name: str, value: Column, direction: Callable, boundary_agg: Callable
    ) -> "OrderedGroups":
        window = self._slices().orderBy(*map(direction, self.order))
        nearest = last(value, ignorenulls=True)
        rows = self.rows.withColumn(
            name, nearest.over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        if self.sliced:
            boundary_value = boundary_agg(
                value, when(value.isNotNull(), struct(*self.order))
            )
            rows = self._carry_in(
                rows, boundary_value, last("edge", ignorenulls=True), direction
            )
            rows = rows.withColumn(name, coalesce(name, "carried"))
        return replace(self, rows=rows.drop("carried"))

    def _carry_in(
        self, rows: DataFrame, slice_agg: Column, merge_agg: Column, direction: Callable
    ) -> DataFrame:
        """Add ``carried``: ``merge_agg`` over the ``slice_agg`` results of all preceding slices."""
        window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE))
        prefix_agg = merge_agg.over(window.rowsBetween(Window.unboundedPreceding, -1))
        slice_prefixes = (
            self.rows.where(col(_SLICE) != _UNSLICED)
            .groupBy(*self.keys, _SLICE)
            .agg(slice_agg.alias("edge"))
            .select(*self.keys, _SLICE, prefix_agg.alias("carried"))
        )
        # Safe to broadcast: at most one row per hot key plus one per slice, at any input size.
        return rows.join(broadcast(slice_prefixes), [*self.keys, _SLICE], "left")


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``max_rows``; otherwise let Spark decide."""
    return broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows
