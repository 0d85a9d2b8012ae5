"""Deduplication state for a stream, stored in a table rather than on the executors."""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, floor, lit, row_number

from panelmend.folders import Location
from panelmend.functions.frames import is_in_numbers
from panelmend.functions.times import MICROS_PER_HOUR
from panelmend.sinks.table import Table

_WEEK_MICROS = 7 * 24 * MICROS_PER_HOUR

# Partitioning by week would make a multi-year backfill write hundreds of small files.
_WEEKS_PER_QUARTER = 13


@dataclass(frozen=True)
class Ledger:
    """A table with one row per ``id_column`` value, no matter how late a duplicate arrives.

    It is partitioned by quarter of ``time_column`` and sorted by week. A batch reads only the
    partitions its rows fall in, and predicate pushdown lets Parquet skip the other weeks in those.

    Several kinds of rows can share a ledger, so that a single pass over a batch records them all.
    Each value of ``kind_column`` then has its own id space and partitions.
    """

    folder: Location
    id_column: str
    time_column: str
    kind_column: str | None = None

    @property
    def table(self) -> Table:
        """The backing table, which holds the recorded rows with their ``quarter`` and ``week``."""
        return Table(self.folder, self._with_kind("quarter"))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and return the rows that are not yet in the ledger."""
        deduplicated_df = _deduplicate_by_sort(df, self.id_column)
        if not self.table.exists():
            return deduplicated_df
        # Pruning is safe because a duplicate has the same timestamp and kind as its original.
        week_filter = _build_week_filter(
            df, self.time_column, kind_column=self.kind_column
        )
        recorded_df = self.table.read().where(week_filter)
        join_key = self._with_kind(self.id_column)
        return deduplicated_df.join(recorded_df, join_key, "anti").select(df.columns)

    def record(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` to the ledger. Its rows must not have been recorded before."""
        week = _week_index(self.time_column)
        partition_columns = self.table.partition_by
        with_quarter_df = df.withColumn("quarter", floor(week / _WEEKS_PER_QUARTER))
        sorted_df = with_quarter_df.hint(
            "rebalance", *partition_columns
        ).sortWithinPartitions(*partition_columns, week)
        self.table.append(sorted_df.withColumn("week", week), batch)

    def admit(self, df: DataFrame, batch: int) -> DataFrame:
        """Record and return the new rows of ``df``. Replaying ``batch`` returns the same rows."""
        if not self.table.has_taken(batch):
            self.record(self.unseen(df), batch)
        return self.table.last_write().drop("quarter", "week")

    def near(self, df: DataFrame, time_column: str, within_micros: int) -> DataFrame:
        """Return a superset of the recorded rows within ``within_micros`` of any row in ``df``."""
        return _filter_to_time_range(self.table.read(), df, time_column, within_micros)

    def earlier_near(
        self, df: DataFrame, time_column: str, within_micros: int
    ) -> DataFrame:
        """Like ``near``, but exclude the rows recorded by the latest batch."""
        return _filter_to_time_range(
            self.table.before_last_write(), df, time_column, within_micros
        )

    def _with_kind(self, column: str) -> list[str]:
        return [column, self.kind_column] if self.kind_column else [column]


def _deduplicate_by_sort(df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicate rows by sorting, which uses less memory per row than ``distinct``.

    Duplicates within a partition are still dropped before the shuffle.
    """
    window = Window.partitionBy(id_column, *df.drop(id_column).columns).orderBy(
        id_column
    )
    return (
        df.withColumn("_copy", row_number().over(window))
        .where("_copy = 1")
        .drop("_copy")
    )


def _filter_to_time_range(
    recorded_df: DataFrame, df: DataFrame, time_column: str, within_micros: int
) -> DataFrame:
    week_filter = _build_week_filter(
        df, time_column, margin=math.ceil(within_micros / _WEEK_MICROS)
    )
    return recorded_df.where(week_filter).drop("quarter", "week")


def _week_index(time_column: str) -> Column:
    return expr(f"unix_micros({time_column}) div {_WEEK_MICROS}")


def _build_week_filter(
    df: DataFrame, time_column: str, margin: int = 0, kind_column: str | None = None
) -> Column:
    """Build a filter for the weeks in ``df``, per kind if ``kind_column`` is given."""
    kind = col(kind_column) if kind_column else lit("any")
    weeks_by_kind = defaultdict(set)
    for kind_value, week in (
        df.select(kind, _week_index(time_column)).distinct().collect()
    ):
        weeks_by_kind[kind_value].update(range(week - margin, week + margin + 1))
    week_filter = lit(False)
    for kind_value, weeks in weeks_by_kind.items():
        quarters = {week // _WEEKS_PER_QUARTER for week in weeks}
        week_filter |= (
            (kind == kind_value)
            & is_in_numbers("quarter", quarters)
            & is_in_numbers("week", weeks)
        )
    return week_filter
