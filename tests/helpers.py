"""Helpers for building small test datasets and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from panelmend.sources.tables import (
    ATTEMPTS,
    CATALOG,
    TABLE_SCHEMAS,
    OVERRIDES,
    PUBLISHED,
    REGISTRY,
    REPLIES,
    VALUES,
)
from panelmend.statements import load_statement

REACH = "KPI_TrainFA_Tot"
GOVERNANCE = "KPI_noLocalUnits"
FINANCE = "KPI_IncomeLC_CHF"
SUBMITTED = "KPI_WasSubmitted"
GOVERNANCE_SUBMITTED = "KPI_NSGS_WasSubmitted"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLE_SCHEMAS[CATALOG]["details"]: pa.struct(
        [(name, pa.string()) for name in ("section", "unit", "parent_code")]
    ),
}


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


NOON = utc(2024, 7, 1, 12)


class InputTableBuilder:
    """Buffers rows for the input tables. Each ``write`` flushes them to one new file per table."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.pending = {table: [] for table in TABLE_SCHEMAS}
        self._last_id = 0
        self._writes = 0

    def add(self, table, *rows):
        self.pending[table].extend(rows)

    def next_id(self):
        self._last_id += 1
        return self._last_id

    def register(self, *entities, zone="North"):
        self.add(
            REGISTRY, *[(entity, f"Guild {entity}", zone, "XAA") for entity in entities]
        )

    def save(self, entity, code, values, last_year=2023, seq=None, at=NOON):
        """Add ``values`` for consecutive years ending in ``last_year``; ``None`` skips a year."""
        for year, value in enumerate(values, start=last_year - len(values) + 1):
            if value is not None:
                self.add(
                    VALUES, (seq or self.next_id(), entity, year, code, str(value), at)
                )

    def publish(self, entity, code, value, year=2023):
        self.add(PUBLISHED, (self.next_id(), entity, year, f"{code}_IP", value, "NSI"))

    def override(self, entity, code, value, year=2023):
        self.add(OVERRIDES, (self.next_id(), entity, year, code, value, NOON, None))

    def reply(
        self, body, endpoint="KpiValue", code=REACH, year=2023, page=1, status=200
    ):
        self.add(
            REPLIES, (self.next_id(), endpoint, code, year, page, NOON, status, body)
        )

    def attempt(self, entity, value, status=200, at=NOON, run=1, code=REACH):
        cell = (entity, 2023, f"{code}_IP")
        self.add(
            ATTEMPTS,
            (self.next_id(), run, at, *cell, value, "I", "analyst", status, "reply"),
        )

    def write(self):
        for table, columns in TABLE_SCHEMAS.items():
            if self.pending[table] or not self._writes:
                schema = pa.schema(
                    [
                        (name, _ARROW_TYPES[data_type])
                        for name, data_type in columns.items()
                    ]
                )
                rows = [
                    dict(zip(columns, row, strict=True)) for row in self.pending[table]
                ]
                folder = self.folder / f"{table}.parquet"
                folder.mkdir(parents=True, exist_ok=True)
                # Write to a hidden file and rename, so a running stream never sees a partial file.
                pq.write_table(pa.Table.from_pylist(rows, schema), folder / "_draft")
                (folder / "_draft").rename(folder / f"{self._writes}.parquet")
                self.pending[table] = []
        self._writes += 1
        return str(self.folder)


@contextmanager
def settings(spark, changed):
    """Override Spark session configs within a ``with`` block and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_statement(name, data_dir):
    """Run the SQL statement ``name`` on a data folder with DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(load_statement(name)).to_arrow_table()


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = _to_arrow(result)
    table = table.select(list(columns) or table.column_names)
    column_values = [_cast_to_utc(column).to_pylist() for column in table.columns]
    return sorted(zip(*column_values), key=_sort_key)


def assert_tables_equal(actual, expected):
    """Assert that columns, types and rows match, comparing floats within a tolerance."""
    actual = _to_arrow(actual)
    assert actual.column_names == expected.column_names
    assert [_cast_to_utc(c).type for c in actual.columns] == [
        _cast_to_utc(c).type for c in expected.columns
    ]
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} should be {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _cast_to_utc(column):
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
