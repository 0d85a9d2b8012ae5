"""Parse the archived CSV logs of earlier publishing runs.

A record consists of an entity, a published code and a value. A file's header line determines its
layout, and one regex per layout extracts the records from the whole file. This assigns record
positions without a sort or a shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from panelmend.functions.codes import PUBLISHED_SUFFIX
from panelmend.functions.parsing import moment_of

# imputed_values_YEAR_dd_MM_yyyy_HH_mm_ss.csv
_FILE_NAME_PATTERN = (
    r"\Aimputed_values_(\d{4})_(\d\d)_(\d\d)_(\d{4})_(\d\d)_(\d\d)_(\d\d)\.csv\z"
)
_INTEGER_PATTERN = r"\A(-?\d{1,18})(?:\.0)?\z"

_FIELD_PATTERN = r"[^,\n]*"
_ENTITY_PATTERN = r"[^,\n]+"
_CODE_PATTERN = _FIELD_PATTERN + PUBLISHED_SUFFIX

# Makes ^ and $ match on each line, with line feed as the only line terminator.
_MULTILINE_FLAGS = "(?md)"


class _Layout(NamedTuple):
    header: str
    record: str
    lines: int
    # Indexes of the entity, code and value after splitting a record on commas and newlines.
    places: tuple[int, int, int]


_PLAIN_LAYOUT = _Layout(
    '""',
    rf"{_MULTILINE_FLAGS}^{_ENTITY_PATTERN},{_CODE_PATTERN},{_FIELD_PATTERN}$",
    1,
    (0, 1, 2),
)
_INDEXED_LAYOUT = _Layout(
    ",0,1,2",
    rf"{_MULTILINE_FLAGS}^{_FIELD_PATTERN},{_ENTITY_PATTERN},{_CODE_PATTERN},{_FIELD_PATTERN}$",
    1,
    (1, 2, 3),
)
_STACKED_LAYOUT = _Layout(
    ",0",
    rf"{_MULTILINE_FLAGS}^0,{_ENTITY_PATTERN}\n1,{_CODE_PATTERN}\n2,{_FIELD_PATTERN}$",
    3,
    (1, 3, 5),
)


def parse_records(log_files_df: DataFrame) -> DataFrame:
    """Parse the records of all validly named files, each with its ``position`` in its file."""
    matches = _switch_on_layout(
        lambda layout: regexp_extract_all("text", lit(layout.record), 0)
    )
    entity, code, value = [_get_field(field_index) for field_index in range(3)]
    digits = regexp_extract(value, _INTEGER_PATTERN, 1)
    return (
        _prepare_log_files(log_files_df)
        .where("run_at IS NOT NULL")
        .select("path", "run_at", "kpi_year", "header", posexplode(matches))
        .withColumn("fields", split(replace("col", lit("\n"), lit(",")), ","))
        .select(
            "path",
            col("pos").alias("position"),
            "run_at",
            entity.alias("doncode"),
            "kpi_year",
            code.alias("kpi_code"),
            nullif(digits, lit("")).cast("bigint").alias("value"),
        )
    )


def find_parse_errors(log_files_df: DataFrame) -> DataFrame:
    """Report the input that ``parse_records`` ignores, as ``skipped_file`` or ``broken_line``."""
    files_df = _prepare_log_files(log_files_df)
    skipped_files_df = files_df.where("run_at IS NULL").selectExpr(
        "path", "'skipped_file' AS problem"
    )
    malformed_lines_df = (
        files_df.where("run_at IS NOT NULL")
        .select("path", posexplode(split(_switch_on_layout(_blank_parsed_lines), "\n")))
        .where("col != ''")
        .selectExpr(
            "path", "'broken_line' AS problem", "pos + 1 AS line_number", "col AS line"
        )
    )
    return malformed_lines_df.unionByName(skipped_files_df, allowMissingColumns=True)


def _prepare_log_files(log_files_df: DataFrame) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    file_name = when(file_name.rlike(_FILE_NAME_PATTERN), file_name)
    return log_files_df.select(
        "path",
        regexp_replace(file_name, _FILE_NAME_PATTERN, "$4-$3-$2T$5:$6:$7").alias(
            "run_at"
        ),
        regexp_extract(file_name, _FILE_NAME_PATTERN, 1).cast("int").alias("kpi_year"),
        replace("content", lit("\r\n"), lit("\n")).alias("text"),
    ).withColumns(
        {"run_at": moment_of("run_at"), "header": substring_index("text", "\n", 1)}
    )


def _blank_parsed_lines(layout: _Layout) -> Column:
    """Blank out a file's records and headers, preserving the line numbers of the other lines."""
    without_records = regexp_replace("text", layout.record, "\n" * (layout.lines - 1))
    return regexp_replace(without_records, f"{_MULTILINE_FLAGS}^{layout.header}$", "")


def _get_field(field_index: int) -> Column:
    return get(
        "fields", _switch_on_layout(lambda layout: lit(layout.places[field_index]))
    )


def _switch_on_layout(build_expression: Callable[[_Layout], Column]) -> Column:
    header = col("header")
    return (
        when(header == _INDEXED_LAYOUT.header, build_expression(_INDEXED_LAYOUT))
        .when(header == _STACKED_LAYOUT.header, build_expression(_STACKED_LAYOUT))
        .otherwise(build_expression(_PLAIN_LAYOUT))
    )
