"""Coverage reports: submission status, submission timing and missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    get,
    grouping_id,
    lit,
    month,
    when,
)

from panelmend.functions.codes import is_date_code
from panelmend.functions.frames import typed_literal
from panelmend.functions.series import loaded_numbers
from panelmend.functions.times import to_utc_ntz
from panelmend.operators.cells import resolve_typed_cells
from panelmend.operators.panel import Panel
from panelmend.operators.participation import build_participation_history
from panelmend.policy import DEFAULT_POLICY, STATUS, Policy

# SQL predicate for each status count. Flag values other than 0 and 1 match none of them.
_ANSWER_CONDITIONS = {
    "yes": "IF(is_date, series[slot] IS NOT NULL, number = 1)",
    "no": "NOT is_date AND number = 0",
    "missing": "doncode IS NOT NULL AND series[slot] IS NULL",
}


def count_status_by_year(panel: Panel, years: range) -> DataFrame:
    """Count the ``yes``, ``no`` and ``missing`` panel rows per status code and year."""
    status_codes = panel.indicators.of_family(STATUS)
    is_date = col("kpi_code").isin(
        [code for code in status_codes if is_date_code(code)]
    )
    cells = panel.cells(years, years, status_codes).withColumn("is_date", is_date)
    count_exprs = [
        F.expr(f"count_if({condition})").alias(name)
        for name, condition in _ANSWER_CONDITIONS.items()
    ]
    return panel.indicators.group(cells, status_codes, kpi_year=years).agg(*count_exprs)


def pivot_status_by_year(panel: Panel, years: range) -> DataFrame:
    """Pivot ``count_status_by_year`` on year, listing the submitted and validated flags first."""
    leading_codes = [panel.policy.submitted_flag, panel.policy.validated_flag]
    ordered_codes = list(
        dict.fromkeys(leading_codes + panel.indicators.of_family(STATUS))
    )
    pivot_columns = [
        F.expr(f"max(`{answer}`) FILTER (WHERE kpi_year = {year}) AS {answer}_{year}")
        for answer in _ANSWER_CONDITIONS
        for year in years
    ]
    position = array_position(
        typed_literal(ordered_codes, "array<string>"), col("kpi_code")
    ).cast("int")
    return (
        panel.indicators.group(count_status_by_year(panel, years), ordered_codes)
        .agg(position.alias("position"), *pivot_columns)
        .orderBy("position")
    )


def count_monthly_submissions(
    values: DataFrame, date_codes: Sequence[str], years: range
) -> DataFrame:
    """Count submissions by calendar month, with a running total per code and reporting year."""
    cumulative_window = Window.partitionBy("kpi_code", "kpi_year").orderBy("month")
    return (
        resolve_typed_cells(values, date_codes, years)
        .where("moment IS NOT NULL")
        .groupBy("kpi_code", "kpi_year", month(to_utc_ntz("moment")).alias("month"))
        .agg(count("*").alias("submissions"))
        .withColumn("cumulative", F.sum("submissions").over(cumulative_window))
    )


def compute_completeness(panel: Panel, years: range) -> DataFrame:
    """Compute the reported share of registered entities' cells by zone and family, with subtotals."""
    count_exprs = {
        "expected_cells": count("*"),
        "reported_cells": count("number"),
        "zero_cells": F.expr("count_if(number = 0)"),
    }
    level = get(
        lit(["zone_family", "zone", "family", "all"]), grouping_id().cast("int")
    )
    group_keys = ["kpi_year", "zone", "family"]
    # Grouping sets replicate their input per level, so pre-aggregate at the finest grain.
    return (
        panel.registered()
        .cells(years, years)
        .groupBy(*group_keys)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupingSets(
            [group_keys, ["kpi_year", "zone"], ["kpi_year", "family"], ["kpi_year"]],
            *group_keys,
        )
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in count_exprs])
        .select("kpi_year", "level", "zone", "family", *count_exprs)
        .withColumn("completeness", F.expr("reported_cells / expected_cells"))
    )


def find_nonresponse_streaks(
    values: DataFrame,
    registry: DataFrame,
    years: range,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find each registered entity's streaks of consecutive years without a submission."""
    # Gaps and islands: all missed years in a streak have the same number of prior submissions.
    streak_id = F.expr("size(array_remove(slice(submitted, 1, slot), false))")
    return (
        build_participation_history(values, registry, years, policy)
        .selectExpr("*", "posexplode(submitted) AS (slot, done)")
        .where("NOT done")
        .groupBy("doncode", streak_id.alias("spell"))
        .agg(
            (F.min("slot") + years[0]).alias("first_year"),
            (F.max("slot") + years[0]).alias("last_year"),
            count("*").cast("int").alias("years"),
            (F.max("slot") == len(years) - 1).alias("ongoing"),
            (count("*") > policy.lookback).alias("beyond_lookback"),
            F.expr("CAST(count_if(active[slot]) AS int) AS draft_years"),
        )
        .drop("spell")
    )


def count_reporting_patterns(panel: Panel, year: int) -> DataFrame:
    """Count entities per measure and pattern of reported (1) and missing (0) years."""
    reported_flags = [
        when(number.isNull(), "0").otherwise("1")
        for number in loaded_numbers(panel.policy.window(year))
    ]
    total_entities = F.sum("entities").over(Window.partitionBy("kpi_code"))
    return (
        panel.registered()
        .cells([year])
        .groupBy("kpi_code", concat(*reported_flags).alias("pattern"))
        .agg(
            count("*").alias("entities"),
            F.expr("count_if(NOT submitted) AS unsubmitted"),
        )
        .withColumn("share", col("entities") / total_entities)
    )
