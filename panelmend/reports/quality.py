"""Data quality checks that catch issues in the saved values and registry before imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from panelmend.functions.codes import CELL_KEY, is_date_code
from panelmend.functions.frames import with_computed_columns
from panelmend.functions.parsing import has_text, moment_of, number_of
from panelmend.functions.series import (
    history,
    median_non_null,
    lag_number,
    nullify_non_positive,
)
from panelmend.operators.cells import (
    resolve_cells,
    resolve_series,
    filter_non_blank_saves,
    resolve_typed_cells,
)
from panelmend.operators.indicators import Indicators
from panelmend.operators.panel import normalize_registry
from panelmend.operators.release import add_overridden_flag
from panelmend.operators.skew import HotKeys, broadcast_if_small
from panelmend.policy import STATUS

# A value this many times above or below the entity's own history is a likely data entry error.
SUSPICIOUS_FACTOR = 10


def validate_saves(
    values: DataFrame, registry: DataFrame, catalog: DataFrame, indicators: Indicators
) -> DataFrame:
    """Return each save once, with its first rejection ``reason``, or null if it is valid."""
    kpi_code = col("kpi_code")
    status_codes = indicators.of_family(STATUS)
    is_date = kpi_code.isin([code for code in status_codes if is_date_code(code)])
    number = number_of("value")
    content_error = (
        when(kpi_code.isin(indicators.measures), when(number.isNull(), "bad_number"))
        .when(is_date, when(moment_of("value").isNull(), "bad_date"))
        .when(
            kpi_code.isin(status_codes) & ~number.isin(0, 1).eqNullSafe(True),
            "bad_flag",
        )
    )
    reason = (
        when(isnull("doncode"), "no_entity")
        .when(isnull("registered"), "unregistered")
        .when(isnull("listed") & ~kpi_code.isin(indicators.classified), "unknown_code")
        .when(has_text("value"), content_error)
    )
    registered_entities = normalize_registry(registry).select("doncode", "registered")
    catalog_codes = broadcast_if_small(catalog.selectExpr("kpi_code", "true AS listed"))
    return (
        HotKeys.find(values, ["doncode"])
        .join(values, registered_entities, "left", spread_by="seq", distinct=True)
        .join(catalog_codes, "kpi_code", "left")
        .select(*values.columns, reason.alias("reason"))
    )


def count_unparseable_values(
    values: DataFrame, indicators: Indicators, years: range
) -> DataFrame:
    """Count cells that fail numeric parsing per code, and report the most frequent invalid text."""
    text_counts = (
        resolve_cells(values, indicators.classified, years)
        .groupBy("kpi_code", expr("IF(number IS NULL, cell_text, NULL) AS bad_text"))
        .count()
    )
    unparseable_count = expr(
        "coalesce(sum(count) FILTER (WHERE bad_text IS NOT NULL), 0)"
    )
    return indicators.group(text_counts, indicators.classified).agg(
        F.max("family").alias("family"),
        expr("coalesce(sum(count), 0) AS cells"),
        unparseable_count.alias("unreadable"),
        (unparseable_count == 0).alias("converts"),
        expr(
            """min_by(bad_text, struct(-count, bad_text)) FILTER (WHERE bad_text IS NOT NULL)
               AS commonest_bad"""
        ),
    )


def find_conflicting_cells(values: DataFrame, indicators: Indicators) -> DataFrame:
    """Find measure cells that were saved with more than one distinct numeric value."""
    value_stats = (
        filter_non_blank_saves(values, indicators.measures)
        .select(*CELL_KEY, "seq", number_of("value").alias("number"))
        .where("number IS NOT NULL")
        .groupBy(*CELL_KEY, "number")
        .agg(
            count_distinct("seq").alias("saves"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    cell_stats = value_stats.groupBy(*CELL_KEY).agg(
        F.sum("saves").alias("saves"),
        count("*").alias("distinct_numbers"),
        min_by("number", "first_seq").alias("first_number"),
        max_by("number", "last_seq").alias("last_number"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    return cell_stats.where("distinct_numbers > 1")


def find_registry_issues(values: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per entity and registry issue.

    An entity is ``unregistered`` if it is missing from the registry, ``silent`` if it is
    registered but has no non-blank values, and a ``namesake`` if another entity has the same name.
    """
    non_blank_cell = when(has_text("value"), struct("kpi_year", "kpi_code"))
    cell_counts = (
        values.where("doncode IS NOT NULL")
        .groupBy("doncode")
        .agg(count_distinct(non_blank_cell).alias("cells"))
    )
    entities = normalize_registry(registry)
    duplicate_names = (
        entities.groupBy("nso_don_name")
        .agg(expr("count(*) - 1 AS namesakes"))
        .where("namesakes > 0")
    )
    issues = expr("""array(IF(registered IS NULL, 'unregistered', NULL),
                 IF(registered AND cells = 0, 'silent', NULL),
                 IF(namesakes > 0, 'namesake', NULL))""")
    return (
        HotKeys.find(entities, ["nso_don_name"])
        .join(entities, duplicate_names, "left", spread_by="doncode")
        .join(cell_counts, "doncode", "full")
        .fillna({"cells": 0, "namesakes": 0})
        .select("doncode", explode(issues).alias("issue"), "cells", "namesakes")
        .where("issue IS NOT NULL")
    )


def find_inconsistent_breakdowns(
    values: DataFrame, catalog: DataFrame, tolerance: float
) -> DataFrame:
    """Find totals that differ from the sum of their direct breakdowns by more than ``tolerance``.

    A sum below the total is flagged only if every breakdown is reported.
    """
    child_codes = catalog.selectExpr(
        "kpi_code", "details.parent_code AS total_code"
    ).dropna()
    parent_codes = child_codes.groupBy("total_code").agg(count("*").alias("listed"))
    # A code can be both a parent and a child; ``listed`` is non-null only on its parent row.
    parent_codes = parent_codes.withColumn("kpi_code", col("total_code"))
    hierarchy = broadcast_if_small(
        child_codes.unionByName(parent_codes, allowMissingColumns=True)
    )
    breakdown_sums = (
        resolve_typed_cells(values.join(hierarchy, "kpi_code", "semi"))
        .join(hierarchy, "kpi_code")
        .groupBy("doncode", "kpi_year", col("total_code").alias("kpi_code"))
        .agg(
            expr("max(number) FILTER (WHERE listed IS NOT NULL) AS total"),
            expr("sum(number) FILTER (WHERE listed IS NULL) AS breakdown_sum"),
            expr("count(number) FILTER (WHERE listed IS NULL) AS reported_breakdowns"),
            F.max("listed").alias("listed_breakdowns"),
        )
    )
    difference = col("breakdown_sum") - col("total")
    is_complete = col("reported_breakdowns") == col("listed_breakdowns")
    issue = when(difference > tolerance, "over").when(
        is_complete & (difference < -tolerance), "under"
    )
    return breakdown_sums.withColumn("issue", issue).where("issue IS NOT NULL")


def find_outliers(
    values: DataFrame,
    overrides: DataFrame,
    indicators: Indicators,
    years: range,
    factor: float,
) -> DataFrame:
    """Find final-year values more than ``factor`` times above or below the prior years' median."""
    number = col("number")
    baseline = col("baseline")
    direction = when(number > baseline * factor, "high").when(
        baseline > number * factor, "low"
    )
    final_year_cells = (
        resolve_series(values, indicators.measures, years)
        .withColumns({"kpi_year": lit(years[-1]), "slot": lit(len(years) - 1)})
        .withColumn("number", lag_number(0))
        .where("number > 0")
    )
    prior_values = nullify_non_positive(history(len(years) - 1))
    outliers = (
        with_computed_columns(
            final_year_cells, {"baseline": median_non_null(prior_values)}
        )
        .select(*CELL_KEY, number, baseline, (number / baseline).alias("ratio"))
        .withColumn("direction", direction)
        .where("direction IS NOT NULL")
    )
    return add_overridden_flag(outliers, overrides)
