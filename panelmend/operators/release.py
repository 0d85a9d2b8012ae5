"""Build a release from imputed cells: integer values, source tags and analyst overrides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.functions.figures import delta, truncate_value
from panelmend.functions.parsing import number_of
from panelmend.functions.series import history
from panelmend.operators.impute import impute, estimate_from_history
from panelmend.operators.panel import Panel
from panelmend.operators.skew import HotKeys

# Source tags used by the published table for reported and imputed values.
SOURCE_REPORTED = "NSI"
SOURCE_IMPUTED = "I"

# Values of ``method`` for cells that an analyst overrode or forced to be imputed.
METHOD_OVERRIDE = "override"
METHOD_FORCED = "forced"

# Maximum number of buckets to broadcast (two numbers each), regardless of the override count.
_MOST_BUCKETS = 500_000


def prepare(
    panel: Panel, years: Sequence[int], measures: list[str] | None = None
) -> DataFrame:
    """Impute ``years``, optionally for only some ``measures``, and add ``value`` and ``source``."""
    return add_value_and_source(impute(panel, years, measures))


def add_value_and_source(filled_cells: DataFrame) -> DataFrame:
    """Add the publishable ``value`` and its ``source``; cells left null are tagged as imputed."""
    source = when(isnotnull("number"), SOURCE_REPORTED).otherwise(SOURCE_IMPUTED)
    return filled_cells.withColumns(
        {"value": truncate_value(col("filled")), "source": source}
    )


def build_corrected_release(
    panel: Panel,
    overrides: DataFrame,
    year: int,
    measures: list[str] | None = None,
    forced_entities: DataFrame | None = None,
) -> DataFrame:
    """Build the release for ``year`` with its overrides, optionally for only some ``measures``.

    Gaps of registered ``forced_entities`` are imputed first, regardless of submission status. Each
    cell's latest override then sets its value, possibly to null. The source tag is unchanged.
    """
    latest_overrides = _get_latest_overrides(overrides.where(col("kpi_year") == year))
    cells = impute(
        panel.carrying(latest_overrides.drop("kpi_year", "entered_at")),
        [year],
        measures,
    )
    if forced_entities is not None:
        cells = _apply_forced_fills(cells, forced_entities, panel.policy.lookback)
    is_overridden = isnotnull("override_seq")
    updates = {
        "value": when(is_overridden, col("override_value")).otherwise(col("value")),
        "method": when(is_overridden, METHOD_OVERRIDE).otherwise(col("method")),
    }
    return (
        add_value_and_source(cells)
        .withColumns(updates)
        .drop("override_seq", "override_value")
    )


def add_overridden_flag(cells: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add an ``overridden`` column that is true for cells with at least one override."""
    override_flags = overrides.selectExpr(*CELL_KEY, "true AS overridden").distinct()
    return cells.join(override_flags, CELL_KEY, "left").fillna({"overridden": False})


def compute_override_effects(release: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return each override with the value it replaced and whether it still applies."""
    hot_keys = HotKeys.find(overrides, CELL_KEY)
    ordered_overrides = (
        hot_keys.in_order(overrides.select(*CELL_KEY, "seq", "value"), ["seq"])
        .with_previous("before", struct("value"))
        .with_next("next_seq", col("seq"))
        .result()
    )
    release_values = release.select(*CELL_KEY, struct("value").alias("prepared"))
    is_matched = isnotnull("prepared")
    old_value = when(is_matched, coalesce("before", "prepared")["value"])
    return hot_keys.join(
        ordered_overrides, release_values, "left", spread_by="seq"
    ).select(
        "seq",
        *SERIES_KEY,
        is_matched.alias("matched"),
        old_value.alias("old_value"),
        col("value").alias("new_value"),
        when(is_matched, delta(col("value"), old_value)).alias("difference"),
        (is_matched & isnull("next_seq")).alias("in_force"),
    )


def find_superseded_overrides(values: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return each cell's latest override if a parseable number was saved to the cell after it."""
    saves = values.selectExpr(*CELL_KEY, "seq", "value", "saved_at")
    hot_keys = HotKeys.find(saves, CELL_KEY)
    saves = _prefilter_later_saves(saves, overrides)
    # Duplicates of a save would get the same salt, so deduplicate hot-key rows before the join.
    saves = saves.where(~hot_keys.is_hot()).union(
        saves.where(hot_keys.is_hot()).distinct()
    )
    latest = F.max(struct("saved_at", "seq", "number"))
    return (
        hot_keys.join(saves, _get_latest_overrides(overrides), "inner", spread_by="seq")
        .where("saved_at > entered_at")
        .withColumn("number", number_of("value"))
        .where("number IS NOT NULL")
        .groupBy(*CELL_KEY, "override_seq", "override_value")
        .agg(
            count_distinct("seq").alias("later_saves"),
            latest["number"].alias("latest_number"),
            latest["saved_at"].alias("latest_saved_at"),
        )
    )


def _prefilter_later_saves(saves: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return a superset of the saves made after an override of their cell, without shuffling them.

    Each overridden cell hashes to its own bucket, or to a shared one if there are too many. A
    broadcast semi join keeps the saves that are later than the earliest override in their bucket.
    """
    bucket = xxhash64(*SERIES_KEY, col("kpi_year").cast("bigint"))
    if overrides.count() > _MOST_BUCKETS:
        bucket = pmod(bucket, lit(_MOST_BUCKETS))
    buckets = overrides.groupBy(bucket.alias("bucket")).agg(
        F.min("entered_at").alias("earliest")
    )
    join_condition = (bucket == col("bucket")) & expr("saved_at > earliest")
    return saves.join(broadcast(buckets), join_condition, "semi")


def _apply_forced_fills(
    cells: DataFrame, forced_entities: DataFrame, lookback: int
) -> DataFrame:
    forced_flags = forced_entities.selectExpr("doncode", "true AS listed").distinct()
    needs_fill = expr("registered AND listed AND filled IS NULL")
    estimate = when(needs_fill, estimate_from_history(history(lookback)))
    updates = {
        "filled": coalesce("filled", estimate),
        "method": when(estimate.isNotNull(), METHOD_FORCED).otherwise(col("method")),
    }
    return (
        cells.join(forced_flags, "doncode", "left").withColumns(updates).drop("listed")
    )


def _get_latest_overrides(overrides: DataFrame) -> DataFrame:
    return overrides.groupBy(*CELL_KEY).agg(
        F.max("seq").alias("override_seq"),
        max_by("value", "seq").alias("override_value"),
        max_by("entered_at", "seq").alias("entered_at"),
    )
