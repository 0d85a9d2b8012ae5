"""Compare a release with the published data.

Change detection compares values only, never source tags. Two nulls are equal; null and 0 are not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from panelmend.functions.codes import CELL_KEY, SERIES_KEY, published_code
from panelmend.functions.figures import delta, percent_change, sum_or_zero
from panelmend.operators.attempts import is_accepted
from panelmend.operators.indicators import Indicators
from panelmend.operators.panel import Panel
from panelmend.operators.published import (
    is_published_measure,
    deduplicate_published,
    get_snapshot,
)
from panelmend.operators.release import build_corrected_release
from panelmend.policy import span


def join_published(panel: Panel, published: DataFrame, year: int) -> Panel:
    """Add the ``published_value`` and ``published_source`` of ``year`` to each panel cell."""
    return panel.carrying(
        get_snapshot(published, panel.indicators.measures, year).drop("kpi_year")
    )


def join_published_and_previous(panel: Panel, published: DataFrame, year: int) -> Panel:
    """Apply ``join_published`` and add the prior year's published value as ``previous_value``."""
    snapshot = get_snapshot(published, panel.indicators.measures, year - 1)
    previous = snapshot.selectExpr(*SERIES_KEY, "published_value AS previous_value")
    return join_published(panel, published, year).carrying(previous)


def compare_to_published(release: DataFrame) -> DataFrame:
    """Select ``value`` and ``published_value`` from a release built with ``join_published``."""
    return release.select(*CELL_KEY, "value", "source", "published_value")


def compare_corrected(
    panel: Panel,
    overrides: DataFrame,
    published: DataFrame,
    year: int,
    forced_entities: DataFrame | None = None,
) -> DataFrame:
    """Return every cell of the corrected release for ``year`` with its ``published_value``."""
    panel = join_published(panel, published, year)
    return compare_to_published(
        build_corrected_release(panel, overrides, year, forced_entities=forced_entities)
    )


def is_changed() -> Column:
    """Return whether a cell's value differs from its published value."""
    return expr("NOT value <=> published_value")


def is_new_zero() -> Column:
    """Return whether a cell changes from null or a non-zero value to 0."""
    return is_changed() & col("value").eqNullSafe(0)


def is_material() -> Column:
    """Return whether a cell differs from its published value when nulls are treated as 0."""
    return expr("coalesce(value, 0) != coalesce(published_value, 0)")


def change_kind() -> Column:
    """Classify a cell's change as ``none``, ``added``, ``blanked`` or ``revised``."""
    return (
        when(~is_changed(), "none")
        .when(isnull("published_value"), "added")
        .when(isnull("value"), "blanked")
        .otherwise("revised")
    )


def with_published_codes(cells: DataFrame) -> DataFrame:
    """Convert ``kpi_code`` to the format used in the published table."""
    return cells.withColumn("kpi_code", published_code())


def get_change_set(comparison: DataFrame) -> DataFrame:
    """Return the changed cells that need to be sent."""
    return with_published_codes(comparison.where(is_changed()))


def public_value(accepted: Column) -> Column:
    """Return a cell's published value after a run: the new value if ``accepted``, else the old."""
    return when(accepted, col("value")).otherwise(col("published_value"))


def apply_send_outcomes(comparison: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each compared cell with its currently published ``value`` and its ``outcome``."""
    responses = outcomes.select(*CELL_KEY, is_accepted().alias("accepted"))
    outcome = (
        when(~is_changed(), "unchanged")
        .when(isnull("accepted"), "withheld")
        .when(col("accepted"), "sent")
        .otherwise("failed")
    )
    current_value = public_value(col("accepted")).alias("value")
    cells = with_published_codes(comparison).join(responses, CELL_KEY, "left")
    return cells.select(*CELL_KEY, current_value, outcome.alias("outcome"))


def describe_changes(release: DataFrame) -> DataFrame:
    """Return the change set with ``method`` and ``delta``.

    ``release`` must be built with ``join_published_and_previous``.
    """
    difference = delta(col("value"), col("published_value")).alias("delta")
    return get_change_set(release).select(
        *CELL_KEY,
        "value",
        "source",
        "method",
        "published_value",
        difference,
        "previous_value"
    )


def find_mistagged_cells(release: DataFrame) -> DataFrame:
    """Return cells whose published value matches but whose published source tag does not.

    ``release`` must be built with ``join_published``.
    """
    mistagged = release.where(
        "value = published_value AND NOT source <=> published_source"
    )
    return mistagged.select(*SERIES_KEY, "value", "source", "published_source")


def find_orphaned_cells(panel: Panel, published: DataFrame, year: int) -> DataFrame:
    """Return the published values for ``year`` that are not in its release, with a ``reason``."""
    cells = deduplicate_published(
        published.where((col("kpi_year") == year) & isnotnull("value"))
    )
    is_measure = is_published_measure(panel.indicators.measures)
    unmatched_codes = cells.where(~is_measure).withColumn("reason", lit("no_measure"))
    unmatched_entities = (
        cells.where(is_measure)
        .join(panel.rows([year], span(year, year), codes=[]), "doncode", "anti")
        .withColumn("reason", lit("not_in_panel"))
    )
    return unmatched_codes.unionByName(unmatched_entities).select(
        *SERIES_KEY, "value", "reason"
    )


def impact_on_totals(
    release: DataFrame, published: DataFrame, indicators: Indicators, year: int
) -> DataFrame:
    """Compare each measure's published total for ``year`` with its total in the release."""
    snapshot = get_snapshot(published, indicators.measures, year)
    combined = release.select("kpi_code", "value").unionByName(
        snapshot, allowMissingColumns=True
    )
    old_total = sum_or_zero("published_value")
    new_total = sum_or_zero("value")
    return indicators.group(combined).agg(
        old_total.alias("published_total"),
        new_total.alias("new_total"),
        (new_total - old_total).alias("change"),
        percent_change(new_total, old_total).alias("percent_change"),
    )


def estimate_send_time(comparison: DataFrame, seconds_per_cell: float) -> DataFrame:
    """Estimate cell counts and minutes to send changes, changes at half speed, and all cells."""
    modes = [
        ("changes", "changed", seconds_per_cell),
        ("changes_slow", "changed", 2 * seconds_per_cell),
        ("everything", "compared", seconds_per_cell),
    ]
    rows = [
        struct(
            lit(mode).alias("mode"),
            col(count_col).alias("cells"),
            lit(float(interval)).alias("seconds_per_cell"),
        )
        for mode, count_col, interval in modes
    ]
    return (
        comparison.agg(
            count_if(is_changed()).alias("changed"), count("*").alias("compared")
        )
        .select(inline(array(*rows)))
        .withColumn("minutes", expr("cells * seconds_per_cell / 60"))
    )
