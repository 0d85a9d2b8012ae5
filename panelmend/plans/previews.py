"""Jobs that preview the effects of a release without publishing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmend.operators import changes, release
from panelmend.policy import DEFAULT_POLICY, RELEASE_YEAR, Policy
from panelmend.reports import accuracy, totals
from panelmend.service.calls import SECONDS_PER_REQUEST
from panelmend.sources.tables import OVERRIDES, PUBLISHED, VALUES, Inputs


def diff_published(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Dry run: return each corrected release cell with its published value and ``change`` type."""
    compared_df = _compare_with_published(Inputs(spark, data_dir, policy), year)
    return compared_df.withColumn("change", changes.change_kind()).drop("kpi_year")


def change_report(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each changed cell's new and published values, their delta and the prior-year value."""
    return _describe_release_changes(Inputs(spark, data_dir, policy), year)


def material_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "KPI_ClimateHeat_CPD",
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the change report for one measure, excluding changes between blank and zero."""
    return _describe_release_changes(
        Inputs(spark, data_dir, policy), year, measure
    ).where(changes.is_material())


def total_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the release's absolute and percentage impact on each measure's published total."""
    inputs = Inputs(spark, data_dir, policy)
    panel = inputs.panel()
    corrected_df = release.build_corrected_release(panel, inputs.read(OVERRIDES), year)
    return changes.impact_on_totals(
        corrected_df, inputs.read(PUBLISHED), panel.indicators, year
    )


def publish_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    seconds_per_cell: float = SECONDS_PER_REQUEST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate how many cells a release would send and the minutes needed at the given rate."""
    return changes.estimate_send_time(
        _compare_with_published(Inputs(spark, data_dir, policy), year), seconds_per_cell
    )


def stale_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find published cells with the right value but wrong source tag, such as confirmed estimates.

    A release compares values only, so it never resends these cells.
    """
    inputs = Inputs(spark, data_dir, policy)
    panel = changes.join_published(inputs.panel(), inputs.read(PUBLISHED), year)
    return changes.find_mistagged_cells(
        release.build_corrected_release(panel, inputs.read(OVERRIDES), year)
    )


def orphaned_published(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find published values of retired codes or removed entities; no release updates or clears them."""
    inputs = Inputs(spark, data_dir, policy)
    return changes.find_orphaned_cells(inputs.panel(), inputs.read(PUBLISHED), year)


def override_report(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a year's overrides with the values they replaced; unmatched ones affect no cell."""
    inputs = Inputs(spark, data_dir, policy)
    overrides_df = inputs.read(OVERRIDES).where(col("kpi_year") == year)
    return release.compute_override_effects(
        release.prepare(inputs.panel(), [year]), overrides_df
    )


def stale_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overrides that may be obsolete because the entity has since saved a value."""
    inputs = Inputs(spark, data_dir)
    return release.find_superseded_overrides(
        inputs.read(VALUES), inputs.read(OVERRIDES)
    )


def top_imputed_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    places: int = 10,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each measure's largest imputed values, to prioritize follow-up before a release."""
    return totals.get_largest_imputations(
        Inputs(spark, data_dir, policy).panel(), year, places
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    per_stratum: int = 20,
    seed: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Draw a reproducible sample of imputed cells for manual review, stratified by zone and family."""
    return accuracy.sample_imputed_cells(
        Inputs(spark, data_dir, policy).panel(), year, per_stratum, seed
    )


def _compare_with_published(inputs: Inputs, year: int) -> DataFrame:
    return changes.compare_corrected(
        inputs.panel(), inputs.read(OVERRIDES), inputs.read(PUBLISHED), year
    )


def _describe_release_changes(
    inputs: Inputs, year: int, measure_filter: str | None = None
) -> DataFrame:
    panel = changes.join_published_and_previous(
        inputs.panel(), inputs.read(PUBLISHED), year
    )
    measures = [
        measure
        for measure in panel.indicators.measures
        if measure_filter in (None, measure)
    ]
    corrected_df = release.build_corrected_release(
        panel, inputs.read(OVERRIDES), year, measures
    )
    return changes.describe_changes(corrected_df).drop("kpi_year", "source", "method")
