"""Jobs that aggregate a release into totals and explain changes in those totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelmend.policy import (
    DEFAULT_POLICY,
    FIRST_RELEASED_YEAR,
    RELEASE_YEAR,
    SETTLED_YEAR,
    Policy,
    span,
)
from panelmend.reports import totals
from panelmend.sources.tables import Inputs


def indicator_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each measure's headline total, including imputed values for non-reporters."""
    return totals.summarize_release(Inputs(spark, data_dir, policy).panel(), year)


def before_after_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each measure's total before and after imputation, for ``year`` and the prior year."""
    return totals.compare_totals_before_after(
        Inputs(spark, data_dir, policy).panel(), year
    )


def lookback_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    longest: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Show how coverage and totals vary with the length of the imputation lookback window."""
    return totals.compute_totals_by_lookback(
        Inputs(spark, data_dir, policy).panel(), year, longest
    )


def indicator_gates(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SETTLED_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Show which measures the unattended job imputes and how many ineligible cells it fills."""
    return totals.compute_gate_effects(
        Inputs(spark, data_dir, policy).panel(), policy.long_window(year)
    )


def network_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_RELEASED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the public time series: totals by country, zone and overall, with the imputed share."""
    return totals.compute_totals_by_region(
        Inputs(spark, data_dir, policy).panel(), span(first_year, year)
    )


def trend_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_RELEASED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Decompose each year-over-year change into like-for-like change and entity entries and exits.

    Computed both from reported values alone and with imputation, which should reduce the exits.
    """
    return totals.decompose_yearly_change(
        Inputs(spark, data_dir, policy).panel(), span(first_year, year)
    )


def release_vintages(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replay twelve monthly refreshes to show how totals converge as reports replace estimates.

    A year's data is collected the following year; each refresh uses the values saved by month end.
    """
    cutoffs = [
        date(year + 1 + month // 12, month % 12 + 1, 1) for month in range(1, 13)
    ]
    return totals.compute_totals_by_vintage(
        Inputs(spark, data_dir, policy).panel(), year, cutoffs
    )
