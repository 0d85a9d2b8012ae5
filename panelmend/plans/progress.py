"""Jobs that report on the completeness of data collection."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.policy import (
    DEFAULT_POLICY,
    FIRST_COLLECTED_YEAR,
    RELEASE_YEAR,
    Policy,
    span,
)
from panelmend.reports import coverage
from panelmend.sources.tables import REGISTRY, VALUES, Inputs


def status_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_COLLECTED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count entities with each flag or date set, unset or missing, one row per year and code."""
    return coverage.count_status_by_year(
        Inputs(spark, data_dir, policy).panel(), span(first_year, year)
    )


def status_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the status counts for ``year`` and its lookback window, pivoted by year."""
    panel = Inputs(spark, data_dir, policy).panel()
    return coverage.pivot_status_by_year(panel, policy.window(year))


def submission_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count submissions by month with running totals, to compare reporting speed across years."""
    values_df = Inputs(spark, data_dir).read(VALUES)
    return coverage.count_monthly_submissions(
        values_df, policy.submission_dates, policy.window(year)
    )


def completeness_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_COLLECTED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the share of expected values reported, by year, zone and family, with subtotals."""
    return coverage.compute_completeness(
        Inputs(spark, data_dir, policy).panel(), span(first_year, year)
    )


def nonresponse_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_COLLECTED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find each entity's streaks of years without a submission and flag those too long to impute."""
    inputs = Inputs(spark, data_dir)
    years = span(first_year, year)
    return coverage.find_nonresponse_streaks(
        inputs.read(VALUES), inputs.read(REGISTRY), years, policy
    )


def missingness_patterns(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count reported/missing year patterns per measure, to show the history available for imputation."""
    return coverage.count_reporting_patterns(
        Inputs(spark, data_dir, policy).panel(), year
    )
