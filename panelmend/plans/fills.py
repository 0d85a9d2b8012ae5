"""Jobs that impute gaps with the standard rule or one of its variants. Values are not truncated."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.operators import impute, variants
from panelmend.policy import (
    DEFAULT_POLICY,
    FIRST_RELEASED_YEAR,
    RELEASE_YEAR,
    SETTLED_YEAR,
    Policy,
    span,
)
from panelmend.sources.tables import FORCED, Inputs


def impute_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Impute a year's gaps with the standard rule: trailing mean or carry-forward.

    Cells from the lookback years are also returned, unchanged.
    """
    return impute.impute_with_history(Inputs(spark, data_dir, policy).panel(), year)


def fillable_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the gaps eligible for imputation, each with its reason and years of history."""
    gaps = impute.find_eligible_gaps(Inputs(spark, data_dir, policy).panel(), year)
    return gaps.select(*SERIES_KEY, "family", "reason", "history_years")


def fill_lineage(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the lineage of each imputed value: its source rows and their weights."""
    return impute.build_lineage(Inputs(spark, data_dir, policy).panel(), year)


def expiring_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find estimates that become null and drop out of next year's totals unless reported."""
    cells = impute.find_expiring_imputations(
        Inputs(spark, data_dir, policy).panel(), year
    )
    return cells.select(*SERIES_KEY, "nso_don_name", "zone", "filled", "method")


def impute_column_gated(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SETTLED_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run unattended imputation: one eligible gap enables a measure for all entities and years."""
    panel = Inputs(spark, data_dir, policy).panel()
    imputed = variants.impute_with_column_gate(panel, policy.long_window(year))
    return imputed.selectExpr(*CELL_KEY, "number AS original", "filled")


def capped_mean_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SETTLED_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Impute each reach series' first gaps with its all-year mean, ignoring submission flags."""
    return variants.impute_capped_mean(
        Inputs(spark, data_dir, policy).panel(), policy.long_window(year)
    )


def forced_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Impute forced entities in every loaded year, even if they submitted, and others as usual."""
    inputs = Inputs(spark, data_dir, policy)
    return variants.impute_forced(inputs.panel(), inputs.read(FORCED), year)


def chained_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_RELEASED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Use each year's imputations as history for the next, keeping long-term nonrespondents in totals."""
    return variants.impute_chained(
        Inputs(spark, data_dir, policy).panel(), span(first_year, year)
    )
