"""Jobs that validate and profile the input data."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.policy import DEFAULT_POLICY, RELEASE_YEAR, Policy
from panelmend.reports import profiles, quality
from panelmend.sinks.table import get_output_table
from panelmend.sources.tables import (
    CATALOG,
    OVERRIDES,
    PANEL_TABLES,
    REGISTRY,
    VALUES,
    Inputs,
)


def validate_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Quarantine saves with an unknown entity, an unknown code or an unparseable value.

    Writes the ``checked_values`` table in a single pass, partitioned into ``outcome=valid`` and
    ``outcome=quarantine``. Returns the quarantined saves, each with its rejection reason.
    """
    inputs = Inputs(spark, data_dir, policy).checked(*PANEL_TABLES)
    tables = map(inputs.read, (VALUES, REGISTRY, CATALOG))
    validated = quality.validate_saves(*tables, inputs.indicators())
    written = get_output_table(spark, out, "checked_values", ["outcome"]).replace(
        validated.selectExpr(
            "*", "IF(reason IS NULL, 'valid', 'quarantine') AS outcome"
        )
    )
    return written.where("outcome = 'quarantine'").drop("saved_at", "outcome")


def numeric_column_check(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report whether each code's values are all numeric, and its most common unparseable value."""
    inputs = Inputs(spark, data_dir, policy)
    return quality.count_unparseable_values(
        inputs.read(VALUES), inputs.indicators(), policy.window(year)
    )


def cell_conflicts(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find cells with conflicting values, where keeping the first save may hide a correction."""
    inputs = Inputs(spark, data_dir, policy)
    return quality.find_conflicting_cells(inputs.read(VALUES), inputs.indicators())


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered reporters, registered entities that never report, and duplicate names."""
    inputs = Inputs(spark, data_dir)
    return quality.find_registry_issues(inputs.read(VALUES), inputs.read(REGISTRY))


def breakdown_consistency(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1
) -> DataFrame:
    """Find reported totals that differ from the sum of their breakdowns beyond ``tolerance``."""
    inputs = Inputs(spark, data_dir)
    return quality.find_inconsistent_breakdowns(
        inputs.read(VALUES), inputs.read(CATALOG), tolerance
    )


def suspicious_values(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    factor: float = quality.SUSPICIOUS_FACTOR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find reported outliers relative to each entity's history, the usual reason for overrides."""
    inputs = Inputs(spark, data_dir, policy)
    values = inputs.read(VALUES)
    overrides = inputs.read(OVERRIDES)
    return quality.find_outliers(
        values, overrides, inputs.indicators(), policy.window(year), factor
    )


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute approximate quantiles per measure and year as a baseline for plausibility checks."""
    inputs = Inputs(spark, data_dir, policy)
    return profiles.estimate_value_quantiles(inputs.read(VALUES), inputs.indicators())


def approx_distinct_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entities reporting each code, per year and cumulatively."""
    return profiles.estimate_distinct_reporters(Inputs(spark, data_dir).read(VALUES))


def heavy_resubmitters(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find (entity, code) pairs with an excessive share of saves, such as from a runaway feed."""
    return profiles.find_heavy_hitters(Inputs(spark, data_dir).read(VALUES), min_share)
