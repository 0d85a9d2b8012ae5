"""Jobs that normalize and reshape saved and published values before imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelmend.functions.codes import CELL_KEY
from panelmend.operators import cells, indicators, published, wide
from panelmend.policy import DEFAULT_POLICY, RELEASE_YEAR, SETTLED_YEAR, Policy
from panelmend.sinks.table import get_output_table
from panelmend.sources.tables import (
    CATALOG,
    OVERRIDES,
    PANEL_TABLES,
    PUBLISHED,
    REGISTRY,
    VALUES,
    Inputs,
)


def classify_indicators(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign each indicator the family that determines its imputation; drop unclassified ones."""
    return indicators.classify_catalog(Inputs(spark, data_dir).read(CATALOG), policy)


def resolve_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one typed value per cell: the first non-blank save, even if unparseable."""
    return cells.resolve_cells(Inputs(spark, data_dir).read(VALUES))


def build_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a dense, typed table with one row per entity and year and one column per code.

    Covers ``year`` and its lookback window, and writes the result to the ``panel`` table.
    """
    panel = Inputs(spark, data_dir, policy).checked(*PANEL_TABLES).panel()
    wide_df = wide.pivot_panel(panel, policy.window(year))
    return get_output_table(spark, out, "panel", ["kpi_year"]).replace(wide_df)


def read_published(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = (RELEASE_YEAR, RELEASE_YEAR + 1),
    fallback_year: int = SETTLED_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each year's published snapshot, using ``fallback_year`` for unpublished years."""
    inputs = Inputs(spark, data_dir, policy)
    measures = inputs.indicators().measures
    return published.get_snapshots_with_fallback(
        inputs.read(PUBLISHED), measures, years, fallback_year
    )


def published_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Pivot published values for ``year`` and the prior year; unpublished codes get columns too."""
    inputs = Inputs(spark, data_dir, policy)
    published_df = inputs.read(PUBLISHED)
    measures = inputs.indicators().measures
    return wide.pivot_published(
        published_df,
        inputs.read(REGISTRY),
        measures,
        [year - 1, year],
        policy.measure_layout,
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all saved, published and override values to trace the lineage of any cell."""
    inputs = Inputs(spark, data_dir)
    dfs_by_table = {
        table: inputs.read(table) for table in (VALUES, PUBLISHED, OVERRIDES)
    }
    return cells.union_value_tables(dfs_by_table).select(
        "origin",
        "seq",
        *CELL_KEY,
        "value",
        "source",
        "saved_at",
        "entered_at",
        "reason",
    )
