"""Jobs that evaluate the imputation rule, run alternative estimators or score items for review."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelmend.models import effects, forecast, peers, raking, risk, uncertainty
from panelmend.policy import (
    DEFAULT_POLICY,
    FIRST_COLLECTED_YEAR,
    FIRST_RELEASED_YEAR,
    RELEASE_YEAR,
    Policy,
    span,
)
from panelmend.reports import accuracy
from panelmend.sinks.table import Table, resolve_output_folder
from panelmend.sources.tables import (
    OVERRIDES,
    PANEL_TABLES,
    PUBLISHED,
    REGISTRY,
    VALUES,
    Inputs,
)

log = logging.getLogger(__name__)


def imputation_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_RELEASED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest the trailing mean and carry-forward methods against reported values."""
    return accuracy.backtest(
        Inputs(spark, data_dir, policy).panel(), span(first_year, year)
    )


def bootstrap_method_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_RELEASED_YEAR,
    year: int = RELEASE_YEAR,
    resamples: int = 250,
    seed: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Bootstrap a 95% interval per measure for the mean vs. carry-forward error difference.

    An interval below zero favors the mean; an interval above zero favors carry-forward.
    """
    panel = Inputs(spark, data_dir, policy).panel()
    return accuracy.bootstrap_error_difference(
        panel, span(first_year, year), resamples, seed
    )


def estimates_vs_late_reports(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare published estimates with the values that entities reported later."""
    inputs = Inputs(spark, data_dir, policy)
    values = inputs.read(VALUES)
    published = inputs.read(PUBLISHED)
    return accuracy.compare_estimates_to_reports(values, published, inputs.indicators())


def nearest_donor_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Propose values for gaps without history, using the zone's closest-sized reporter as donor."""
    return peers.find_nearest_donors(Inputs(spark, data_dir, policy).panel(), year)


def two_way_effects_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_COLLECTED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate gaps from entity and year fixed effects, so that estimates follow the trend."""
    panel = Inputs(spark, data_dir, policy).panel()
    return effects.two_way_estimates(panel, span(first_year, year))


def learned_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_COLLECTED_YEAR,
    year: int = RELEASE_YEAR,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict a year's values with a model trained on earlier years, and compare with the rule.

    Predictions are written to the ``forecasts`` table. Error metrics for the model and the standard
    imputation rule are logged and written to the ``scorecard`` table.
    """
    panel = Inputs(spark, data_dir, policy).checked(*PANEL_TABLES).panel()
    output_dir = resolve_output_folder(spark, out, "learned_fill")
    predictions = forecast.forecast(panel, span(first_year, year))
    forecasts = Table(output_dir / "forecasts").replace(predictions)
    metrics = Table(output_dir / "scorecard").replace(
        forecast.evaluate_forecasts(forecasts)
    )
    log.info("mean absolute log error in %d: %s", year, metrics.first().asDict())
    return forecasts


def multiple_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    draws: int = 500,
    seed: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run multiple imputation on eligible gaps and return pooled totals with 95% intervals."""
    return uncertainty.pooled_totals(
        Inputs(spark, data_dir, policy).panel(), year, draws, seed
    )


def nonresponse_raking(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    iterations: int = 20,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute raking weights that match submitters to the registry by zone and response history."""
    inputs = Inputs(spark, data_dir)
    values = inputs.read(VALUES)
    registry = inputs.read(REGISTRY)
    return raking.raked_weights(values, registry, year, iterations, policy)


def nonresponse_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_COLLECTED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each entity's nonresponse probability from earlier years only, to guide follow-up."""
    inputs = Inputs(spark, data_dir)
    years = span(first_year, year)
    return risk.nonresponse_risk(
        inputs.read(VALUES), inputs.read(REGISTRY), years, policy
    )


def override_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_RELEASED_YEAR,
    year: int = RELEASE_YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each newly reported value's override probability, training on past overrides."""
    inputs = Inputs(spark, data_dir, policy)
    return risk.override_risk(
        inputs.panel(), inputs.read(OVERRIDES), span(first_year, year)
    )


def peer_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RELEASE_YEAR,
    groups: int = 6,
    seed: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster entities by size and structure into peer groups for validation and donor pools."""
    inputs = Inputs(spark, data_dir)
    values = inputs.read(VALUES)
    registry = inputs.read(REGISTRY)
    return peers.cluster_peers(
        values, registry, policy.window(year), groups, seed, policy
    )
