"""A regression-based alternative to the fixed imputation rule."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    when,
)

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.functions.frames import with_computed_columns
from panelmend.functions.series import (
    history,
    mean_non_null,
    median_non_null,
    lag_number,
)
from panelmend.models.fitting import fit_linear, training_columns
from panelmend.operators.impute import estimate_from_history
from panelmend.operators.panel import Panel
from panelmend.policy import REACH, span
from panelmend.reports.quality import SUSPICIOUS_FACTOR
from panelmend.session import materialize, run_concurrently

# Outlier threshold for a value's deviation from its series' level, on the log scale.
_MAX_LOG_DEVIATION = math.log(SUSPICIOUS_FACTOR)

# Huber threshold: examples further than this from their level, in log scale, are downweighted.
_FULL_WEIGHT_MAX_ERROR = 0.5


def forecast(panel: Panel, years: range) -> DataFrame:
    """Predict each series' value for the last of ``years``, alongside the rule-based estimate.

    A series' *level* is the median of its earlier log values, which is robust to unit errors. A
    regression adjusts that level using each earlier year's deviation from it. It is trained on
    every earlier value that has a level, with Huber weights to limit the influence of such errors.
    The reach family is noisier than the others, so it is fitted separately.
    """
    target_year = years[-1]
    is_train = (col("kpi_year") < target_year) & isnotnull("label")
    is_scored = (col("kpi_year") == target_year) & isnotnull("rule_value")
    is_reach = col("family") == REACH
    weight = _FULL_WEIGHT_MAX_ERROR / greatest(
        F.abs("label"), lit(_FULL_WEIGHT_MAX_ERROR)
    )
    examples = materialize(
        _build_examples(panel.registered(), years).where(is_train | is_scored)
    )
    reach_model, other_model = run_concurrently(
        examples.sparkSession,
        lambda: fit_linear(examples.where(is_train & is_reach), weight),
        lambda: fit_linear(examples.where(is_train & ~is_reach), weight),
    )
    predicted = exp(col("level") + when(is_reach, reach_model).otherwise(other_model))
    return examples.where(is_scored).select(
        *SERIES_KEY,
        "rule_value",
        "actual",
        coalesce(predicted, lit(0.0)).alias("predicted"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log errors of the model and the rule.

    Only rows where both the actual value and the rule's estimate are positive are evaluated.
    """
    return forecasts.where("actual > 0 AND rule_value > 0").selectExpr(
        "count(*) AS cases",
        "avg(abs(log1p(predicted) - log1p(actual))) AS model_error",
        "avg(abs(log1p(rule_value) - log1p(actual))) AS rule_error",
    )


def _build_examples(panel: Panel, years: range) -> DataFrame:
    lookback = panel.policy.lookback
    loaded_years = span(min(years[0], years[-1] - lookback), years[-1])
    lags = range(1, len(loaded_years))
    # Zero and negative values have a null logarithm, which excludes them.
    log_lags = {f"log_{lag}": log(lag_number(lag)) for lag in lags}
    level = median_non_null([col(name) for name in log_lags])
    cells = with_computed_columns(
        with_computed_columns(panel.cells(years, loaded_years), log_lags),
        {"level": level},
    )
    return cells.select(
        *CELL_KEY,
        "family",
        "level",
        estimate_from_history(history(lookback)).alias("rule_value"),
        col("number").alias("actual"),
        *training_columns(_build_features(lags), expr("ln(number) - level")),
    )


def _build_features(lags: range) -> list[Column]:
    """Return each inlier's deviation from the level, plus their mean lag to capture the trend."""
    is_inlier = {lag: f"abs(log_{lag} - level) < {_MAX_LOG_DEVIATION}D" for lag in lags}
    deviations = [expr(f"IF({is_inlier[lag]}, log_{lag} - level, 0)") for lag in lags]
    mean_lag = mean_non_null(
        [expr(f"IF({is_inlier[lag]}, {lag}D, NULL)") for lag in lags]
    )
    return [*deviations, coalesce(mean_lag, lit(0.0))]
