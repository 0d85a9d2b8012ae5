"""Nonresponse and override risk scores for prioritizing analyst review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.functions.frames import with_computed_columns
from panelmend.functions.series import (
    count_non_null,
    history,
    median_non_null,
    nullify_non_positive,
)
from panelmend.models.fitting import fit_logistic, training_columns
from panelmend.operators.panel import Panel
from panelmend.operators.participation import build_participation_history
from panelmend.operators.release import add_overridden_flag
from panelmend.policy import DEFAULT_POLICY, Policy
from panelmend.session import materialize

# Features known before the year at index ``slot``: submission flags for the previous three years,
# whether the entity saved any data in the previous year, and its historical submission rate.
_NONRESPONSE_FEATURES = (
    "submitted[slot - 1]",
    "submitted[slot - 2]",
    "submitted[slot - 3]",
    "active[slot - 1]",
    "size(array_remove(slice(submitted, 1, slot), false)) / slot",
)
_LOOKBACK_YEARS = 3

# Indicators that a value may be overridden. ``ratio`` is the value over its historical median.
_OVERRIDE_FEATURES = (
    "number = 0",
    "number < 0",
    "history_years = 0",
    "ratio > 3",
    "ratio > 10",
    "ratio > 30",
    "ratio < 1 / 3",
    "ratio < 1 / 10",
    "ratio < 1 / 30",
    "history_years > 1 AND (ratio > 30 OR ratio < 1 / 30)",
)


def nonresponse_risk(
    values: DataFrame,
    registry: DataFrame,
    years: range,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each registered entity's probability of not submitting in the last of ``years``.

    The model is trained on the earlier years to predict nonresponse from prior submission history.
    """
    target_idx = len(years) - 1
    if target_idx <= _LOOKBACK_YEARS:
        raise ValueError(
            f"the model needs more than {_LOOKBACK_YEARS} years before the last"
        )
    examples = materialize(
        build_participation_history(values, registry, years, policy)
        .selectExpr("*", "posexplode(submitted) AS (slot, done)")
        .where(col("slot") >= _LOOKBACK_YEARS)
        .select(
            "doncode",
            "slot",
            *training_columns(list(map(expr, _NONRESPONSE_FEATURES)), ~col("done")),
        )
    )
    probability = fit_logistic(examples.where(col("slot") < target_idx))
    return examples.where(col("slot") == target_idx).select(
        "doncode", expr("label = 1 AS missed"), probability.alias("probability")
    )


def override_risk(panel: Panel, overrides: DataFrame, years: range) -> DataFrame:
    """Predict the override probability of each value reported in the last of ``years``.

    The model is trained on the overrides of earlier years. Most features measure how far a value
    deviates from the entity's own history.
    """
    prior_values = nullify_non_positive(history(panel.policy.lookback))
    reported = with_computed_columns(
        panel.registered().cells(years).where("number IS NOT NULL"),
        {
            "ratio": when(
                col("number") > 0, try_divide("number", median_non_null(prior_values))
            ),
            "history_years": count_non_null(prior_values),
        },
    )
    features = [expr(f"({condition}) IS TRUE") for condition in _OVERRIDE_FEATURES]
    examples = materialize(
        add_overridden_flag(reported, overrides).select(
            *CELL_KEY, "number", *training_columns(features, col("overridden"))
        )
    )
    risk = fit_logistic(examples.where(col("kpi_year") < years[-1]))
    return examples.where(col("kpi_year") == years[-1]).select(
        *SERIES_KEY, "number", expr("label = 1 AS overridden"), risk.alias("risk")
    )
