"""Estimate the uncertainty of each total using multiple imputation."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    floor,
    lit,
    log,
    percentile,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from panelmend.functions.codes import SERIES_KEY
from panelmend.functions.draws import hash_uniform
from panelmend.functions.figures import sum_or_zero
from panelmend.functions.frames import typed_literal, with_computed_columns
from panelmend.functions.series import history, median_non_null
from panelmend.operators.impute import impute
from panelmend.operators.indicators import Indicators
from panelmend.operators.panel import Panel
from panelmend.policy import FINANCE, GOVERNANCE, REACH
from panelmend.session import materialize

# Regression predictors, all on the log scale and centered on the measure's typical value.
_PREDICTORS = ("1", "own_level", "other_levels")

# Weak priors, equivalent to a few observations, that regularize a model when few entities report.
_PRIOR_ERRORS = np.array([-0.66, -0.25, 0.25, 0.66])
_PRIOR_OBSERVATIONS = len(_PRIOR_ERRORS)

# Residuals are pooled by family and by whether the series has history. Each pool is reduced to a
# histogram, whose size is bounded by the range of a double, and sampled at evenly spaced quantiles.
_FAMILIES = (REACH, GOVERNANCE, FINANCE)
_ERROR_DIGITS = 2
_ERROR_QUANTILES = 4096

# The standard normal CDF at -1.96, -1, 0, 1 and 1.96.
_POOLED_QUANTILES = (0.025, 0.1587, 0.5, 0.8413, 0.975)


def pooled_totals(panel: Panel, year: int, draws: int, seed: int) -> DataFrame:
    """Return each measure's total over registered entities, with a 95% imputation interval.

    Each measure has one Bayesian regression for series with history and one for those without,
    fitted on all of this year's positive values. It predicts the log value from the series' own
    level and the entity's level in the other measures; the probability of a zero is modeled
    separately. Each draw samples new parameters and an empirical residual for each gap, so unit
    errors occur at the rate they were reported and nothing is clipped.

    The imputed totals are skewed, so they are pooled using quantiles: the median, the central 95%
    interval, and half the width of the central 68% interval as ``std_error``.
    """
    return pool(
        build_cell_features(panel.registered(), year), panel.indicators, draws, seed
    )


def pool(cells: DataFrame, indicators: Indicators, draws: int, seed: int) -> DataFrame:
    """Compute ``pooled_totals`` from ``build_cell_features`` rows, imputing ``eligible`` cells."""
    if draws < 40:
        raise ValueError("a 95% interval needs at least 40 draws")
    cells = materialize(cells)
    posteriors = {
        stats.model: _Posterior(stats) for stats in _sufficient_statistics(cells)
    }
    samples = [posterior.draw(draws, seed) for posterior in posteriors.values()]
    parameters = cells.sparkSession.createDataFrame(
        pa.concat_tables(samples) if samples else [],
        "model string, draw long, zero_chance double, weights array<double>",
    )
    gaps = cells.where("eligible AND typical IS NOT NULL")
    # Safe to broadcast: two models per measure, and the measure count is capped at catalog load.
    draw_totals = (
        with_computed_columns(gaps, {"gap": xxhash64(lit(seed), *SERIES_KEY)})
        .join(broadcast(parameters), "model")
        .groupBy("kpi_code", "draw")
        .agg(
            count("*").alias("cells"),
            F.sum(_sample_value(cells, posteriors)).alias("drawn"),
        )
    )
    quantiles = percentile("drawn", _POOLED_QUANTILES)
    lower_95, lower_68, median, upper_68, upper_95 = (
        sum_or_zero("number") + coalesce(quantiles[i], lit(0.0))
        for i in range(len(_POOLED_QUANTILES))
    )
    return indicators.group(
        draw_totals.unionByName(cells, allowMissingColumns=True)
    ).agg(
        coalesce(F.max("cells"), lit(0)).alias("imputed_cells"),
        sum_or_zero("number").alias("reported_total"),
        sum_or_zero("filled").alias("rule_total"),
        median.alias("pooled_total"),
        ((upper_68 - lower_68) / 2).alias("std_error"),
        lower_95.alias("low"),
        upper_95.alias("high"),
    )


class _Posterior:
    """Posterior distribution of one model's regression weights and probability of a zero."""

    def __init__(self, stats: Row) -> None:
        size = len(_PREDICTORS)
        products = np.nan_to_num(np.array(stats.products, float)).reshape(
            size + 1, size + 1
        )
        # The prior predicts the series' own level, or the entity's other levels without history.
        prior = np.array([0.0, 1.0, 0.0] if stats.has_history else [0.0, 0.0, 1.0])
        moments = products[:size, size] + _PRIOR_OBSERVATIONS * prior
        self._covariance = np.linalg.inv(
            products[:-1, :-1] + _PRIOR_OBSERVATIONS * np.eye(size)
        )
        self.weights = self._covariance @ moments
        self._squares = products[size, size] - self.weights @ moments
        self._squares += _PRIOR_OBSERVATIONS * (prior @ prior + _PRIOR_ERRORS.var())
        self._model = stats.model
        self._zeros = stats.zeros
        self._positives = products[0, 0] + _PRIOR_OBSERVATIONS

    def draw(self, draws: int, seed: int) -> pa.Table:
        rng = np.random.default_rng([seed, zlib.crc32(self._model.encode())])
        sigmas = np.sqrt(self._squares / rng.chisquare(self._positives, (draws, 1)))
        noise = rng.standard_normal((draws, len(self.weights)))
        weights = self.weights + sigmas * (
            noise @ np.linalg.cholesky(self._covariance).T
        )
        return pa.table(
            {
                "model": [self._model] * draws,
                "draw": np.arange(draws),
                "zero_chance": rng.beta(self._zeros + 0.5, self._positives, draws),
                "weights": weights.tolist(),
            }
        )


def build_cell_features(panel: Panel, year: int) -> DataFrame:
    """Return every cell of ``year`` with its model key and predictors."""
    # The log of a zero or negative value is null, which excludes it from the median.
    level = median_non_null([log(number) for number in history(panel.policy.lookback)])
    cells = impute(panel, [year]).withColumn("level", level)
    typical = cells.groupBy("kpi_code").agg(
        expr("avg(coalesce(level, ln(number))) AS typical")
    )
    entity_window = Window.partitionBy("doncode")
    centered_level = expr("level - typical")
    other_levels = try_divide(
        F.sum(centered_level).over(entity_window) - col("own_level"),
        count(centered_level).over(entity_window) - col("has_history").cast("int"),
    )
    # Safe to broadcast: one row per measure, and the measure count is capped at catalog load.
    return (
        cells.join(broadcast(typical), "kpi_code", "left")
        .selectExpr(
            *SERIES_KEY,
            "number",
            "filled",
            "level",
            "typical",
            "reason IS NOT NULL AS eligible",
            "level IS NOT NULL AS has_history",
            "concat(IF(level IS NULL, 'new ', 'known '), kpi_code) AS model",
            "coalesce(level - typical, 0) AS own_level",
            f"2 * array_position(array{_FAMILIES}, family) - IF(level IS NULL, 2, 1) AS pool",
        )
        .withColumn("other_levels", coalesce(other_levels, lit(0.0)))
    )


def _sufficient_statistics(cells: DataFrame) -> list[Row]:
    """Collect the cross products of predictors and outcome, at most two rows per measure."""
    terms = [*_PREDICTORS, "outcome"]
    products = ", ".join(f"sum(usable * {a} * {b})" for a in terms for b in terms)
    return (
        cells.selectExpr(
            "*",
            "ln(number) - typical AS outcome",
            "IF(number > 0, 1D, NULL) AS usable",
        )
        .groupBy("model", "has_history")
        .agg(
            expr(f"array({products}) AS products"),
            expr("count_if(number = 0) AS zeros"),
        )
        .collect()
    )


def _expected_log() -> Column:
    terms = " + ".join(f"weights[{i}] * {name}" for i, name in enumerate(_PREDICTORS))
    return expr(f"typical + {terms}")


def _error_quantiles(
    cells: DataFrame, posteriors: dict[str, _Posterior]
) -> list[float]:
    """Return the log-scale residual quantiles of reported values, concatenated in pool order."""
    fitted = {
        model: posterior.weights.tolist() for model, posterior in posteriors.items()
    }
    weights = try_element_at(
        typed_literal(fitted, "map<string, array<double>>"), "model"
    )
    residual = F.round(log("number") - _expected_log(), _ERROR_DIGITS)
    reported = cells.where("number > 0").withColumn("weights", weights)
    histogram = reported.groupBy("pool", residual).count().collect()
    probs = (np.arange(_ERROR_QUANTILES) + 0.5) / _ERROR_QUANTILES
    quantiles = []
    for pool_id in range(2 * len(_FAMILIES)):
        bins = [row[1:] for row in histogram if row.pool == pool_id]
        residuals, counts = np.array(
            sorted([*bins, *[(prior, 1) for prior in _PRIOR_ERRORS]])
        ).T
        quantiles += residuals[
            np.searchsorted(np.cumsum(counts), probs * counts.sum())
        ].tolist()
    return quantiles


def _sample_value(cells: DataFrame, posteriors: dict[str, _Posterior]) -> Column:
    residuals = typed_literal(_error_quantiles(cells, posteriors), "array<double>")
    quantile_index = floor(hash_uniform("gap", "draw", lit(1)) * _ERROR_QUANTILES)
    value = exp(
        _expected_log() + residuals[col("pool") * _ERROR_QUANTILES + quantile_index]
    )
    return when(hash_uniform("gap", "draw") < col("zero_chance"), 0.0).otherwise(value)
