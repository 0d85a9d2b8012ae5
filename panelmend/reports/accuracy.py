"""Imputation accuracy reports, measured against reported values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    min_by,
    rint,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.functions.draws import poisson_from_uniform, hash_uniform
from panelmend.functions.figures import symmetric_relative_error, truncate_value
from panelmend.functions.frames import with_computed_columns
from panelmend.functions.series import history, last_non_null, mean_non_null
from panelmend.operators.cells import resolve_typed_cells
from panelmend.operators.impute import CARRY_FORWARD, MEAN, was_filled
from panelmend.operators.indicators import Indicators
from panelmend.operators.medians import summarize_with_median
from panelmend.operators.panel import Panel
from panelmend.operators.published import (
    deduplicate_published,
    filter_published_measures,
)
from panelmend.operators.release import SOURCE_IMPUTED, prepare
from panelmend.session import materialize

# Multiples of this step below 1 sum exactly, in any order, over billions of rows.
_ROUNDING_STEP = 2.0**-20


def build_backtest_predictions(panel: Panel, years: range) -> DataFrame:
    """Return the mean and carry-forward predictions for each reported cell that has a history."""
    prior_values = history(panel.policy.lookback)
    cells = panel.registered().cells(years)
    return cells.where(
        isnotnull("number") & last_non_null(prior_values).isNotNull()
    ).select(
        *CELL_KEY,
        col("number").alias("actual"),
        mean_non_null(prior_values).alias(MEAN),
        last_non_null(prior_values).alias(CARRY_FORWARD),
    )


def backtest(panel: Panel, years: range) -> DataFrame:
    """Compute the mean and median backtest prediction errors per year, measure and method."""
    group_keys = ["kpi_year", "kpi_code", "method"]
    predicted = col("predicted")
    actual = col("actual")
    errors = (
        materialize(build_backtest_predictions(panel, years).drop("doncode"))
        .unpivot(
            ["kpi_year", "kpi_code", "actual"],
            [MEAN, CARRY_FORWARD],
            "method",
            "predicted",
        )
        .withColumn("rel_error", symmetric_relative_error(predicted, actual))
    )
    return summarize_with_median(
        errors,
        group_keys,
        "rel_error",
        "median_rel_error",
        count("*").alias("cases"),
        avg(F.abs(predicted - actual)).alias("mean_abs_error"),
        avg("rel_error").alias("mean_rel_error"),
    )


def bootstrap_error_difference(
    panel: Panel, years: range, num_resamples: int, seed: int
) -> DataFrame:
    """Compute mean-imputation error minus carry-forward error per measure, with a 95% interval.

    Uses the Poisson bootstrap: each resample gives each row an independent Poisson(1) weight.
    Tasks pre-aggregate their own rows, so only the partial sums per resample are shuffled.
    """
    actual = col("actual")
    error_diff = symmetric_relative_error(col(MEAN), actual) - symmetric_relative_error(
        col(CARRY_FORWARD), actual
    )
    # Split into coarse and fine components that each sum exactly, so reruns give identical results.
    coarse = rint(error_diff / _ROUNDING_STEP) * _ROUNDING_STEP
    components = {
        "coarse": coarse,
        "fine": rint((error_diff - coarse) / _ROUNDING_STEP**2) * _ROUNDING_STEP**2,
    }
    cases = with_computed_columns(
        build_backtest_predictions(panel, years),
        components | {"id": xxhash64(lit(seed), *CELL_KEY)},
    )
    # Resample 0 is the original sample.
    weight = when(col("resample") == 0, 1).otherwise(
        poisson_from_uniform(col("chance"))
    )
    resample_means = (
        cases.withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("chance", hash_uniform("id", "resample"))
        .withColumn("times", weight)
        .groupBy("kpi_code", "resample")
        .agg(
            expr("sum(times) AS cases"),
            expr(
                "try_divide(sum(times * coarse) + sum(times * fine), sum(times)) AS gap"
            ),
        )
    )
    interval = expr("percentile(gap, array(0.025, 0.975)) FILTER (WHERE resample > 0)")
    return resample_means.groupBy("kpi_code").agg(
        min_by("cases", "resample").alias("cases"),
        min_by("gap", "resample").alias("mean_difference"),
        interval[0].alias("low"),
        interval[1].alias("high"),
    )


def compare_estimates_to_reports(
    values: DataFrame, published: DataFrame, indicators: Indicators
) -> DataFrame:
    """Compare published estimates with the values reported later, per year and measure."""
    estimates = (
        deduplicate_published(
            filter_published_measures(published, indicators.measures).where(
                "value IS NOT NULL"
            )
        )
        .where(col("source") == SOURCE_IMPUTED)
        .selectExpr(*CELL_KEY, "value AS estimate")
    )
    reported_cells = (
        resolve_typed_cells(values, indicators.measures)
        .where("number IS NOT NULL")
        .select(*CELL_KEY, truncate_value(col("number")).alias("reported"))
    )
    return (
        estimates.join(reported_cells, CELL_KEY)
        .groupBy("kpi_year", "kpi_code")
        .agg(
            count("*").alias("cells"),
            F.sum("estimate").alias("estimated_total"),
            F.sum("reported").alias("reported_total"),
            expr("sum(abs(estimate - reported)) AS abs_error"),
            expr("count_if(estimate > reported) AS too_high"),
            expr("count_if(estimate < reported) AS too_low"),
        )
    )


def sample_imputed_cells(
    panel: Panel, year: int, rows_per_stratum: int, seed: int
) -> DataFrame:
    """Draw a random sample of imputed cells, stratified by zone and family, with sample weights."""
    imputed_cells = (
        prepare(panel.registered(), [year])
        .where(was_filled())
        .select(struct("zone", "family").alias("stratum"), *SERIES_KEY, "value")
    )
    # Spark applies the per-stratum limit within each task before shuffling for this window.
    sample_window = Window.partitionBy("stratum").orderBy(
        hash_uniform(lit(seed), *SERIES_KEY), *SERIES_KEY
    )
    ranked_cells = imputed_cells.withColumn("slot", row_number().over(sample_window))
    stratum_sizes = imputed_cells.groupBy("stratum").agg(
        count("*").alias("stratum_cells")
    )
    weight = col("stratum_cells") / least("stratum_cells", lit(rows_per_stratum))
    return (
        ranked_cells.where(col("slot") <= rows_per_stratum)
        .join(stratum_sizes, "stratum")
        .select(
            "stratum.*",
            "slot",
            *SERIES_KEY,
            "value",
            "stratum_cells",
            weight.alias("weight"),
        )
    )
