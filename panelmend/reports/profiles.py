"""Profile the saved values using sketches, whose size is bounded regardless of group size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from panelmend.functions.codes import SERIES_KEY
from panelmend.functions.frames import is_in_numbers
from panelmend.operators.cells import filter_non_blank_saves, resolve_typed_cells
from panelmend.operators.indicators import Indicators

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def estimate_value_quantiles(values: DataFrame, indicators: Indicators) -> DataFrame:
    """Compute the value count and approximate p50, p90 and p99 per year and measure."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = percentile_approx(
        "number", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        resolve_typed_cells(values, indicators.measures)
        .where("number IS NOT NULL")
        .groupBy("kpi_year", "kpi_code")
        .agg(
            count("*").alias("cells"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def estimate_distinct_reporters(values: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct count of reporting entities per code."""
    cumulative_window = Window.partitionBy("kpi_code").orderBy("kpi_year")
    # Hash the entity code first, because the HLL sketch ignores empty strings.
    yearly_sketches = (
        filter_non_blank_saves(values)
        .groupBy("kpi_code", "kpi_year")
        .agg(hll_sketch_agg(xxhash64("doncode"), _HLL_BITS).alias("sketch"))
    )
    return yearly_sketches.withColumn(
        "merged", hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "kpi_code",
        "kpi_year",
        _estimate_cardinality("sketch").alias("reporters"),
        _estimate_cardinality("merged").alias("reporters_so_far"),
    )


def find_heavy_hitters(values: DataFrame, min_share: float) -> DataFrame:
    """Return exact counts for the (entity, code) pairs with at least ``min_share`` of all saves.

    A frequent-items sketch first selects a bounded candidate set with no false negatives,
    so the long tail of infrequent pairs is never shuffled.
    """
    saves = values.where("doncode IS NOT NULL").select(
        *SERIES_KEY, xxhash64(*SERIES_KEY).alias("pair")
    )
    candidates = saves.freqItems(["pair"], min_share / 2).first()[0]
    total_rows = saves.count()
    return (
        saves.where(is_in_numbers("pair", candidates))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("saves"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .where(col("saves") / col("total_rows") >= min_share)
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    # The self-union makes the estimate depend only on the registers, not on insertion order.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
