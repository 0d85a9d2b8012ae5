"""Tests that approximate and sampled reports are deterministic and within their error bounds."""

import bisect
import statistics
from collections import Counter, defaultdict

import pytest

from panelmend.plans import audits, estimates, previews
from tests.helpers import REACH, collect_rows, settings, run_statement

ALT_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.minPartitionNum": "1",
}


def group_rows(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    measures = {
        code for (code,) in collect_rows(run_statement("measures", any_dir), "kpi_code")
    }
    cells = collect_rows(
        run_statement("cells", any_dir), "kpi_year", "kpi_code", "number"
    )
    values_by_key = group_rows(
        row for row in cells if row[1] in measures and row[2] is not None
    )
    profile = collect_rows(audits.approx_value_quantiles(spark, any_dir))
    assert [row[:2] for row in profile] == sorted(values_by_key)
    for year, code, count, *quantiles in profile:
        sorted_values = values_by_key[year, code]
        assert count == len(sorted_values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(sorted_values, value) + 1
            max_rank = bisect.bisect(sorted_values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_distinct_reporters_is_within_tolerance(spark, any_dir):
    entities_by_key = group_rows(
        collect_rows(run_statement("cells", any_dir), "kpi_code", "kpi_year", "doncode")
    )
    approx_counts = collect_rows(audits.approx_distinct_reporters(spark, any_dir))
    assert [row[:2] for row in approx_counts] == sorted(entities_by_key)
    cumulative_entities = defaultdict(set)
    for code, year, reporters, cumulative_reporters in approx_counts:
        cumulative_entities[code].update(entities_by_key[code, year])
        assert reporters == pytest.approx(
            len(entities_by_key[code, year]), rel=0.05, abs=2
        )
        assert cumulative_reporters == pytest.approx(
            len(cumulative_entities[code]), rel=0.05, abs=2
        )


def test_high_cardinality_reporter_counts_ignore_duplicates_and_order(spark, tables):
    entities = [f"E{i}" for i in range(30_000)]
    approx_counts = []
    for batch in (entities, entities[::-2]):
        for entity in batch:
            tables.save(entity, REACH, [1])
        approx_counts.append(
            collect_rows(audits.approx_distinct_reporters(spark, tables.write()))
        )
    assert approx_counts[0] == approx_counts[1]
    assert approx_counts[0][0][2:] == pytest.approx((30_000, 30_000), rel=0.05)


def test_bootstrap_intervals_match_normal_approximation(spark, any_dir):
    cases = run_statement("backtest_cases", any_dir)
    errors = group_rows(
        collect_rows(cases, "kpi_code", "doncode", "kpi_year", "method", "rel_error")
    )
    diffs_by_code = group_rows(
        (code, error - errors[code, entity, year, "carry_forward"][0])
        for (code, entity, year, method), [error] in errors.items()
        if method == "mean"
    )
    intervals = collect_rows(estimates.bootstrap_method_gap(spark, any_dir))
    assert [row[:1] for row in intervals] == sorted(diffs_by_code)
    for code, count, mean, low, high in intervals:
        diffs = diffs_by_code[(code,)]
        assert (count, mean) == pytest.approx((len(diffs), statistics.fmean(diffs)))
        assert low <= high
        if count >= 200:
            std_error = statistics.pstdev(diffs) / count**0.5
            expected = (mean - 1.96 * std_error, mean + 1.96 * std_error)
            assert (low, high) == pytest.approx(expected, abs=0.9 * std_error)
    with settings(spark, ALT_PARTITION_CONF):
        assert collect_rows(estimates.bootstrap_method_gap(spark, any_dir)) == intervals


def test_review_sample_meets_stratum_quotas_and_is_deterministic(spark, any_dir):
    columns = "zone", "family", "doncode", "kpi_code", "value"
    cells = collect_rows(
        run_statement("filled_cells", any_dir), *columns, "kpi_year", "was_filled"
    )
    imputed_cells = {row[:5] for row in cells if row[5:] == (2023, True)}
    stratum_sizes = Counter(row[:2] for row in imputed_cells)
    sample_df = previews.review_sample(spark, any_dir)
    sampled_rows = collect_rows(sample_df, *columns)
    assert set(sampled_rows) <= imputed_cells and len(set(sampled_rows)) == len(
        sampled_rows
    )
    assert Counter(
        collect_rows(sample_df, "zone", "family", "slot", "stratum_cells", "weight")
    ) == Counter(
        (*stratum, slot + 1, size, size / min(size, 20))
        for stratum, size in stratum_sizes.items()
        for slot in range(min(size, 20))
    )
    with settings(spark, ALT_PARTITION_CONF):
        assert (
            collect_rows(previews.review_sample(spark, any_dir), *columns)
            == sampled_rows
        )


def test_review_sample_is_uniform_within_stratum(spark, tables):
    for i in range(1000):
        tables.register(f"E{i:04}")
        tables.save(f"E{i:04}", REACH, [i, None])
    sample_df = previews.review_sample(spark, tables.write(), per_stratum=400)
    quartile_counts = Counter(
        value // 250 for (value,) in collect_rows(sample_df, "value")
    )
    assert [quartile_counts[quartile] for quartile in range(4)] == pytest.approx(
        [100] * 4, abs=25
    )
