"""Test the models against brute-force implementations or by their accuracy on a held-out year."""

import math
import random
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from panelmend.models import uncertainty
from panelmend.models.raking import raked_weights
from panelmend.operators.impute import impute
from panelmend.plans import estimates
from panelmend.sinks.table import get_output_table
from panelmend.sources.tables import OVERRIDES, REGISTRY, VALUES, Inputs
from tests.helpers import FINANCE, GOVERNANCE, REACH, collect_rows, run_statement

MODELS = [
    estimates.two_way_effects_fill,
    estimates.nonresponse_raking,
    estimates.learned_fill,
    estimates.nonresponse_model,
    estimates.override_risk_model,
    estimates.peer_groups,
    estimates.multiple_imputation,
    estimates.bootstrap_method_gap,
]


def compute_auc(labeled_scores):
    positive_scores = np.array([score for label, score in labeled_scores if label])[
        :, None
    ]
    negative_scores = np.array([score for label, score in labeled_scores if not label])
    return np.mean(
        (positive_scores > negative_scores) + 0.5 * (positive_scores == negative_scores)
    )


def copy_without_recent_years(data_dir, table, tmp_path):
    copy_dir = tmp_path / "old"
    shutil.copytree(data_dir, copy_dir, copy_function=shutil.copyfile)
    path = copy_dir / f"{table}.parquet"
    pq.write_table(pq.read_table(path).filter(pc.field("kpi_year") < 2023), path)
    return str(copy_dir)


@pytest.mark.parametrize("job", MODELS)
def test_models_handle_empty_and_minimal_input(spark, tables, job):
    job(spark, tables.write()).collect()
    tables.register("A", "silent")
    for code in (REACH, GOVERNANCE, FINANCE):
        tables.save("A", code, [5, 5, 6, 0, None])
    rows = collect_rows(job(spark, tables.write()))
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_two_way_effects_match_dense_least_squares_fit(spark, any_dir):
    cells = run_statement("panel_cells", any_dir).filter(
        pc.field("registered") & (pc.field("number") > 0)
    )
    observations_by_code = defaultdict(list)
    for code, *obs in collect_rows(cells, "kpi_code", "doncode", "kpi_year", "number"):
        observations_by_code[code].append(obs)
    expected = {}
    for code, observations in observations_by_code.items():
        effect_keys = list(
            dict.fromkeys(key for obs in observations for key in obs[:2])
        )
        design_matrix = np.array(
            [[key in obs[:2] for key in effect_keys] for obs in observations], float
        )
        coefficients = np.linalg.lstsq(
            design_matrix, np.log([obs[2] for obs in observations])
        )[0]
        effects = dict(zip(effect_keys, coefficients))
        for entity, count in Counter(obs[0] for obs in observations).items():
            estimate = (
                math.exp(effects[entity] + effects[2023]) if 2023 in effects else None
            )
            expected[entity, code] = count, estimate
    result = collect_rows(estimates.two_way_effects_fill(spark, any_dir))
    gaps = collect_rows(run_statement("fillable_gaps", any_dir), "doncode", "kpi_code")
    assert [row[:2] for row in result] == gaps
    for row in result:
        count, estimate = expected.get(row[:2], (0, None))
        assert row[2:] == (count, estimate and pytest.approx(estimate, rel=1e-8))


def test_two_way_effects_require_entity_connected_to_target_year(spark, tables):
    series = {
        "current": [None, None, None, None, 10, 20],
        "bridge": [None, None, None, 1, 3, None],
        "linked": [None, None, None, 5, None, None],
        "island": [7, 8, None, None, None, None],
    }
    for entity, values in series.items():
        tables.register(entity)
        tables.save(entity, REACH, values)
    result_df = estimates.two_way_effects_fill(spark, tables.write()).where(
        f"kpi_code = '{REACH}'"
    )
    estimate_by_entity = dict(collect_rows(result_df, "doncode", "estimate"))
    assert estimate_by_entity == pytest.approx(
        {"bridge": 6, "linked": 30, "island": None}
    )


@pytest.mark.parametrize(
    ("iterations", "max_local_zones"), [(20, 100), (1, 100), (3, 0)]
)
def test_raking_matches_row_level_iterative_proportional_fitting(
    spark, any_dir, iterations, max_local_zones
):
    panel_pdf = (
        run_statement("panel_rows", any_dir)
        .to_pandas()
        .query("registered")
        .fillna({"zone": "none"})
    )
    entities = panel_pdf.query("kpi_year == 2023").set_index("doncode")
    entities["history"] = (
        panel_pdf.query("2020 <= kpi_year <= 2022").groupby("doncode").submitted.sum()
    )
    respondents = entities.query("submitted").assign(weight=1.0)
    for _ in range(iterations):
        for margin in ("zone", "history"):
            targets = respondents[margin].map(entities[margin].value_counts())
            respondents["weight"] *= targets / respondents.groupby(
                margin
            ).weight.transform("sum")
    inputs = Inputs(spark, any_dir)
    values_df = inputs.read(VALUES)
    registry_df = inputs.read(REGISTRY)
    result_df = raked_weights(
        values_df, registry_df, 2023, iterations, max_local_zones=max_local_zones
    )
    assert dict(collect_rows(result_df, "doncode", "weight")) == pytest.approx(
        respondents.weight.to_dict()
    )
    assert (
        dict(collect_rows(result_df, "doncode", "history"))
        == respondents.history.to_dict()
    )


def test_learned_fill_outperforms_rule_without_target_leakage(
    spark, sample_dir, tmp_path
):
    forecasts_df = estimates.learned_fill(spark, sample_dir, out=str(tmp_path))
    columns = np.array(
        collect_rows(forecasts_df, "predicted", "rule_value", "actual"), float
    ).T
    assert np.all(np.isfinite(columns[0]) & (columns[0] >= 0))
    predicted, baseline, actual = np.log1p(
        columns[:, (columns[1] > 0) & (columns[2] > 0)]
    )
    errors = np.abs(predicted - actual).mean(), np.abs(baseline - actual).mean()
    assert errors[0] < errors[1]
    [scorecard] = collect_rows(
        get_output_table(spark, str(tmp_path), "scorecard").read()
    )
    assert scorecard == pytest.approx((len(actual), *errors))

    history_only_df = estimates.learned_fill(
        spark, copy_without_recent_years(sample_dir, VALUES, tmp_path)
    )
    prediction_columns = "doncode", "kpi_code", "predicted"
    assert collect_rows(history_only_df, *prediction_columns) == collect_rows(
        forecasts_df, *prediction_columns
    )


def test_learned_fill_covers_every_series_with_history(spark, awkward_dir):
    cells = (
        run_statement("filled_cells", awkward_dir)
        .to_pandas()
        .query("registered and kpi_year == 2023")
    )
    baseline = cells.earlier_mean.where(cells.family == "reach", cells.earlier_latest)
    expected = (
        baseline.set_axis(list(zip(cells.doncode, cells.kpi_code))).dropna().to_dict()
    )
    forecasts = estimates.learned_fill(spark, awkward_dir).collect()
    rule_values = {(row.doncode, row.kpi_code): row.rule_value for row in forecasts}
    assert rule_values == pytest.approx(expected)
    assert all(0 <= row.predicted < math.inf for row in forecasts)


def test_predicts_nonresponse_from_prior_years_only(spark, sample_dir, tmp_path):
    result_df = estimates.nonresponse_model(spark, sample_dir)
    panel_pdf = run_statement("panel_rows", sample_dir).to_pandas().query("registered")
    missed = ~panel_pdf.query("kpi_year == 2023").set_index("doncode").submitted
    assert dict(collect_rows(result_df, "doncode", "missed")) == missed.to_dict()
    labeled_scores = collect_rows(result_df, "missed", "probability")
    prior_year_rate = 1 - panel_pdf.query("kpi_year == 2022").submitted.mean()
    assert compute_auc(labeled_scores) >= 0.7
    assert sum((y - p) ** 2 for y, p in labeled_scores) < sum(
        (y - prior_year_rate) ** 2 for y, _ in labeled_scores
    )

    history_only_df = estimates.nonresponse_model(
        spark, copy_without_recent_years(sample_dir, VALUES, tmp_path)
    )
    assert collect_rows(history_only_df, "doncode", "probability") == collect_rows(
        result_df, "doncode", "probability"
    )


def test_predicts_override_risk_from_prior_overrides_only(spark, sample_root, tmp_path):
    data_dir = str(sample_root / "sf0.1")
    result = estimates.override_risk_model(spark, data_dir).toArrow()
    labeled_scores = collect_rows(result, "overridden", "risk")
    assert sum(label for label, _ in labeled_scores) >= 100
    assert all(0 <= risk <= 1 for _, risk in labeled_scores)
    assert compute_auc(labeled_scores) >= 0.75

    history_only_df = estimates.override_risk_model(
        spark, copy_without_recent_years(data_dir, OVERRIDES, tmp_path)
    )
    score_columns = "doncode", "kpi_code", "risk"
    assert collect_rows(history_only_df, *score_columns) == collect_rows(
        result, *score_columns
    )


def test_peer_group_clusters_are_compact_and_converged(spark, sample_dir):
    cells = run_statement("panel_cells", sample_dir).to_pandas()
    means = (
        cells.query("registered and kpi_year >= 2020 and family != 'reach'")
        .groupby(["doncode", "kpi_code"])
        .number.mean()
        .unstack()
    )
    profiles = np.log1p(means.clip(lower=0)).dropna()
    result = (
        estimates.peer_groups(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("doncode")
    )
    assert result.complete.to_dict() == means.notna().all(axis=1).to_dict()
    assert (
        result.query("not complete")[["peer_group", "distance"]].isna().all(axis=None)
    )

    assignments = result.loc[profiles.index]
    assert set(assignments.peer_group) <= set(range(6))
    centroids = profiles.groupby(assignments.peer_group).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[assignments.peer_group].values, axis=1
    )
    assert assignments.distance.values == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
        (profiles - profiles.mean()).values ** 2
    )


def test_pooled_intervals_cover_held_out_totals(spark, tables):
    rng = random.Random(3)
    codes = [
        REACH,
        "KPI_DonBlood_Tot",
        GOVERNANCE,
        "KPI_GB_Tot",
        "KPI_PStaff_Tot",
        FINANCE,
    ]
    true_totals = Counter()
    for index in range(400):
        entity, log_size, is_nonrespondent = (
            f"E{index}",
            rng.gauss(6, 0.8),
            rng.random() < 0.4,
        )
        tables.register(entity)
        for code in codes:
            values = [
                math.exp(log_size + 0.2 * step + rng.gauss(0, 0.3)) for step in range(4)
            ]
            true_totals[code] += values[-1]
            history = values[:-1] if rng.random() < 0.8 else []
            tables.save(
                entity, code, [*history, None if is_nonrespondent else values[-1]]
            )
    rows = estimates.multiple_imputation(spark, tables.write()).collect()
    pooled = [(true_totals[row.kpi_code], row) for row in rows if row.kpi_code in codes]
    assert (
        sum(row.low <= true_total <= row.high for true_total, row in pooled)
        >= len(codes) - 1
    )
    for true_total, row in pooled:
        assert 0 < row.high - row.low < 0.25 * true_total
        assert abs(row.pooled_total - true_total) < abs(row.rule_total - true_total)


def test_pooled_intervals_cover_held_out_respondents_and_are_stable_across_seeds(
    spark, sample_root
):
    panel = Inputs(spark, str(sample_root / "sf0.1")).panel()
    reported_df = impute(panel.registered(), [2023]).where(
        "submitted AND number IS NOT NULL"
    )
    is_held_out = expr("pmod(xxhash64(doncode), 4) = 0")
    held_out_totals_df = (
        reported_df.where(is_held_out).groupBy("kpi_code").sum("number")
    )
    held_out_totals = dict(collect_rows(held_out_totals_df))
    cells_df = uncertainty.build_cell_features(panel.registered(), 2023)
    gaps_df = reported_df.where(is_held_out).selectExpr(
        "doncode", "kpi_code", "true AS eligible"
    )
    cells_df = cells_df.drop("eligible").join(gaps_df, ["doncode", "kpi_code"], "left")
    cells_df = cells_df.withColumn("number", expr("IF(eligible, NULL, number)"))
    first_run, second_run = (
        uncertainty.pool(cells_df, panel.indicators, 500, seed)
        .toPandas()
        .set_index("kpi_code")
        for seed in (0, 1)
    )
    first_run = first_run.loc[list(held_out_totals)]
    second_run = second_run.loc[list(held_out_totals)]
    true_totals = first_run.reported_total + list(held_out_totals.values())
    assert true_totals.between(first_run.low, first_run.high).mean() >= 0.8
    assert (first_run.low > first_run.reported_total).all()
    assert (first_run.std_error / second_run.std_error).between(0.5, 2).all()
    assert (first_run.low / second_run.low).between(0.98, 1.02).all()
    assert (first_run.high / second_run.high).between(0.5, 2).all()
