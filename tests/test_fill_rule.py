"""Tests for the imputation rule and its variants, using hand-computed expected values."""

from dataclasses import replace

import pytest

from panelmend import Inputs, Policy
from panelmend.operators import release, wide
from panelmend.plans import fills, panels, releases, trends
from panelmend.sources.tables import FORCED, REGISTRY
from tests.helpers import (
    FINANCE,
    GOVERNANCE,
    GOVERNANCE_SUBMITTED,
    REACH,
    SUBMITTED,
    InputTableBuilder,
    collect_rows,
)

_ = None

# Each case: KPI code, values up to the release year, that year's two submission flags, expected cell.
CASES = {
    "last figure is carried": (
        GOVERNANCE,
        [_, 150, _, _],
        _,
        _,
        (150, "I", "carry_forward"),
    ),
    "reach is averaged": (
        REACH,
        [_, 200_000, 500_000, _],
        _,
        _,
        (350_000, "I", "mean"),
    ),
    "a report wins": (REACH, [1, 2, 3, 9], 0, 0, (9, "NSI", "reported")),
    "zero is a report": (REACH, [5, 5, 5, 0], 0, 0, (0, "NSI", "reported")),
    "zeros count in the mean": (REACH, [0, 0, 9, _], 0, 0, (3, "I", "mean")),
    "submitting blocks reach": (REACH, [1, 2, 3, _], 1, 0, (_, "I", "missing")),
    "submitting blocks finance": (FINANCE, [1, 2, 3, _], 1, 0, (_, "I", "missing")),
    "open section": (GOVERNANCE, [1, 2, 3, _], 1, 0, (3, "I", "section_carry_forward")),
    "unknown section": (
        GOVERNANCE,
        [1, 2, _, _],
        1,
        _,
        (2, "I", "section_carry_forward"),
    ),
    "both submitted": (GOVERNANCE, [1, 2, 3, _], 1, 1, (_, "I", "missing")),
    "section flag alone": (GOVERNANCE, [1, 2, 3, _], 0, 1, (3, "I", "carry_forward")),
    "odd flag is no submission": (REACH, [4, _, _, _], "yes", _, (4, "I", "mean")),
    "carried three years": (FINANCE, [7, _, _, _], _, _, (7, "I", "carry_forward")),
    "not carried four years": (FINANCE, [7, _, _, _, _], _, _, (_, "I", "missing")),
    "no history": (REACH, [_, _, _, _], _, _, (_, "I", "missing")),
    "mean is truncated": (REACH, [1, 2, 2, _], 0, 0, (1, "I", "mean")),
    "truncated toward zero": (
        FINANCE,
        [_, _, -2.7, _],
        0,
        0,
        (-2, "I", "carry_forward"),
    ),
    "reported fraction": (FINANCE, [10.9], 1, 1, (10, "NSI", "reported")),
    "beyond 32 bits": (
        FINANCE,
        [12 * 10**9, _],
        0,
        0,
        (12 * 10**9, "I", "carry_forward"),
    ),
    "unreadable text is a gap": (
        FINANCE,
        [5, "n/a", "1,200"],
        0,
        0,
        (5, "I", "carry_forward"),
    ),
}


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    tables = InputTableBuilder(tmp_path_factory.mktemp("cases"))
    for entity, (
        code,
        values,
        submitted,
        governance_submitted,
        _expected,
    ) in CASES.items():
        tables.register(entity)
        tables.save(entity, code, values)
        tables.save(entity, SUBMITTED, [submitted])
        tables.save(entity, GOVERNANCE_SUBMITTED, [governance_submitted])
    rows = releases.prepare_release(spark, tables.write()).collect()
    return {
        (row.doncode, row.kpi_code): (row.value, row.source, row.method) for row in rows
    }


def build_series(cells_df, column="filled"):
    series = {}
    for entity, code, _year, value in collect_rows(
        cells_df, "doncode", "kpi_code", "kpi_year", column
    ):
        series.setdefault((entity, code), []).append(value)
    return series


@pytest.mark.parametrize("case", CASES)
def test_standard_rule(released, case):
    code, *_inputs, expected = CASES[case]
    assert released[case, code] == expected


def test_deduplication_keeps_first_non_blank_save(spark, tables):
    tables.register("A")
    for seq, value in [(30, 3), (10, " "), (20, 2)]:
        tables.save("A", REACH, [value], seq=seq)
    for seq, value in [(40, "n/a"), (50, 5)]:
        tables.save("A", FINANCE, [value], seq=seq)
    values = build_series(releases.prepare_release(spark, tables.write()), "value")
    assert (values["A", REACH], values["A", FINANCE]) == ([2], [_])


def test_same_name_entities_stay_distinct_and_unregistered_are_not_imputed(
    spark, tables
):
    tables.add(REGISTRY, ("A", "Guild", _, _), ("B", "Guild", _, _))
    tables.save("A", REACH, [6, _])
    tables.save("stranger", REACH, [6, _])
    tables.save("stranger", FINANCE, [1])
    values = build_series(releases.prepare_release(spark, tables.write()), "value")
    assert [values[entity, REACH] for entity in ("A", "B", "stranger")] == [
        [6],
        [_],
        [_],
    ]


def test_year_and_lookback_are_configurable(spark, tables):
    tables.register("A")
    tables.save("A", REACH, [100, 2, 4, _, 50], last_year=2031)
    cells_df = fills.impute_panel(
        spark, tables.write(), year=2030, policy=Policy(lookback=2)
    )
    assert build_series(cells_df)["A", REACH] == [2, 4, 3]


def test_single_gap_triggers_column_imputation_for_all_entities(spark, tables):
    tables.register("A", "B")
    tables.save("B", SUBMITTED, [1], 2022)
    tables.save("A", REACH, [10, _, _, _, _], 2022)
    tables.save("B", REACH, [10, 20, 30, 40, _], 2022)
    tables.save("A", GOVERNANCE, [5, _, _, _, _], 2022)
    tables.save("B", GOVERNANCE, [8, _, _, _, _], 2022)
    tables.save("A", FINANCE, [1, _, _, _, 2], 2022)
    filled = build_series(fills.impute_column_gated(spark, tables.write()))
    assert filled["A", REACH] == [10, 10, 10, 10, _]
    assert filled["B", REACH] == [10, 20, 30, 40, 25]
    assert filled["A", GOVERNANCE] == [5, 5, 5, 5, 5]
    assert filled["B", GOVERNANCE] == [8, 8, 8, 8, 8]
    assert filled["A", FINANCE] == [1, _, _, _, 2]


def test_skips_second_pass_when_first_fills_section_gap(spark, tables):
    tables.register("A", "B")
    tables.save("B", SUBMITTED, [1], 2022)
    tables.save("A", GOVERNANCE, [5, _, _, _, _], 2022)
    tables.save("B", GOVERNANCE, [8, _], 2022)
    filled = build_series(fills.impute_column_gated(spark, tables.write()))
    assert filled["A", GOVERNANCE] == [5, 5, 5, 5, _]


def test_second_pass_can_run_without_first(spark, tables):
    tables.register("B")
    tables.save("B", SUBMITTED, [1], 2022)
    tables.save("B", GOVERNANCE, [8, _, _, _, _], 2022)
    filled = build_series(fills.impute_column_gated(spark, tables.write()))
    assert filled["B", GOVERNANCE] == [8, 8, 8, 8, _]


def test_only_before_after_totals_use_later_years(spark, tables):
    tables.register("A")
    tables.save("A", REACH, [10, 20, _, 60])
    data_dir = tables.write()
    assert (2022, REACH, 0, 30, 1) in collect_rows(
        trends.before_after_totals(spark, data_dir)
    )
    backfilled = build_series(releases.backfill_releases(spark, data_dir), "value")
    assert backfilled["A", REACH] == [_, 10, 20, 15, 60]


def test_forced_entities_are_imputed_in_every_year(spark, tables):
    tables.register("A", "B")
    tables.add(FORCED, ("A", _), ("A", "listed twice"))
    for entity in "AB":
        tables.save(entity, SUBMITTED, [1, 1, 1, 1])
        tables.save(entity, REACH, [_, 2, 4, _])
        tables.save(entity, FINANCE, [_, 2, _, _])
    filled = build_series(fills.forced_fill(spark, tables.write()))
    assert (filled["A", REACH], filled["A", FINANCE]) == ([3, 2, 4, 3], [_, 2, 2, 2])
    assert filled["B", REACH] == [_, 2, 4, _]


def test_chained_backfill_reuses_imputed_values(spark, tables):
    tables.register("A")
    tables.save("A", FINANCE, [7], last_year=2018)
    tables.save("A", SUBMITTED, [1], last_year=2021)
    cells_df = fills.chained_backfill(spark, tables.write())
    assert build_series(cells_df)["A", FINANCE] == [7, 7, _, 7, 7]
    assert build_series(cells_df, "depth")["A", FINANCE] == [1, 2, _, 3, 4]


def test_entity_leaving_panel_counts_as_dropout(spark, tables):
    tables.save("stranger", REACH, [12, _])
    changes = collect_rows(trends.trend_decomposition(spark, tables.write()))
    assert ("imputed", 2023, REACH, 0, 0, 12, -12, 1) in changes


def test_release_from_wide_panel_matches_release_from_saves(spark, sample_dir):
    panel = Inputs(spark, sample_dir).panel().registered()
    unpivoted_df = wide.unpivot_to_saves(
        panels.build_panel(spark, sample_dir), panel.indicators.classified
    )
    from_saves, from_wide = [
        collect_rows(
            release.prepare(source, [2023]), "doncode", "kpi_code", "value", "method"
        )
        for source in (panel, replace(panel, values=unpivoted_df))
    ]
    assert from_wide == from_saves
