"""Test that replaying monthly refreshes shuffles cells twice and treats edge cases as a release does."""

import re
from datetime import date

from panelmend.plans.trends import release_vintages
from panelmend.sources.tables import REGISTRY, Inputs
from tests.helpers import NOON, REACH, SUBMITTED, collect_rows, utc


def test_plan_shuffles_once_to_deduplicate_and_once_to_group_by_entity(
    spark, sample_dir, capsys
):
    release_vintages(spark, sample_dir).explain("formatted")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    cell_shuffle_keys, *other_shuffle_keys = re.findall(
        r"hashpartitioning\((doncode.*), \d+\)", plan
    )
    assert other_shuffle_keys == ["doncode"]
    assert "kpi_year" in cell_shuffle_keys and "kpi_code" not in cell_shuffle_keys
    assert plan.index("partial_min_by") < plan.index("hashpartitioning")
    assert "Join" not in plan and "Broadcast" not in plan


def test_edge_case_rows_follow_release_rules_at_each_cutoff(spark, tables):
    initial_saved_at = utc(2023, 1, 1)
    march = utc(2024, 3, 1)
    april = utc(2024, 4, 1)
    tables.register("A", "A", "B", "silent", None)
    tables.add(REGISTRY, ("B", None, None, None))
    tables.save("A", REACH, [10, "n/a", 20, None], at=initial_saved_at)
    tables.save("A", SUBMITTED, [1, None], at=initial_saved_at)
    tables.save("A", REACH, [" "], seq=100, at=initial_saved_at)
    tables.save("A", REACH, [40], seq=101, at=april)
    for _ in range(2):
        tables.save("A", REACH, [30], seq=102, at=march)
    tables.save("B", REACH, [100, None], at=initial_saved_at)
    tables.save("B", REACH, [999], at=None)
    tables.save("B", SUBMITTED, [1], at=april)
    tables.save("stranger", REACH, [7000, None], at=initial_saved_at)
    tables.save("stranger", REACH, [1000], at=march)
    tables.save(None, REACH, [5, 5], at=initial_saved_at)
    tables.save("A", None, [5], at=initial_saved_at)
    vintages_df = release_vintages(spark, tables.write())
    assert collect_rows(
        vintages_df.where(f"kpi_code = '{REACH}' AND month(cutoff) IN (3, 4, 5)")
    ) == [
        (date(2024, 3, 1), REACH, 0, 2, 115, 0),
        (date(2024, 4, 1), REACH, 2, 1, 1130, 1015),
        (date(2024, 5, 1), REACH, 2, 0, 1040, -90),
    ]


def test_rows_as_of_includes_registry_and_attached_table_columns(spark, tables):
    tables.register("A", "silent")
    tables.save("A", REACH, [1], at=NOON)
    tables.save("stranger", REACH, [2], at=NOON)
    notes_df = spark.createDataFrame(
        [("A", REACH, "seen")], ["doncode", "kpi_code", "note"]
    )
    panel = Inputs(spark, tables.write()).panel().carrying(notes_df)
    snapshot_df = panel.rows_as_of(2023, [date(2025, 1, 1)])
    cells_df = snapshot_df.selectExpr("doncode", "zone", "inline(entries)").where(
        f"kpi_code = '{REACH}'"
    )
    assert collect_rows(cells_df, "doncode", "zone", "note", "series") == [
        ("A", "North", "seen", [None, None, None, 1]),
        ("silent", "North", None, None),
        ("stranger", None, None, [None, None, None, 2]),
    ]
