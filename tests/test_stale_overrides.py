"""Tests that pre-filtering the join to saves that may postdate an override preserves results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from panelmend.operators import release
from panelmend.operators.skew import HOT_ROWS_SETTING, HotKeys
from panelmend.plans.previews import stale_overrides
from panelmend.sources.tables import OVERRIDES, VALUES
from tests.helpers import (
    FINANCE,
    NOON,
    REACH,
    assert_tables_equal,
    collect_rows,
    settings,
    run_statement,
)

ONE_DAY = timedelta(days=1)


def test_saves_without_earlier_override_are_filtered_before_join(
    spark, tables, monkeypatch
):
    original_join, joined_values = HotKeys.join, []

    def spy_join(hot_keys, saves_df, *args, **kwargs):
        joined_values.extend(collect_rows(saves_df, "value"))
        return original_join(hot_keys, saves_df, *args, **kwargs)

    monkeypatch.setattr(HotKeys, "join", spy_join)
    tables.override("A", REACH, 10)
    tables.save("A", REACH, [1], at=NOON)
    tables.save("A", REACH, [2, 3], at=NOON + ONE_DAY)
    tables.save("A", FINANCE, [4], at=NOON + ONE_DAY)
    tables.save("B", REACH, [5], at=NOON + ONE_DAY)
    assert collect_rows(stale_overrides(spark, tables.write()), "latest_number") == [
        (3,)
    ]
    assert joined_values == [("3",)]


def test_override_broadcast_is_capped_at_max_buckets(spark, awkward_dir, monkeypatch):
    original_broadcast = broadcast
    broadcast_sizes = []

    def spy_broadcast(df):
        broadcast_sizes.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    monkeypatch.setattr(release, "_MOST_BUCKETS", 7)
    assert_tables_equal(
        stale_overrides(spark, awkward_dir),
        run_statement("stale_overrides", awkward_dir),
    )
    assert broadcast_sizes == [7]


@pytest.mark.parametrize("hot_rows", ["3", "10000"])
def test_handles_null_duplicate_invalid_and_backdated_rows(spark, tables, hot_rows):
    overrides = [
        (1, "A", None, NOON),
        (2, "backdated", 1, NOON + 9 * ONE_DAY),
        (3, "backdated", 2, NOON),
        (4, "renewed", 1, NOON),
        (5, "renewed", 2, NOON + 9 * ONE_DAY),
        (6, "undated", 1, NOON),
        (7, "undated", 2, None),
        (8, None, 1, NOON),
    ]
    for seq, entity, value, entered_at in overrides:
        tables.add(OVERRIDES, (seq, entity, 2023, REACH, value, entered_at, None))
    for seq, entity in enumerate(["A", "backdated", "renewed", "undated", None]):
        tables.add(VALUES, *[(seq, entity, 2023, REACH, "5", NOON + ONE_DAY)] * 2)
    for seq, value in [(0, "6"), (10, None), (11, " "), (12, "n/a")]:
        tables.add(VALUES, (seq, "A", 2023, REACH, value, NOON + 2 * ONE_DAY))
    tables.add(
        VALUES,
        (13, "A", 2023, REACH, "7", None),
        (14, "A", None, None, "8", NOON + ONE_DAY),
    )
    with settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        assert collect_rows(stale_overrides(spark, tables.write())) == [
            ("A", 2023, REACH, 1, None, 1, 6, NOON + 2 * ONE_DAY),
            ("backdated", 2023, REACH, 3, 2, 1, 5, NOON + ONE_DAY),
        ]
