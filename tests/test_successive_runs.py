"""Tests for successive runs on one target while the published table also changes externally."""

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelmend.plans import ingest, previews, releases
from panelmend.sinks.publisher import Target
from panelmend.sources.tables import TABLE_SCHEMAS, FORCED, OVERRIDES, VALUES
from tests.helpers import NOON, REACH, SUBMITTED, collect_rows, run_statement, utc

KPI_CODE = f"{REACH}_IP"
CELL_KEY = "doncode", "kpi_year", "kpi_code"


@pytest.fixture
def target(tmp_path):
    return Target(str(tmp_path / "target"))


def collect_changes(changes_df):
    return collect_rows(changes_df, "doncode", "value", "published_value")


def make_values_json(**values):
    return json.dumps(
        [{"doncode": entity, "value": value} for entity, value in values.items()]
    )


def test_newer_pull_replaces_cached_published_values(spark, tables, target):
    tables.reply('[{"KPI_DON_code": "A"}]', "entities", None, None)
    tables.reply(make_values_json(A=5))
    first_df = releases.release_from_replies(spark, tables.write(), target=target)
    assert collect_changes(first_df) == [("A", 5, None)]
    tables.reply(make_values_json(A=99), "KpiImputedValue", KPI_CODE)
    data_dir = tables.write()
    assert collect_changes(
        releases.release_from_replies(spark, data_dir, target=target)
    ) == [("A", 5, 99)]
    assert (
        collect_changes(releases.release_from_replies(spark, data_dir, target=target))
        == []
    )


def test_full_release_is_diff_baseline_until_newer_snapshot_arrives(
    spark, tables, target
):
    tables.register("A", "B")
    tables.save("A", REACH, [10, 10, None])
    tables.save("B", REACH, [20, 20, None])
    tables.save("B", SUBMITTED, [1])
    data_dir = tables.write()
    releases.full_release(spark, data_dir, year=2023, target=target)
    assert collect_changes(
        releases.incremental_release(spark, data_dir, target=target)
    ) == [("B", None, 20)]
    tables.publish("A", REACH, 7)
    tables.add(FORCED, ("B", None))
    rerun_df = releases.incremental_release(
        spark, tables.write(), target=target, force=True
    )
    assert collect_changes(rerun_df) == [("A", 10, 7), ("B", 20, None)]


def test_reviewed_release_applies_overrides_and_publishes_after_approval(
    spark, tables, target, tmp_path
):
    tables.reply(
        json.dumps([{"KPI_DON_code": code} for code in "ABC"]), "entities", None, None
    )
    tables.reply(make_values_json(A=500, C=3))
    tables.reply(make_values_json(A=1, C=4))
    tables.reply(make_values_json(B=8.9), year=2022)
    tables.reply(make_values_json(B=True), code=SUBMITTED)
    tables.reply(make_values_json(A=4, C=3), "KpiImputedValue", KPI_CODE)
    tables.reply(make_values_json(A=2), "KpiImputedValue", KPI_CODE, year=2022)
    tables.override("A", REACH, 5)
    tables.add(FORCED, ("B", None), ("B", "again"))
    data_dir = tables.write()
    held_df = releases.reviewed_release(spark, data_dir, target=target, hold=True)
    assert collect_rows(held_df) == [
        ("A", 2023, KPI_CODE, 5, "NSI", "override", 4, 1, 2),
        ("B", 2023, KPI_CODE, 8, "I", "forced", None, 8, None),
    ]
    [run_dir] = (tmp_path / "target" / "runs").iterdir()
    assert json.loads((run_dir / "estimate.json").read_text()) == {
        "cells": 2,
        "minutes": 1 / 60,
    }
    assert (REACH, 7, 16) in [
        row[:3] for row in collect_rows(spark.read.parquet(str(run_dir / "impact")))
    ]
    assert not (tmp_path / "target" / "logs").exists()
    releases.reviewed_release(spark, data_dir, target=target, approve=run_dir.name)
    assert releases.reviewed_release(spark, data_dir, target=target).isEmpty()

    unpack_dir = tmp_path / "desk"
    unpack_dir.mkdir()
    (unpack_dir / f"{OVERRIDES}.parquet").symlink_to(f"{data_dir}/{OVERRIDES}.parquet")
    assert (VALUES, 6) in collect_rows(
        ingest.unpack_pull(spark, data_dir, out=str(unpack_dir))
    )
    assert collect_rows(previews.change_report(spark, str(unpack_dir))) == [
        ("A", KPI_CODE, 5, 4, 1, 2)
    ]
    with pytest.raises(FileExistsError, match="other input tables"):
        ingest.unpack_pull(spark, data_dir, out=data_dir)


def test_rollback_restores_only_cells_last_written_by_reverted_run(
    spark, tables, target
):
    tables.publish("listed", REACH, 1)
    tables.attempt("posted", 2, at=NOON - timedelta(days=1))
    for entity in ("listed", "posted", "new", "set since"):
        tables.attempt(entity, 9, run=2)
    tables.attempt("refused", 9, run=2, status=503)
    tables.attempt("set since", 3, run=3, at=NOON + timedelta(days=1))
    data_dir = tables.write()
    rollback_df = releases.rollback_runs(spark, data_dir, runs=[2], target=target)
    assert collect_rows(
        rollback_df, "doncode", "value", "source", "published_value", "run_id"
    ) == [
        ("listed", 1, "NSI", 9, 2),
        ("new", None, "I", 9, 2),
        ("posted", 2, "I", 9, 2),
    ]
    assert releases.rollback_runs(spark, data_dir, runs=[2], target=target).isEmpty()


def write_snapshot_before(data_dir, cutoff, snapshot_dir):
    snapshot_dir.mkdir()
    for table_name in TABLE_SCHEMAS:
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        if timestamp_col := {VALUES: "saved_at", OVERRIDES: "entered_at"}.get(
            table_name
        ):
            table = table.filter(
                pc.less(table[timestamp_col].cast(pa.timestamp("us", "UTC")), cutoff)
            )
        pq.write_table(table, snapshot_dir / f"{table_name}.parquet")
    return snapshot_dir


def test_recurring_release_matches_manual_replay(spark, sample_dir, target, tmp_path):
    initial_rows = collect_rows(
        run_statement("listed_cells", sample_dir), *CELL_KEY, "value"
    )
    accepted_posts = run_statement("attempts", sample_dir).filter(pc.field("accepted"))
    pending_posts = collect_rows(
        accepted_posts, "posted_at", "attempt_id", *CELL_KEY, "value"
    )
    published = {row[:3]: row[3] for row in initial_rows}
    expected = []
    for run_number, cutoff in enumerate(
        [utc(2024, 7, 1), utc(2024, 8, 1), utc(2999, 1, 1)], start=1
    ):
        published |= {post[2:5]: post[5] for post in pending_posts if post[0] < cutoff}
        pending_posts = [post for post in pending_posts if post[0] >= cutoff]
        cells = run_statement(
            "apply_overrides",
            write_snapshot_before(sample_dir, cutoff, tmp_path / str(run_number)),
        )
        for entity, year, code, value, source, _ in collect_rows(cells):
            key = entity, year, f"{code}_IP"
            if value != published.get(key):
                expected.append((run_number, *key, value, source, published.get(key)))
                published[key] = value
    assert {row[0] for row in expected} == {1, 2, 3}
    assert (
        collect_rows(releases.recurring_release(spark, sample_dir, target=target))
        == expected
    )
    assert releases.recurring_release(spark, sample_dir, target=target).isEmpty()
    assert len(list((tmp_path / "target" / "logs").glob("*.csv"))) == 4
