"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from panelmend.folders import Location
from panelmend.jobs import JOBS
from panelmend.sinks.table import get_output_table
from panelmend.streaming import collection
from panelmend.streaming.ledger import Ledger
from panelmend.streaming.runner import Schedule
from tests.helpers import (
    FINANCE,
    REACH,
    SUBMITTED,
    assert_tables_equal,
    collect_rows,
    run_statement,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_crash_after_commit_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    original_write_text = Location.write_text
    commits = []

    def commit_then_fail(location, text):
        original_write_text(location, text)
        commits.append(location.path)
        if len(commits) <= 8:
            raise RuntimeError("the job is stopped")

    monkeypatch.setattr(Location, "write_text", commit_then_fail)
    result_df = None
    while result_df is None:
        try:
            result_df = JOBS[name](
                spark, awkward_dir, out=str(tmp_path), schedule=ONE_FILE_PER_BATCH
            )
        except Exception as error:
            assert "the job is stopped" in str(error)
    assert_tables_equal(result_df, run_statement(name, awkward_dir))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_redelivered_files_do_not_change_results(spark, awkward_dir, tmp_path, name):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    output_dir = str(tmp_path / "out")
    JOBS[name](spark, str(data_dir), out=output_dir)
    for table in ("kpi_values", "api_replies", "post_attempts"):
        table_dir = Path(data_dir) / f"{table}.parquet"
        shutil.copyfile(table_dir / "1.parquet", table_dir / "again.parquet")
    assert_tables_equal(
        JOBS[name](spark, str(data_dir), out=output_dir),
        run_statement(name, awkward_dir),
    )


def test_stream_release_logs_only_changed_cells_per_batch(spark, tables, tmp_path):
    output_dir = str(tmp_path / "out")

    def run_and_collect_changes():
        collection.stream_release(spark, tables.write(), out=output_dir)
        audit_log = get_output_table(spark, output_dir, "stream_release_2023/changes")
        return collect_rows(
            audit_log.last_write(), "doncode", "kpi_code", "value", "method"
        )

    tables.register("A", "silent")
    tables.save("A", REACH, [10, None])
    tables.save("A", FINANCE, [7, None])
    assert {("A", REACH, 10, "mean"), ("silent", REACH, None, "missing")} < set(
        run_and_collect_changes()
    )
    tables.save("A", REACH, [20], last_year=2021)
    assert run_and_collect_changes() == [("A", REACH, 15, "mean")]
    tables.save("A", REACH, [99])
    assert run_and_collect_changes() == [("A", REACH, 99, "reported")]
    tables.save("A", SUBMITTED, ["true"])
    assert run_and_collect_changes() == [("A", FINANCE, None, "missing")]


@pytest.mark.parametrize("name", ["stream_release", "stream_submission_progress"])
def test_single_entity_batch_reads_only_its_bucket(spark, tables, tmp_path, name):
    output_dir = tmp_path / "out"
    tables.register(*[f"E{i}" for i in range(60)])
    for entity_ids in (range(60), [0]):
        for i in entity_ids:
            tables.save(f"E{i}", REACH, [i, None])
        JOBS[name](spark, tables.write(), out=str(output_dir))
    [entity_bucket] = {
        bucket_dir.name for bucket_dir in output_dir.glob("*/*/version=2/bucket=*")
    }
    files = list(output_dir.glob("*/*/*/bucket=*/*.parquet"))
    other_files = {
        file: file.read_bytes() for file in files if file.parent.name != entity_bucket
    }
    assert len(other_files) > 0.8 * len(files)

    # Corrupt the other buckets for one batch so that reading them would fail.
    for file, content in other_files.items():
        file.write_bytes(bytes(len(content)))
    tables.save("E0", SUBMITTED, [1])
    result_df = JOBS[name](spark, tables.write(), out=str(output_dir))
    for file, content in other_files.items():
        file.write_bytes(content)
    assert_tables_equal(result_df, run_statement(name, tables.folder))


def test_ledger_reads_only_quarter_partitions_in_batch(spark, tmp_path):
    def make_daily_events(start, stop):
        return spark.range(start, stop).selectExpr(
            "id", "timestamp_seconds(id * 86400) AS seen_at"
        )

    ledger = Ledger(Location(spark, str(tmp_path)), "id", "seen_at")
    ledger.record(make_daily_events(-30, 400), batch=0)
    # Corrupt all but the earliest quarter so that reading them would fail.
    later_files = [
        file
        for file in tmp_path.glob("*/*/*.parquet")
        if file.parent.name != "quarter=-1"
    ]
    for file in later_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert len(later_files) == 5
    assert collect_rows(ledger.unseen(make_daily_events(-32, -20)), "id") == [
        (-32,),
        (-31,),
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables):
    tables.save("A", REACH, [2], seq=20)
    schedule = Schedule(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            collection.stream_resolve_cells, spark, tables.write(), schedule=schedule
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            tables.save("A", REACH, [1], seq=10)
            tables.write()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result(), "first_seq", "number") == [(10, 1)]
