"""Test that saves are joined to posts in a single pass per batch, and only within a time window."""

import shutil
from datetime import timedelta

import pytest
from pyspark.sql.streaming import StreamingQuery

from panelmend.folders import Location
from panelmend.functions.codes import CELL_KEY, plain_code
from panelmend.operators import attempts
from panelmend.sources.tables import ATTEMPTS, VALUES, Inputs
from panelmend.streaming.ledger import Ledger
from panelmend.streaming.publishing import stream_publish_lag
from tests.helpers import NOON, REACH, collect_rows, utc

HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)
INSTANT = timedelta(microseconds=1)


def save(seq, at, entity="A", value="1"):
    return seq, entity, 2023, REACH, value, at


def make_post_attempt(attempt_id, at, entity="A", status=200):
    return (
        attempt_id,
        1,
        at,
        entity,
        2023,
        f"{REACH}_IP",
        1,
        "I",
        "analyst",
        status,
        None,
    )


def compute_publish_lags(spark, tables, output_dir):
    lags_df = stream_publish_lag(spark, tables.write(), out=str(output_dir))
    return collect_rows(lags_df, "seq", "attempt_id", "lag_seconds")


def test_first_batch_is_scanned_once(spark, tables, tmp_path, monkeypatch):
    original_stop = StreamingQuery.stop
    input_row_counts = []

    def stop_spy(query):
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", stop_spy)
    tables.add(VALUES, save(1, NOON), save(2, NOON, "B"))
    tables.add(ATTEMPTS, make_post_attempt(3, NOON + HOUR))
    assert compute_publish_lags(spark, tables, tmp_path / "out") == [(1, 3, 3600)]
    assert sum(input_row_counts) == 3


def test_saves_are_pruned_from_join_until_a_post_is_in_range(
    spark, tables, tmp_path, monkeypatch
):
    original_join = attempts.posts_after_saves
    joined_seqs = []

    def join_spy(saves, posts, within):
        joined_seqs.extend(collect_rows(saves, "seq"))
        return original_join(saves, posts, within)

    monkeypatch.setattr(attempts, "posts_after_saves", join_spy)
    tables.add(VALUES, save(1, NOON - 30 * WEEK), save(2, NOON))
    tables.add(ATTEMPTS, make_post_attempt(3, NOON))
    assert compute_publish_lags(spark, tables, tmp_path / "out") == [(2, 3, 0)]
    assert joined_seqs == [(2,)]
    tables.add(ATTEMPTS, make_post_attempt(4, NOON - 29 * WEEK))
    assert compute_publish_lags(spark, tables, tmp_path / "out") == [
        (1, 4, 604_800),
        (2, 3, 0),
    ]


def test_edge_case_rows_and_id_collisions_do_not_add_or_drop_matches(
    spark, tables, tmp_path
):
    output_dir = tmp_path / "out"
    quarter_start = utc(1970, 1, 1) + 219 * 13 * WEEK
    earliest = quarter_start - WEEK
    assert compute_publish_lags(spark, tables, output_dir) == []

    tables.add(
        VALUES, save(1, earliest), save(1, earliest), save(2, earliest - INSTANT)
    )
    tables.add(VALUES, save(3, quarter_start), save(3, quarter_start - HOUR))
    tables.add(
        VALUES, save(None, earliest), save(4, None), save(5, earliest, entity=None)
    )
    tables.add(VALUES, save(6, earliest, value=None), save(7, earliest, value=" "))
    tables.add(
        ATTEMPTS,
        make_post_attempt(9, quarter_start),
        make_post_attempt(9, quarter_start),
        make_post_attempt(None, quarter_start),
    )
    tables.add(
        ATTEMPTS,
        make_post_attempt(4, None),
        make_post_attempt(5, earliest, None),
        make_post_attempt(6, earliest, status=None),
    )
    initial_lags = [(1, 9, 604_800), (3, 9, 0), (3, 9, 3600)]
    assert compute_publish_lags(spark, tables, output_dir) == initial_lags

    # Add a save with an earlier post's ID, and a post with an earlier save's ID, key and timestamp.
    tables.add(VALUES, save(9, quarter_start), save(1, earliest))
    tables.add(
        ATTEMPTS, make_post_attempt(1, earliest), make_post_attempt(9, quarter_start)
    )
    assert compute_publish_lags(spark, tables, output_dir) == sorted(
        [*initial_lags, (9, 9, 0), (1, 1, 0), (2, 1, 0)]
    )


@pytest.mark.parametrize("stopped_midway", [False, True])
def test_stream_resumes_from_separate_ledgers(spark, tables, tmp_path, stopped_midway):
    tables.add(VALUES, save(1, NOON))
    tables.add(ATTEMPTS, make_post_attempt(2, NOON + HOUR))
    compute_publish_lags(spark, tables, tmp_path / "first")
    output_dir = tmp_path / "out"
    shutil.copytree(
        tmp_path / "first", output_dir, ignore=shutil.ignore_patterns("events")
    )

    tables.add(VALUES, save(1, NOON), save(3, NOON))
    tables.add(ATTEMPTS, make_post_attempt(4, NOON))
    inputs = Inputs(spark, tables.write())
    saves_df = inputs.read(VALUES).select("seq", *CELL_KEY, "saved_at").distinct()
    posts_df = inputs.read(ATTEMPTS).select("attempt_id", *CELL_KEY, "posted_at")
    posts_df = posts_df.withColumn("kpi_code", plain_code())
    stream_dir = Location(spark, str(output_dir)) / "stream_publish_lag_168h"
    Ledger(stream_dir / "posts", "attempt_id", "posted_at").record(
        posts_df.where("attempt_id = 2"), 0
    )
    save_ledger = Ledger(stream_dir / "saves", "seq", "saved_at")
    save_ledger.record(saves_df.where("seq = 1"), 0)
    if stopped_midway:
        save_ledger.record(saves_df.where("seq = 3"), 1)
    assert compute_publish_lags(spark, tables, output_dir) == [
        (1, 2, 3600),
        (1, 4, 0),
        (3, 2, 3600),
        (3, 4, 0),
    ]


def test_shared_ledger_prunes_partitions_by_kind(spark, tmp_path):
    df = spark.range(6).selectExpr(
        "id", "id < 4 AS is_low", "timestamp_seconds(id) AS seen_at"
    )
    ledger = Ledger(
        Location(spark, str(tmp_path)), "id", "seen_at", kind_column="is_low"
    )
    ledger.record(df.where("id > 0"), batch=0)
    # Deliberately corrupt the other partition so that reading it would fail.
    [other_partition_file] = tmp_path.glob("*/*/is_low=false/*.parquet")
    other_partition_file.write_bytes(bytes(other_partition_file.stat().st_size))
    assert collect_rows(ledger.unseen(df.where("is_low")), "id") == [(0,)]
