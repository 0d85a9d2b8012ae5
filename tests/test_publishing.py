"""Tests for publishing to a target: stored state, sent requests, reruns and restarts."""

import csv
import json
import os
import re
from pathlib import Path
from urllib.parse import parse_qsl

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from panelmend.plans import history, releases
from panelmend.service.calls import Service
from panelmend.sinks.audit_log import ATTEMPTED
from panelmend.sinks.publisher import PRODUCTION, Publisher, Target
from panelmend.sinks.table import Table
from panelmend.sources.tables import SchemaError
from panelmend.streaming.publishing import stream_failure_rates
from tests.helpers import FINANCE, REACH, collect_rows

KPI_CODE = f"{REACH}_IP"

# Maps each entity to (new value, currently published value).
NEW_AND_OLD_VALUES = {
    "same": (5, 5),
    "both blank": (None, None),
    "revised": (8, 5),
    "added": (8, None),
    "blanked": (None, 5),
    "to zero": (0, 5),
    "new zero": (0, None),
    "zero blanked": (None, 0),
}
CHANGED_ENTITIES = sorted(
    entity for entity, (new, old) in NEW_AND_OLD_VALUES.items() if new != old
)
RELEASED_ROWS = {(entity, 2023, new) for entity, (new, _) in NEW_AND_OLD_VALUES.items()}


@pytest.fixture
def data(tables):
    for entity, (new, old) in NEW_AND_OLD_VALUES.items():
        tables.register(entity)
        tables.save(entity, REACH, [new])
        tables.publish(entity, REACH, old)
    tables.publish("revised", REACH, 6)
    tables.publish("revised", REACH, 4, year=2022)
    tables.publish(None, REACH, 9)
    return tables.write()


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "target"


class RecordingTransport:
    """Fake service transport that records every request to a file."""

    def __init__(self, path):
        self.path = path
        path.touch()

    def service(self, refused=(), unreachable=(), stop_after=None):
        path = str(self.path)

        def transport(request):
            if len(Path(path).read_text().splitlines()) == stop_after:
                raise RuntimeError("the job is stopped")
            with open(path, "a") as request_log:
                print(request["query"], file=request_log)
            if request["doncode"] in unreachable:
                raise ConnectionResetError
            return (409, "locked") if request["doncode"] in refused else (200, "OK")

        return Service(transport, seconds_per_request=0, connections=1)

    def requests(self):
        lines = self.path.read_text().splitlines()
        return [dict(parse_qsl(line, keep_blank_values=True)) for line in lines]


@pytest.fixture
def receiver(tmp_path):
    return RecordingTransport(tmp_path / "received.txt")


def read_published_rows(spark, target_dir):
    published_df = Publisher.open(spark, Target(str(target_dir))).copy.read()
    return collect_rows(published_df, "doncode", "kpi_year", "value")


def read_csv_rows(target_dir, pattern):
    files = sorted(target_dir.glob(f"{pattern}/*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def get_sorted_entities(rows):
    return sorted(row["doncode"] for row in rows)


def test_incremental_release_updates_only_changed_cells_and_is_idempotent(
    spark, data, folder
):
    target = Target(str(folder))
    assert (
        get_sorted_entities(
            releases.incremental_release(spark, data, target=target).collect()
        )
        == CHANGED_ENTITIES
    )
    published_rows = read_published_rows(spark, folder)
    assert set(published_rows) == RELEASED_ROWS | {
        ("revised", 2022, 4),
        (None, 2023, 9),
    }
    assert len(published_rows) == len(set(published_rows))

    [log_path] = (folder / "logs").iterdir()
    assert re.fullmatch(r"imputed_values_2023_\d{8}_\d{6}_\d{6}\.csv", log_path.name)
    logged = {row["doncode"]: row["value"] for row in read_csv_rows(folder, "logs/*")}
    assert (sorted(logged), logged["blanked"], logged["to zero"]) == (
        CHANGED_ENTITIES,
        "",
        "0",
    )

    assert releases.incremental_release(spark, data, target=target).isEmpty()
    assert read_published_rows(spark, folder) == published_rows


def test_failures_are_recorded_and_retried_on_next_run(spark, data, folder, receiver):
    service = receiver.service(refused={"revised"}, unreachable={"added"})
    target = Target(str(folder), service=service)
    releases.incremental_release(spark, data, analyst="a b", target=target)
    request = {
        "kpicode": KPI_CODE,
        "year": "2023",
        "don_code": "blanked",
        "value": "",
        "source": "I",
    }
    assert request | {"user": "a b"} in receiver.requests()
    failures = {
        (row["doncode"], row["status"])
        for row in read_csv_rows(folder, "runs/*/failures.csv")
    }
    assert failures == {("revised", "409"), ("added", "")}
    assert set(get_sorted_entities(read_csv_rows(folder, "logs/*"))) == set(
        CHANGED_ENTITIES
    ) - {"revised", "added"}
    [summary] = [
        json.loads(path.read_text()) for path in folder.glob("runs/*/summary.json")
    ]
    assert (summary["accepted"], summary["failed"]) == (4, 2)
    assert ("revised", 2023, 5) in read_published_rows(spark, folder)

    retried_df = releases.incremental_release(spark, data, target=Target(str(folder)))
    assert get_sorted_entities(retried_df.collect()) == ["added", "revised"]


def test_target_dir_is_valid_input_for_attempt_history_jobs(
    spark, data, folder, receiver
):
    target = Target(str(folder), service=receiver.service(refused={"revised"}))
    for _ in range(2):
        releases.incremental_release(spark, data, target=target)
    summary_df = history.run_summary(spark, str(folder))
    assert collect_rows(summary_df, "attempts", "failures") == [
        (1, 1),
        (len(CHANGED_ENTITIES), 1),
    ]
    queue_df = history.retry_queue(spark, str(folder))
    assert collect_rows(queue_df, "doncode", "value", "failures") == [("revised", 8, 2)]
    hourly_df = stream_failure_rates(spark, str(folder))
    assert collect_rows(hourly_df.groupBy().sum("attempts", "failures")) == [
        (len(CHANGED_ENTITIES) + 1, 2)
    ]


def test_approval_publishes_held_changes_only_once(spark, tables, data, folder):
    target = Target(str(folder))
    for _ in range(2):
        releases.incremental_release(spark, data, target=target, hold=True)
    stale_run, held_run = sorted(path.name for path in (folder / "runs").iterdir())
    assert not (folder / "logs").exists()
    tables.override("same", REACH, 99)
    tables.write()
    releases.incremental_release(spark, data, target=target, approve=held_run)
    assert get_sorted_entities(read_csv_rows(folder, "logs/*")) == CHANGED_ENTITIES
    for run_name in (stale_run, held_run):
        with pytest.raises(ValueError, match="waiting for approval"):
            releases.incremental_release(spark, data, target=target, approve=run_name)


def test_attempted_log_kind_includes_failures(spark, data, folder, receiver):
    target = Target(
        str(folder), service=receiver.service(refused={"revised"}), log_kind=ATTEMPTED
    )
    releases.incremental_release(spark, data, target=target)
    assert get_sorted_entities(read_csv_rows(folder, "logs/*")) == CHANGED_ENTITIES


def test_restart_skips_already_accepted_cells(spark, data, folder, receiver):
    crashing_service = receiver.service(stop_after=len(CHANGED_ENTITIES) - 1)
    with pytest.raises(Exception, match="the job is stopped"):
        releases.incremental_release(
            spark, data, target=Target(str(folder), service=crashing_service)
        )
    resumed_df = releases.incremental_release(
        spark, data, target=Target(str(folder), service=receiver.service())
    )
    assert resumed_df.count() == 1
    assert (
        sorted(request["don_code"] for request in receiver.requests())
        == CHANGED_ENTITIES
    )
    assert get_sorted_entities(read_csv_rows(folder, "logs/*")) == CHANGED_ENTITIES
    assert RELEASED_ROWS < set(read_published_rows(spark, folder))


def test_task_retry_resumes_without_duplicate_requests(spark, data, folder, receiver):
    recording_transport = receiver.service().transport

    def transport(request):
        if request["doncode"] == "revised" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return recording_transport(request)

    target = Target(
        str(folder), service=Service(transport, seconds_per_request=0, connections=1)
    )
    releases.incremental_release(spark, data, target=target)
    assert (
        sorted(request["don_code"] for request in receiver.requests())
        == CHANGED_ENTITIES
    )
    assert get_sorted_entities(read_csv_rows(folder, "logs/*")) == CHANGED_ENTITIES
    assert RELEASED_ROWS < set(read_published_rows(spark, folder))


def test_new_zeros_are_withheld_on_every_run(spark, data, folder):
    def run_release():
        cells_df = releases.release_without_zeros(
            spark, data, target=Target(str(folder))
        )
        rows = cells_df.where(cells_df.kpi_code == KPI_CODE).collect()
        return {row.doncode: (row.value, row.outcome) for row in rows}

    first, second = run_release(), run_release()
    assert first["to zero"] == second["to zero"] == (5, "withheld")
    assert first["new zero"] == second["new zero"] == (None, "withheld")
    assert (first["blanked"], second["blanked"]) == (
        (None, "sent"),
        (None, "unchanged"),
    )
    assert get_sorted_entities(read_csv_rows(folder, "logs/*")) == [
        "added",
        "blanked",
        "revised",
        "zero blanked",
    ]


def test_refresh_published_year_does_not_add_measures(spark, tables, folder):
    tables.register("A")
    tables.save("A", REACH, [2], last_year=2022)
    tables.save("A", FINANCE, [3], last_year=2022)
    tables.publish("A", REACH, 1, year=2022)
    tables.publish("A", FINANCE, 7, year=2023)
    data_dir = tables.write()
    target = Target(str(folder))
    assert releases.refresh_published_year(spark, data_dir, target=target).count() == 1
    assert read_published_rows(spark, folder) == [("A", 2022, 2), ("A", 2023, 7)]
    assert releases.refresh_published_year(spark, data_dir, target=target).isEmpty()


def test_full_release_overwrites_only_its_year(spark, data, folder):
    target = Target(str(folder))
    years = (2022, 2023, 2023)
    row_counts = [
        releases.full_release(spark, data, year=year, target=target).count()
        for year in years
    ]
    stored_df = Table(Publisher.open(spark, target).folder / "full_release").read()
    assert collect_rows(stored_df.groupBy("kpi_year").count()) == [
        (2022, row_counts[0]),
        (2023, row_counts[1]),
    ]
    estimate = json.loads(next(folder.glob("runs/2022_*/estimate.json")).read_text())
    assert estimate == {"cells": row_counts[0], "minutes": row_counts[0] * 0.5 / 60}


def test_dry_run_retries_only_rejected_cells(spark, tables, data, folder):
    tables.attempt("revised", 1, status=503)
    tables.attempt("added", 1, status=None)
    tables.attempt("added", 1)
    tables.write()
    first_df = releases.publish_cells(spark, data, out=str(folder))
    assert first_df.count() == len(CHANGED_ENTITIES)
    second_df = releases.publish_cells(spark, data, out=str(folder))
    assert collect_rows(second_df, "doncode", "status", "stored_value") == [
        ("revised", 503, 5)
    ]


def test_release_from_replies_quarantines_malformed_bodies_and_is_idempotent(
    spark, tables, folder
):
    tables.reply('[{"KPI_DON_code": "A"}]', "entities", None, None)
    tables.reply('[{"doncode": "A", "value": 4.5}]', year=2022)
    # Intentionally truncated JSON body.
    tables.reply('[{"doncode": "A", "value": 9}')
    data_dir = tables.write()
    target = Target(str(folder))
    changes_df = releases.release_from_replies(spark, data_dir, target=target)
    assert collect_rows(changes_df) == [("A", 2023, KPI_CODE, 4, "I", None)]
    assert releases.release_from_replies(spark, data_dir, target=target).isEmpty()
    assert read_published_rows(spark, folder) == [("A", 2023, 4)]
    quarantine_df = Table(Publisher.open(spark, target).folder / "quarantine").read()
    assert collect_rows(quarantine_df, "reason") == [("bad_body",)]


def test_invalid_input_schema_fails_release_before_any_write(spark, data, folder):
    overrides = pa.table({"seq": [1], "doncode": ["A"], "value": ["12"]})
    pq.write_table(overrides, Path(data) / "manual_overrides.parquet" / "0.parquet")
    error_pattern = "kpi_year must be int but is missing.*value must be bigint"
    with pytest.raises(SchemaError, match=error_pattern):
        releases.incremental_release(spark, data, target=Target(str(folder)))
    assert not folder.exists()


def test_production_requires_folder_and_analyst(spark, data, folder):
    with pytest.raises(ValueError, match="folder"):
        Target(environment=PRODUCTION)
    with pytest.raises(ValueError, match="analyst"):
        releases.incremental_release(
            spark, data, target=Target(str(folder), PRODUCTION)
        )


def test_dry_run_cannot_write_to_production_folder(spark, data, folder):
    Publisher.open(spark, Target(str(folder), PRODUCTION), "someone")
    with pytest.raises(ValueError, match="belongs to production"):
        releases.publish_cells(spark, data, out=str(folder))
