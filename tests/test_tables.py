"""Test output tables and the audit archive under reruns, batch replays and interrupted writes."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from panelmend.folders import Location
from panelmend.plans import history, releases
from panelmend.sinks import table as table_module
from panelmend.sinks.audit_log import AuditArchive
from panelmend.sinks.table import Table, get_output_table
from panelmend.sources.tables import ATTEMPTS, Inputs
from tests.helpers import NOON, REACH, assert_tables_equal, collect_rows, run_statement


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


@pytest.fixture
def rows(spark):
    def create_df(*values):
        return spark.sql(
            f"VALUES {', '.join(map(str, values))} AS t (id, kpi_year, value)"
        )

    return create_df


def test_reading_missing_table_raises(location):
    assert not Table(location).exists()
    with pytest.raises(FileNotFoundError):
        Table(location).read()


def test_failed_write_leaves_previous_version_readable(location, rows):
    table = Table(location, ["kpi_year"])
    first_version_df = table.replace(rows((1, 2022, 10)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            rows((2, 2022, 20)).withColumn("value", raise_error("stopped").cast("int"))
        )
    assert collect_rows(table.read()) == [(1, 2022, 10)]
    assert collect_rows(table.replace(rows((3, 2023, 30)))) == [(3, 2023, 30)]
    assert collect_rows(first_version_df) == [(1, 2022, 10)]
    assert (location / "version=1").path in table.unused_folders()


def test_replace_years_overwrites_or_clears_only_listed_partitions(location, rows):
    table = Table(location, ["kpi_year"])
    table.replace(rows((1, 2021, 10), (2, 2022, 20), (3, 2023, 30)))
    table.replace_years(rows((4, 2022, 40)), [2022, 2023])
    assert collect_rows(table.read()) == [(1, 2021, 10), (4, 2022, 40)]


def test_append_is_idempotent_for_replayed_batch(location, rows):
    table = Table(location)
    for batch_id in (0, 1, 1):
        table.append(rows((batch_id, 2023, 0)), batch_id)
    previous_df = table.before_last_write()
    appended_df = table.last_write()
    assert (collect_rows(previous_df, "id"), collect_rows(appended_df, "id")) == (
        [(0,)],
        [(1,)],
    )


@pytest.mark.parametrize("large_share", [0, 100])
@pytest.mark.parametrize(("precedence", "winner"), [((), 4), (["value"], 9)])
def test_compaction_preserves_upserts(
    location, rows, monkeypatch, precedence, winner, large_share
):
    monkeypatch.setattr(table_module, "_MAX_APPENDED", 2)
    monkeypatch.setattr(table_module, "_LARGE_SHARE", large_share)
    table = Table(location, ["kpi_year"], key=["id", "kpi_year"], precedence=precedence)
    unchanged_rows = [(i, 2022, i) for i in range(2000)]
    table.replace(rows(*unchanged_rows, (1, 2023, 5)))
    for batch_id, value in enumerate([3, 9, 1, 2, 4]):
        table.upsert(rows((1, 2023, value), (10 + batch_id, 2023, 0)), batch_id)
    inserted_rows = [(10 + batch_id, 2023, 0) for batch_id in range(5)]
    assert collect_rows(Table(location).read()) == sorted(
        [*unchanged_rows, (1, 2023, winner), *inserted_rows]
    )
    assert table.unused_folders()


def test_compaction_preserves_all_appended_rows(location, rows, monkeypatch):
    monkeypatch.setattr(table_module, "_MAX_APPENDED", 2)
    table = Table(location)
    for batch_id in range(5):
        table.append(rows((1, 2023, 0)), batch_id)
    assert (table.before_last_write().count(), table.last_write().count()) == (4, 1)


def test_existing_files_are_never_overwritten(location):
    (location / "note").write_text("first")
    with pytest.raises(FileExistsError):
        (location / "note").write_text("second")
    assert (location / "note").read_text() == "first"


def test_backfilling_one_year_replaces_only_that_year(spark, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    tables.register("A")
    tables.save("A", REACH, [4, None, None])
    releases.backfill_releases(spark, tables.write(), first_year=2022, out=output_dir)
    tables.save("A", REACH, [8, None])
    releases.backfill_releases(spark, tables.write(), first_year=2023, out=output_dir)
    stored_df = (
        get_output_table(spark, output_dir, "releases")
        .read()
        .where(col("kpi_code") == REACH)
    )
    assert collect_rows(stored_df, "kpi_year", "value") == [(2022, 4), (2023, 6)]


def test_archive_retains_previous_runs_without_duplicates(spark, tables, tmp_path):
    output_dir = tmp_path / "out"
    tables.attempt("A", None)
    tables.attempt("B", 2**63 - 1, status=503)
    history.write_audit_log(spark, tables.write(), out=str(output_dir))
    tables.attempt("late", 0, at=NOON - timedelta(days=1))
    tables.attempt("C", 1, run=2, at=NOON + timedelta(days=40))
    assert (
        history.write_audit_log(spark, tables.write(), out=str(output_dir)).count() == 7
    )

    archive = AuditArchive(Location(spark, str(output_dir / "audit_log")))
    first_run_df = archive.read_run(2023, "20240630_120000").where(
        "log_kind = 'attempted'"
    )
    assert collect_rows(first_run_df, "doncode", "value") == [
        ("A", None),
        ("B", 2**63 - 1),
        ("late", 0),
    ]
    accepted_csv = "".join(
        map(Path.read_text, output_dir.glob("audit_log/*/*/log_kind=accepted/*/*.csv"))
    )
    assert f"1,1,20240630_120000,A,{REACH}_IP,\n" in accepted_csv


def test_incremental_add_matches_full_load_and_skips_unaffected_months(
    spark, tables, location, monkeypatch
):
    tables.attempt("A", 1)
    tables.attempt("B", 2, run=2, at=NOON + timedelta(days=1))
    tables.attempt("C", 3, run=3, at=NOON + timedelta(days=40))
    archive = AuditArchive(location)
    inputs = Inputs(spark, tables.write())
    archive.add(inputs.read(ATTEMPTS))
    tables.attempt("earlier", 4, status=503, at=NOON - timedelta(hours=1))
    tables.attempt("later", 5, run=3, at=NOON + timedelta(days=41))
    tables.write()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "replace_parts")
        archive.add(inputs.read(ATTEMPTS))

    # Temporarily corrupt August's logs to verify that the add does not read them.
    august_backup = {
        file: file.read_bytes()
        for file in Path(location.path).glob("*/*202408/*/*/*.csv")
    }
    for file, content in august_backup.items():
        file.write_bytes(bytes(len(content)))
    archive.add(inputs.read(ATTEMPTS))
    for file, content in august_backup.items():
        file.write_bytes(content)
    assert august_backup
    assert_tables_equal(archive.read(), run_statement("write_audit_log", inputs.folder))


def test_retry_completes_interrupted_directory_move(spark, location, monkeypatch):
    original_move = Location._move_to

    def move_then_fail(source, target):
        original_move(source, target)
        if target.path.endswith(".parquet"):
            raise RuntimeError("the job is stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Location, "_move_to", move_then_fail)
        location.write_rows(spark.range(9, numPartitions=3).write)
    assert not location.is_written()
    location.write_rows(spark.range(100).write)
    assert collect_rows(spark.read.parquet(location.path)) == [(i,) for i in range(9)]


def test_archive_round_trips_edge_case_entity_codes(spark, tables):
    codes = [
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\rb",
        "a\r\nb",
        "\n",
        "#a",
        "null",
        "\ta,",
    ]
    codes.append("x" * 50_000)
    for code in codes:
        tables.attempt(code, 1, status=None)
    audit_log_df = history.write_audit_log(spark, tables.write())
    assert [
        code for _, code in collect_rows(audit_log_df, "attempt_id", "doncode")
    ] == codes
