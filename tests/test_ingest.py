"""Tests for bad-record handling in the ingestion jobs. The malformed files and responses are synthetic."""

import json

import pytest

from panelmend.operators import indicators
from panelmend.plans import audits, ingest, panels
from panelmend.policy import Policy
from panelmend.sinks.table import get_output_table
from panelmend.sources.tables import CATALOG, LOG_FILES
from tests.helpers import REACH, collect_rows

LOG_FILE_NAME = "imputed_values_2023_05_09_2024_18_33_37.csv"


def test_reports_skipped_files_and_malformed_lines(spark, tables, tmp_path):
    tables.add(
        LOG_FILES,
        (f"plain/{LOG_FILE_NAME}", "A,X_IP,1\r\nB,X,2\r\nC,X_IP,nan\r\nD,X_"),
        (f"indexed/{LOG_FILE_NAME}", ",0,1,2\n0,A,X_IP,12.0\nA,X_IP,3\n"),
        (f"stacked/{LOG_FILE_NAME}", ",0\n0,A\n1,X_IP\n2,-4\n,0\n0,B\n"),
        (f"empty/{LOG_FILE_NAME}", '""\n'),
        ("notes.csv", "A,X_IP,1\n"),
    )
    records_df = ingest.read_run_logs(spark, tables.write(), out=str(tmp_path))
    assert collect_rows(records_df, "doncode", "position", "value") == [
        ("A", 0, -4),
        ("A", 0, 1),
        ("A", 0, 12),
        ("C", 1, None),
    ]
    assert collect_rows(
        get_output_table(spark, str(tmp_path), "log_problems").read()
    ) == [
        (f"indexed/{LOG_FILE_NAME}", "broken_line", 3, "A,X_IP,3"),
        ("notes.csv", "skipped_file", None, None),
        (f"plain/{LOG_FILE_NAME}", "broken_line", 2, "B,X,2"),
        (f"plain/{LOG_FILE_NAME}", "broken_line", 4, "D,X_"),
        (f"stacked/{LOG_FILE_NAME}", "broken_line", 6, "0,B"),
    ]


def test_preserves_json_number_literals_and_rejects_malformed_responses(
    spark, tables, tmp_path
):
    tables.reply(
        '[{"value": 18655970.070}, {"value":1e400}, {"value":"\\"value\\":1.50"}]'
    )
    tables.reply('[{"value": 1.}]')
    observations_df = ingest.read_observations(spark, tables.write(), out=str(tmp_path))
    assert collect_rows(observations_df, "position", "value", "number") == [
        (0, "18655970.070", 18655970.07),
        (1, "1e400", None),
        (2, '"value":1.50', None),
    ]
    rejected_df = get_output_table(
        spark, str(tmp_path), "rejected_value_replies"
    ).read()
    assert collect_rows(rejected_df, "body", "reason") == [
        ('[{"value": 1.}]', "bad_body")
    ]


def test_every_save_is_either_valid_or_quarantined(spark, tables, tmp_path):
    tables.register("A")
    tables.save("A", REACH, [1, "n/a", " "])
    audits.validate_observations(spark, tables.write(), out=str(tmp_path))
    checked_df = get_output_table(spark, str(tmp_path), "checked_values").read()
    assert collect_rows(checked_df, "seq", "outcome") == [
        (1, "valid"),
        (2, "quarantine"),
        (3, "valid"),
    ]


def test_appends_new_indicator_after_standard_columns(spark, tables):
    tables.add(CATALOG, ("KPI_New.Reach", "NS Reach - CPD", None, None))
    tables.register("A")
    panel_df = panels.build_panel(spark, tables.write())
    assert panel_df.columns[-2:] == ["kpi_reviewdate", "kpi_new.reach"]
    assert collect_rows(panel_df, "row_key") == [
        (f"A{year}.0",) for year in range(2020, 2024)
    ]


def test_custom_policy_outputs_only_its_indicator_columns(spark, tables):
    policy = Policy(
        reach_codes=("Meals",), governance_codes=("Staff",), finance_codes=("Income",)
    )
    panel_df = panels.build_panel(spark, tables.write(), policy=policy)
    assert panel_df.columns[-4:] == ["iso_3", "income", "meals", "staff"]


def test_indicator_limit_applies_only_to_codes_with_a_family(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(indicators, "MAX_INDICATORS", 2)
    tables.add(CATALOG, *[(code, None, None, None) for code in "ABC"])
    tables.register("A")
    tables.save("A", "C", [1])
    tables.save("A", "Z", [1])
    rejected_df = audits.validate_observations(spark, tables.write())
    assert collect_rows(rejected_df, "kpi_code", "reason") == [("Z", "unknown_code")]
    tables.add(CATALOG, *[(code, "Metadata", None, None) for code in "DEF"])
    with pytest.raises(ValueError, match="more than 2 indicators"):
        panels.build_panel(spark, tables.write())


def test_reads_large_responses_and_logs_without_truncation(spark, tables):
    num_records = 400_000
    tables.reply(
        json.dumps([{"doncode": f"E{n}", "value": n + 0.5} for n in range(num_records)])
    )
    tables.add(
        LOG_FILES,
        (
            LOG_FILE_NAME,
            "".join(f",0\n0,É{n}\n1,X_IP\n2,{n}\n" for n in range(num_records)),
        ),
    )
    data_dir = tables.write()
    for df in (
        ingest.read_observations(spark, data_dir),
        ingest.read_run_logs(spark, data_dir),
    ):
        assert df.where("floor(double(value)) = position").count() == num_records
