"""Tests for the CLI and its configuration file."""

import json

import pytest

from panelmend.cli import main
from panelmend.config import Config
from panelmend.jobs import JOBS
from tests.helpers import REACH, collect_rows


@pytest.fixture
def config_file(tmp_path):
    def write_config(**sections):
        path = tmp_path / "config.json"
        path.write_text(json.dumps(sections))
        return str(path)

    return write_config


def run_cli_expecting_error(args, capsys):
    with pytest.raises(SystemExit):
        main(args)
    return capsys.readouterr()


def test_help_lists_all_jobs(capsys):
    help_text = run_cli_expecting_error(["--help"], capsys).out
    assert [name for name in JOBS if name not in help_text] == []


def test_passes_options_and_policy_to_job(spark, tables, tmp_path, config_file):
    tables.register("A")
    tables.save("A", REACH, [100, 4, None], last_year=2021)
    config_path = config_file(policy={"lookback": 1, "reach_codes": [REACH]})
    output_path = str(tmp_path / "result")
    main(
        [
            "prepare_release",
            tables.write(),
            "--year",
            "2021",
            "--config",
            config_path,
            "--save",
            output_path,
        ]
    )
    assert (REACH, 4) in collect_rows(
        spark.read.parquet(output_path), "kpi_code", "value"
    )


def test_production_requires_confirm_flag(spark, tables, tmp_path, config_file, capsys):
    tables.register("A")
    tables.save("A", REACH, [4])
    production_dir = tmp_path / "production"
    config_path = config_file(
        environments={"production": {"folder": str(production_dir)}}
    )
    release_args = [
        "incremental_release",
        tables.write(),
        "--config",
        config_path,
        "--analyst",
        "someone",
    ]
    assert (
        "--confirm"
        in run_cli_expecting_error(
            [*release_args, "--environment", "production"], capsys
        ).err
    )
    assert not production_dir.exists()
    main([*release_args, "--environment", "production", "--confirm"])
    assert f"{REACH}_IP" in capsys.readouterr().out
    assert len(list(production_dir.glob("logs/*.csv"))) == 1


def test_config_errors_name_the_offending_key(config_file, capsys):
    config_path = config_file(policy={"look_back": 2})
    assert (
        "look_back"
        in run_cli_expecting_error(
            ["prepare_release", "data", "--config", config_path], capsys
        ).err
    )
    assert (
        "base_url"
        in run_cli_expecting_error(["fetch_from_service", "data"], capsys).err
    )


def test_only_publishing_is_rate_limited_and_uses_write_key(config_file):
    config_path = config_file(
        environments={"staging": {"base_url": "https://example.invalid"}}
    )
    staging = Config.load(config_path).environment("staging")
    services = staging.source(), staging.target().service
    assert [(s.transport.key_variable, s.seconds_per_request) for s in services] == [
        ("PANELMEND_READ_KEY", 0),
        ("PANELMEND_WRITE_KEY", 0.5),
    ]
