"""End-to-end CLI tests, from argument parsing to the printed JSON status."""

import json
import shlex

import pytest

from sparkspread import cli

_CLIENT_OPTION = "--client sparkspread.narration.stand_ins:headline_client"


@pytest.fixture
def run(spark, sample_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str, scale: str = "sf0.001") -> dict:
        assert (
            cli.main(
                [
                    *shlex.split(command),
                    "--data",
                    sample_dir(scale),
                    "--warehouse",
                    str(tmp_path),
                ]
            )
            == 0
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_no_pipes_flag_skips_pipe_report(run):
    assert list(run("report-infrastructure --commodity All --no-pipes")["outputs"]) == [
        "refineries"
    ]


def test_merged_catalog_can_be_refreshed(run):
    row_count = run("merge-catalog")["outputs"]["export"]["rows"]
    assert (
        run("refresh-catalog --as-of 2025-10-31")["outputs"]["report"]["rows"]
        == row_count
    )


@pytest.mark.parametrize(
    "command", ["seed-catalog", "refresh-catalog --as-of 2025-10-31"]
)
def test_storing_catalog_does_not_drop_commodities_from_report(run, command):
    report_command = "report-prices --as-of 2025-10-31"
    assert run(report_command, scale="sf0.01")["commodities_processed"] == 183
    run(command, scale="sf0.01")
    assert run(report_command, scale="sf0.01")["commodities_processed"] == 183


def test_report_combines_stored_and_input_prices_unless_stored_only(run, tmp_path):
    record = {
        "commodity_code": "WTI",
        "price_date": "2025-10-30",
        "price_value": 61.0,
        "source": "EIA",
    }
    (tmp_path / "one.json").write_text(
        json.dumps({**record, "ingested_at": "2025-10-31T01:00:00"})
    )
    baseline_count = run("report-prices --as-of 2025-10-31")["commodities_processed"]
    run(f"load-prices --json-lines {tmp_path}/one.json")
    assert (
        run("report-prices --as-of 2025-10-31")["commodities_processed"]
        == baseline_count
        > 1
    )
    with pytest.raises(FileNotFoundError, match="tables/catalog"):
        run("report-prices --as-of 2025-10-31 --stored-only")
    run("seed-catalog")
    assert (
        run("report-prices --as-of 2025-10-31 --stored-only")["commodities_processed"]
        == 1
    )


def test_sql_command_can_query_views(run):
    status = run(
        """sql "SELECT * FROM energy_price_dashboard_v WHERE commodity_code = 'WTI'" --as-of 2025-10-31"""
    )
    assert status["outputs"]["result"]["rows"] == 1


def test_sql_command_can_query_stored_tables(run):
    load_status = run("load-balances")
    assert (
        run('sql "SELECT * FROM balances"')["outputs"]["result"]["rows"]
        == load_status["written"]
    )
    assert (
        run('sql "SELECT * FROM quarantine_balances"')["outputs"]["result"]["rows"]
        == load_status["refused"]
    )


def test_named_query_respects_as_of_date(run):
    assert (
        run("query price_dashboard --as-of 2025-10-31")["outputs"]["result"]["rows"] > 0
    )
    assert (
        run("query price_dashboard --as-of 2020-01-01")["outputs"]["result"]["rows"]
        == 0
    )


def test_report_reads_price_table_after_load(run, tmp_path):
    record = {
        "commodity_code": "WTI",
        "price_date": "2020-01-01",
        "price_value": 61.0,
        "source": "EIA",
    }
    (tmp_path / "old.json").write_text(
        json.dumps({**record, "ingested_at": "2020-01-02T01:00:00"})
    )
    assert run("report-prices --as-of 2020-01-05")["commodities_processed"] == 0
    run(f"load-prices --json-lines {tmp_path}/old.json")
    assert run("report-prices --as-of 2020-01-05")["commodities_processed"] == 1


def test_compaction_is_noop_on_unfragmented_warehouse(run):
    run("write-signals")
    assert run("compact") == {"status": "completed", "outputs": {}, "errors": {}}


def test_list_command_prints_query_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "price_dashboard: Compare all commodities" in capsys.readouterr().out
