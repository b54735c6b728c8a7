"""End-to-end tests from CSV inputs to CSV outreach lists, verified with Python's csv module."""

import csv
from pathlib import Path

import pytest

from screenreach import cli
from screenreach.incremental import RecordStore
from screenreach.plans import lists
from screenreach.sources.keyed_table import KeyedTable
from tests.examples import EXAMPLE_RECORDS, EXAMPLE_REASONS, generate_messy_records
from tests.support import to_multiset, run_reference_sql, write_file

HEADERS = {
    "exams": ["ID", "年齡", "現住地行政區", "篩檢日期", "篩檢結果"],
    "socio": ["ID", "EDUCATION", "ECONMIC"],
    "calls": ["ID", "area", "invite_items", "trace_time", "state", "memo"],
    # The extra source columns conflict with the job's column names and Spark's identifier syntax.
    "invitees": ["ID", "未篩含首篩名單", "route", "tel. `home`", "state"],
}

LIST_NAMES = {
    "sms": "簡訊名單",
    "first_time": "首篩_電訪名單",
    "high_potential": "高潛力_電訪名單",
    "low_potential": "低潛力_電訪名單",
    "unreachable": "電話錯誤、空號、死亡名單",
    "unprocessable": "模型無法處理名單",
}

FIXED_ROUTES = {
    "first_time": "first_time",
    "regular": "sms",
    "refused": "sms",
    "unreachable": "unreachable",
    "no_history": "unprocessable",
    "no_address": "unprocessable",
    "unseen_district": "unprocessable",
}


class Stop(Exception):
    pass


def write_inputs(input_dir: Path, records: dict) -> dict[str, str]:
    return {
        kind: write_file(input_dir / f"{kind}.csv", [HEADERS[kind], *records[kind]])
        for kind in HEADERS
    }


def read_list(output_dir: Path, route: str) -> tuple[list[str], list[tuple]]:
    headers, rows = set(), []
    for part_file in (output_dir / LIST_NAMES[route]).rglob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *records = map(tuple, csv.reader(file))
        headers.add(header)
        rows += records
    (header,) = headers
    return list(header), rows


def test_single_list_is_overwritten_and_keeps_header_when_empty(
    spark, worked_dir, empty_dir, tmp_path
):
    header = ["row_seq", "id", "first_flag", "full_name", "phone", "note"]
    lists.sms_list(spark, worked_dir, str(tmp_path))
    assert sorted(row[1] for row in read_list(tmp_path, "sms")[1]) == ["D", "F", "K"]
    lists.sms_list(spark, empty_dir, str(tmp_path))
    assert read_list(tmp_path, "sms") == (header, [])


def test_cli_imports_tables_and_runs_job(spark, tmp_path, capsys):
    inputs = write_inputs(tmp_path, EXAMPLE_RECORDS)
    tables_dir = str(tmp_path / "tables")
    assert cli.main(["check", *inputs.values(), str(tmp_path)]) == 0
    assert cli.main(["import", *inputs.values(), tables_dir]) == 0
    assert cli.main(["triage_invitees", tables_dir, str(tmp_path)]) == 0
    triage_df = spark.read.parquet(f"{tmp_path}/results/triage_invitees")
    assert dict(triage_df.select("id", "reason").collect()) == EXAMPLE_REASONS

    assert cli.main(["validate_uploads", tables_dir, str(tmp_path)]) == 1
    assert "uploads input is absent" in capsys.readouterr().err
    assert cli.main(["import", *inputs.values(), tables_dir]) == 1
    assert "already holds" in capsys.readouterr().err


def test_cli_merges_and_streams(spark, worked_dir, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    spark.read.parquet(f"{worked_dir}/calls.parquet").write.parquet(inbox_dir)
    assert cli.main(["merge", worked_dir, "1", f"{tmp_path}/merged"]) == 0
    assert (
        cli.main(
            ["stream", "call_years", inbox_dir, worked_dir, f"{tmp_path}/streamed"]
        )
        == 0
    )

    expected = run_reference_sql("prepare_call_years", worked_dir)
    streamed_df = KeyedTable(
        spark, f"{tmp_path}/streamed/call_years", ("id", "call_year")
    ).read()
    for call_years_df in (
        RecordStore(spark, f"{tmp_path}/merged").call_years(),
        streamed_df,
    ):
        assert to_multiset(call_years_df) == to_multiset(
            row.values() for row in expected
        )
    assert (
        cli.main(["triage_store", worked_dir, f"{tmp_path}/merged", str(tmp_path)]) == 0
    )
    triage_df = spark.read.parquet(f"{tmp_path}/results/triage_store")
    assert dict(triage_df.select("id", "reason").collect()) == EXAMPLE_REASONS


def test_cli_accepts_config_and_job_options(spark, worked_dir, tmp_path):
    config = tmp_path / "programme.toml"
    config.write_text(
        "[rules]\nhigh_potential_cut = 1.0\n[model]\ntrees = 2\noversample = false\n"
    )
    inputs = write_inputs(tmp_path, EXAMPLE_RECORDS)
    output_dir = tmp_path / "lists"
    assert (
        cli.main(["route", *inputs.values(), str(output_dir), "--config", str(config)])
        == 0
    )
    assert sorted(row[0] for row in read_list(output_dir, "low_potential")[1]) == list(
        "GIJL"
    )

    assert (
        cli.main(["outcome_forecast", worked_dir, str(tmp_path), "--years-ahead", "2"])
        == 0
    )
    forecast_df = spark.read.parquet(f"{tmp_path}/results/outcome_forecast")
    assert {row.years_ahead for row in forecast_df.collect()} == {1, 2}
