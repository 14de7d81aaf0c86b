"""End-to-end CLI tests, from an empty root directory to SQL queries on the warehouse."""

import logging
from pathlib import Path

import pandas as pd
import pytest

from jobatlas import catalog
from jobatlas.cli import main
from tests.helpers import make_snapshot_json


@pytest.fixture
def run(spark, folder, capsys):
    """Yield a helper that runs a command against the test's root directory, asserts success and returns stdout."""

    def run_command(*args: str) -> str:
        assert main([*args, "--root", folder]) == 0
        return capsys.readouterr().out

    yield run_command
    logging.getLogger("jobatlas").setLevel(logging.NOTSET)


def test_ingest_transform_load_and_query(run, folder, data_root):
    snapshot_name = run(
        "ingest",
        "--tables",
        f"{data_root}/sf0.01",
        "--as-of",
        "2024-01-31",
        "--max-items",
        "7",
    ).strip()
    assert snapshot_name == "warsaw_data_engineer_20240131_000000"
    run("transform", "--single-csv")
    assert len(pd.read_csv(f"{folder}/processed/jobs.csv")) == 7
    run("load")
    run("replay", "--snapshot", snapshot_name)
    assert len(run("superseded").splitlines()) == 1
    run("rebuild")
    run("catch-up")
    assert "7 postings" in run(
        "sql", "SELECT sum(postings) || ' postings' FROM v_daily_summary"
    )


def test_commands_read_from_landing_directory(run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text(
        make_snapshot_json([{"jobId": "1", "jobTitle": "Graduate ⭐"}]), "utf-8"
    )
    for command in (["validate", "--strict"], ["backfill"], ["transform"], ["watch"]):
        run(*command, "--landing", str(landing_dir))
    assert "Graduate is junior" in run(
        "sql", "SELECT jobTitleClean || ' is ' || seniority FROM jobs"
    )


def test_every_stage_reads_both_ingested_snapshots_and_landed_files(
    run, spark, folder, data_root
):
    snapshot_name = run(
        "ingest",
        "--tables",
        f"{data_root}/sf0.01",
        "--as-of",
        "2024-01-31",
        "--max-items",
        "3",
    ).strip()
    Path(folder, "raw", "landed.json").write_text(
        make_snapshot_json([{"jobId": "1", "applicantCount": 41}])
    )
    assert all(
        expected in run("check", "--strict")
        for expected in (snapshot_name, "landed.json")
    )
    for command in ("validate", "backfill", "watch"):
        run(command)
    assert [
        spark.read.parquet(f"{folder}/{output}").count()
        for output in ("validated", "backfill/postings")
    ] == [4, 4]
    run("widen", "--field", "applicants", "applicantCount", "bigint")
    assert "4 with 41" in run(
        "sql", "SELECT count(*) || ' with ' || sum(applicants) FROM jobs"
    )


def test_failed_command_exits_nonzero_and_logs_reason(run, folder, odd_folder, caplog):
    error_cases = {
        "There is no processed table": ["load"],
        "There is no snapshot": ["rebuild"],
        "no skill profile named typo": [
            "refresh",
            "--from-tables",
            "--tables",
            odd_folder,
            "--profile",
            "typo",
        ],
    }
    for expected_message, args in error_cases.items():
        assert main([*args, "--root", folder]) == 1
        assert expected_message in caplog.text


def test_query_writes_result_to_parquet(run, spark, folder, odd_folder):
    assert (
        main(
            [
                "query",
                "extract_cities",
                "--tables",
                odd_folder,
                "--output",
                f"{folder}/cities",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{folder}/cities").count() == 600
