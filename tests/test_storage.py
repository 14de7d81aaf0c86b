"""Tests for table reads, output writes and the shared work directory."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from jobatlas.analytics import queries
from jobatlas.errors import JobError, MissingInputError
from jobatlas.schemas import PROCESSED_POSTING_SCHEMA
from jobatlas.session import get_missing_defaults
from jobatlas.sources import storage, tables
from jobatlas.sources.outputs import overwrite_parquet
from jobatlas.sources.processed import read_csv, write_csv
from tests.helpers import (
    at,
    read_files_recursively,
    frame,
    sort_records,
    rows,
    write_part_file,
)


@pytest.fixture
def batch(spark):
    return lambda values: frame(spark, "key bigint, value string", values.items())


def test_overwrite_exposes_only_committed_output_and_retains_old_files(spark, folder):
    path = f"{folder}/numbers.parquet"

    def read_with_spark_and_pandas() -> tuple[list, list]:
        return rows(spark.read.parquet(path)), pd.read_parquet(path)["id"].tolist()

    overwrite_parquet(spark.range(1), path)
    original_files = read_files_recursively(folder)
    with pytest.raises(PySparkException, match="disk full"):
        overwrite_parquet(
            spark.range(5).where("assert_true(id < 4, 'disk full') IS NULL"), path
        )
    assert read_with_spark_and_pandas() == ([(0,)], [0])
    overwrite_parquet(spark.range(7, 8), path)
    assert read_with_spark_and_pandas() == ([(7,)], [7])
    assert set(original_files.values()) < set(read_files_recursively(folder).values())


def test_overwrite_rejects_directory_with_unrelated_files(spark, folder):
    Path(folder, "notes.txt").write_text("not the job's file")
    with pytest.raises(JobError, match="not replaced"):
        overwrite_parquet(spark.range(1), folder)
    assert [path.name for path in read_files_recursively(folder)] == ["notes.txt"]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_special_characters(spark, folder, single_file):
    rng = random.Random(2)
    chars = "a,\"\\\n\r\t #|'ż🟠\N{LINE SEPARATOR}\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [
        tuple("".join(rng.choices(chars, k=rng.randint(1, 6))) for _ in range(3))
        for _ in range(1500)
    ]
    columns = ("jobId", "companyName", "jobUrl")
    postings_df = frame(
        spark, "processed_postings", [dict(zip(columns, values)) for values in texts]
    ).repartition(3)
    csv_path = f"{folder}/jobs.csv"
    write_csv(postings_df.limit(5), csv_path, not single_file)
    write_csv(postings_df, csv_path, single_file)

    assert rows(read_csv(spark, csv_path), *columns) == sort_records(texts)
    part_files = (
        [Path(csv_path)] if single_file else list(Path(csv_path).glob("part-*.csv"))
    )
    actual = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == PROCESSED_POSTING_SCHEMA.names and {
            len(record) for record in records
        } == {13}
        actual += [(record[0], record[2], record[12]) for record in records]
    assert sorted(actual) == sorted(texts)
    assert len(part_files) == (1 if single_file else 3)


def test_missing_table_error_includes_table_name(spark, folder):
    with pytest.raises(MissingInputError, match="raw_postings table"):
        tables.TableReader(spark, folder).read("raw_postings")


def test_supports_large_skill_and_rule_tables(spark, folder):
    row_ids = range(10_001)
    write_part_file(
        folder,
        "skill_profiles",
        [(i, f"profile {i // 2}", f"skill{i}") for i in row_ids],
    )
    write_part_file(
        folder,
        "seniority_rules",
        [(i, "long", "title", f"skill{i}", "mid") for i in row_ids],
    )
    write_part_file(
        folder,
        "board_listings",
        [{"listing_id": 1, "jobTitle": "SKILL10000 and skill7"}],
    )
    write_part_file(folder, "raw_postings", [(1, 1, at(), "1", "skill10000")])
    assert tables.TableReader(spark, folder).profile("profile 3").keywords == [
        "skill6",
        "skill7",
    ]
    assert rows(queries.best_profile_per_listing(spark, folder)) == [
        (1, "profile 5000", 100, ["skill10000"], 2)
    ]
    assert rows(queries.seniority_rule_impact(spark, folder)) == [
        ("long", "unspecified", "mid", 1)
    ]


def test_reading_tables_does_not_modify_session_config(spark, odd_folder):
    session = spark.newSession()
    missing_defaults = get_missing_defaults(session)
    tables.TableReader(session, odd_folder).read("raw_postings")
    assert get_missing_defaults(session) == missing_defaults != {}


def test_work_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert storage.new_work_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"}), "x"
    ).startswith("hdfs:///work/x-")
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        storage.new_work_path(make_cluster_session({}), "x")
