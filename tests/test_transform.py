"""Tests for checking, validating and transforming snapshot files. The corrupt files are synthetic."""

import json
import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, repeat

from jobatlas.errors import BadSnapshotError, JobError, MissingInputError
from jobatlas.schemas import SCORE_COLUMN
from jobatlas.sources import processed, snapshot_files
from jobatlas.sources.outputs import read_parquet
from jobatlas.sources.processed import ProcessedFolder, read_csv
from jobatlas.sources.snapshot_files import LandingFolder, PackedFiles
from jobatlas.sources.tables import TableReader
from tests.helpers import frame, rows, make_snapshot_json

LATEST_ITEMS = [
    {
        "jobId": "1",
        "jobTitle": "⭐ Junior  Analyst",
        "location": "Łódź, PL",
        SCORE_COLUMN: 25,
        "matchedKeywords": ["a", "b"],
    },
    {"jobId": 1, "jobTitle": "Senior Repeat"},
    "page failed to load",
    {"jobId": "2", "jobTitle": "Lead", SCORE_COLUMN: 62.5},
    {
        "jobId": "3",
        "jobTitle": "Analyst",
        "experienceLevel": "Director",
        SCORE_COLUMN: "high",
    },
]
SNAPSHOT_FILES = {
    "warsaw [old] 100%.json": make_snapshot_json(
        [{"jobId": "9", "sector": None}], "2024-01-20T12:00:00+02:00"
    ),
    "gdańsk a+b.json": make_snapshot_json(LATEST_ITEMS, "2024-01-20T11:00:00+00:00"),
    "empty.json": make_snapshot_json([], "2024-01-01T00:00:00+00:00"),
    "cut_off.json": make_snapshot_json(LATEST_ITEMS, "2024-01-25T00:00:00+00:00")[:-20],
    "bare_list.json": json.dumps(LATEST_ITEMS),
    "zero + ł%.json": "",
}


@pytest.fixture
def landing(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("landing")
    for name, text in SNAPSHOT_FILES.items():
        (path / name).write_text(text, "utf-8")
    return LandingFolder(spark, str(path))


@pytest.fixture
def output(spark, folder):
    return ProcessedFolder(spark, folder)


def test_check_returns_status_for_every_file(landing):
    statuses = ["ok", "ok", "empty", "corrupt", "no_items", "corrupt"]
    assert dict(rows(landing.check(), "file_name", "status")) == dict(
        zip(SNAPSHOT_FILES, statuses)
    )


def test_strict_check_error_includes_corrupt_file_name(landing):
    with pytest.raises(BadSnapshotError, match="cut_off.json"):
        landing.check(strict=True)


def test_missing_landing_folder_raises_error(spark, folder):
    with pytest.raises(MissingInputError, match="landing folder"):
        LandingFolder(spark, f"{folder}/absent")


def test_small_files_are_coalesced_into_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(130 * cores):
        (tmp_path / f"{i}.json").write_text(make_snapshot_json([{"jobId": str(i)}]))
    elements_df = LandingFolder(spark, str(tmp_path)).elements().select("file_name")
    assert (
        elements_df.rdd.getNumPartitions() == 2 * cores
        and elements_df.distinct().count() == 130 * cores
    )


def test_unpack_round_trip_preserves_files(spark, odd_folder, folder):
    name_edge_cases = [
        ("ż" * 120, make_snapshot_json([{}])),
        ("a" * 200, ""),
        ("", "{}"),
        ("half._COPYING_", "{}"),
    ]
    files_df = TableReader(spark, odd_folder).read("snapshot_files")
    packed = PackedFiles(
        files_df.union(frame(spark, "snapshot_files", name_edge_cases))
    )
    unpacked = packed.unpack(f"{folder}/a b")
    assert rows(unpacked.all_files()) == rows(packed.all_files())
    assert unpacked.postings("ż" * 120).count() == 1
    with pytest.raises(JobError, match="exists"):
        packed.unpack(f"{folder}/a b")


def test_parsing_respects_json_value_types(spark):
    text = r"""{"items": 1, "items": [
        {"jobId": "first", "jobId": 12345678901234567890123, "jobTitle": "a\n\"b\"", "JOBURL": "x"},
        {"jobId": 7.0, "jobTitle": 5, "matchedKeywords": ["a", 1, null], "keywordMatchScorePercentage": 1e2}
    ]}"""
    items_df = PackedFiles(frame(spark, "snapshot_files", [("a", text)])).items()
    assert rows(
        items_df,
        "item_pos",
        "jobId",
        "jobTitle",
        "jobUrl",
        "matchedKeywords",
        SCORE_COLUMN,
    ) == [
        (0, "12345678901234567890123", 'a\n"b"', None, None, None),
        (1, None, None, None, ["a", None, None], 100.0),
    ]


def test_malformed_or_concatenated_json_is_marked_corrupt(spark):
    texts = [
        "{} {}",
        "{},{}",
        "{}]",
        "{},1]",
        "[{}",
        "{'items': []}",
        '{"items": [NaN]}',
        '{"items": [1,]}',
    ]
    texts += [
        '{"items": [], "other": NaN}',
        '{"items": [], "other": "a\tb"}',
        '{"items": [01]}',
        '{"items": []}]}',
    ]
    files = PackedFiles(frame(spark, "snapshot_files", zip(texts, texts)))
    assert dict(rows(files.check(), "file_name", "status")) == dict.fromkeys(
        texts, "corrupt"
    )


def test_oversized_and_deeply_nested_values_do_not_cause_data_loss(spark):
    nested_json = '{"a":[' * 5000 + "]}" * 5000
    values = {
        "long text": json.dumps("x" * 21_000_000),
        "long number": "9" * 1200,
        "deep": nested_json,
    }
    texts = {
        name: f'{{"items": [{{"jobId": {"7" * 40}, "jobTitle": {value}}}]}}'
        for name, value in values.items()
    }
    invalid_texts = {
        "bare": f"[{values['long number']}]",
        "broken": texts["deep"].replace("[]", "[,]"),
    }
    files = PackedFiles(frame(spark, "snapshot_files", (texts | invalid_texts).items()))
    statuses = dict(rows(files.check(), "file_name", "status"))
    assert statuses == dict.fromkeys(texts, "ok") | {
        "bare": "no_items",
        "broken": "corrupt",
    }
    expected_lengths = {"deep": None, "long number": None, "long text": 21_000_000}
    actual = rows(files.items().select("file_name", F.length("jobTitle"), "jobId"))
    assert actual == [
        (name, length, "7" * 40) for name, length in expected_lengths.items()
    ]


def test_parses_document_exceeding_variant_size_limit(spark):
    item = json.dumps({"jobDescription": "x" * 2**20})
    content = concat(
        lit('{"items": ['),
        repeat(lit(f"{item},"), col("id").cast("int")),
        lit("null]}"),
    )
    large_file_df = spark.range(130, 131).select(
        lit("huge").alias("file_name"), content.alias("content")
    )
    assert rows(PackedFiles(large_file_df).check(), "status", "actual_items") == [
        ("ok", 131)
    ]
