"""Tests that streaming results are independent of input order, micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from jobatlas import catalog
from jobatlas.schemas import SCORE_COLUMN
from jobatlas.sources import storage
from jobatlas.sources.tables import TableReader
from jobatlas.streaming import alerts, monitors, queries
from tests.helpers import (
    assert_matches_sql,
    at,
    connect_duckdb,
    failing_call,
    rows,
    write_part_file,
)
from tests.odd_tables import odd_tables

STREAMED_TABLES = ("raw_postings", "snapshot_runs", "board_listings")

JOBS = {
    "stream_seniority_summary": lambda reader, out_dir: monitors.seniority_summary(
        reader.stream("raw_postings", 1), out_dir
    ),
    "stream_rolling_skill_demand": lambda reader, out_dir: monitors.rolling_skill_demand(
        reader.stream("raw_postings", 1), out_dir
    ),
    "stream_presence_spells": lambda reader, out_dir: monitors.presence_sessions(
        reader.stream("raw_postings", 1), out_dir
    ),
    "stream_snapshot_completion": lambda reader, out_dir: monitors.snapshot_completion(
        reader.stream("snapshot_runs", 1), reader.stream("raw_postings", 1), out_dir
    ),
    "stream_search_alerts": lambda reader, out_dir: alerts.search_alerts(
        reader.stream("board_listings", 1),
        reader.read("saved_searches"),
        out_dir,
        reader.profile("default"),
    ),
}


def write_micro_batches(folder: str, num_batches: int = 3):
    """Write the edge-case tables in random row order, yielding after each micro-batch of the streamed tables."""
    tables = odd_tables()
    for name, records in tables.items():
        random.Random(7).shuffle(records)
        if name not in STREAMED_TABLES:
            write_part_file(folder, name, records)
    for batch_index in range(num_batches):
        for name in STREAMED_TABLES:
            write_part_file(folder, name, tables[name][batch_index::num_batches])
        yield batch_index


def delete_last_commit(out_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = Path(out_dir, "checkpoint", "commits")
    last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", JOBS)
def test_restarts_and_replayed_batches_do_not_change_result(spark, folder, name):
    reader = TableReader(spark, folder)
    out_dir = f"{folder}/out"
    for batch_index in write_micro_batches(folder):
        result_df = JOBS[name](reader, out_dir).drain()
        if batch_index == 1:
            delete_last_commit(out_dir)
    assert result_df.count() > 0
    assert_matches_sql(result_df, catalog.load_sql_statements()[name], folder)


@pytest.mark.parametrize(
    "name, commit",
    [
        ("stream_seniority_summary", "switch_text"),
        ("stream_rolling_skill_demand", "move"),
    ],
)
def test_crash_between_state_and_totals_commits_does_not_double_count(
    spark, folder, name, commit
):
    reader = TableReader(spark, folder)
    out_dir = f"{folder}/out"
    list(write_micro_batches(folder))
    with failing_call(storage, commit, after=1), pytest.raises(StreamingQueryException):
        JOBS[name](reader, out_dir).drain()
    assert_matches_sql(
        JOBS[name](reader, out_dir).drain(), catalog.load_sql_statements()[name], folder
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_seniority_summary",
        "stream_rolling_skill_demand",
        "stream_presence_spells",
    ],
)
def test_small_batch_updates_only_affected_state_rows(spark, folder, name):
    hit = {"hit_id": 1, "ingested_at_utc": at(), "matchedKeywords": ["SQL"]}
    write_part_file(
        folder, "raw_postings", [hit | {"jobId": str(job_id)} for job_id in range(300)]
    )
    query = JOBS[name](TableReader(spark, folder), f"{folder}/out").start(
        every="100 milliseconds"
    )
    try:
        for job_id in ("new", "newer"):
            query.processAllAvailable()
            write_part_file(folder, "raw_postings", [hit | {"jobId": job_id}])
        query.processAllAvailable()
    finally:
        query.stop()
    states = [
        state
        for batch in query.recentProgress
        if batch.numInputRows == 1
        for state in batch.stateOperators
    ]
    assert (
        max(state.numRowsTotal for state in states) > 300
        and max(state.numRowsUpdated for state in states) <= 7
    )


def test_session_splits_only_when_gap_exceeds_limit(spark, folder):
    offsets = [0, 0, 60, 120, 180.000001, 200]
    write_part_file(
        folder,
        "raw_postings",
        [{"jobId": "a", "ingested_at_utc": at(seconds=offset)} for offset in offsets],
    )
    sessions_df = monitors.presence_sessions(
        TableReader(spark, folder).stream("raw_postings"), f"{folder}/out", 60
    ).drain()
    assert rows(sessions_df) == [
        ("a", at(), at(seconds=120), 4),
        ("a", at(seconds=180.000001), at(seconds=200), 2),
    ]


def test_running_query_reclassifies_updated_posting(spark, folder):
    def write_hit(hit_id: int, day: int, title: str) -> None:
        hit = {
            "hit_id": hit_id,
            "ingested_at_utc": at(day),
            "jobId": "1",
            "jobTitle": title,
        }
        write_part_file(folder, "raw_postings", [hit])

    write_hit(1, 1, "Junior")
    job = monitors.seniority_summary(
        TableReader(spark, folder).stream("raw_postings"), f"{folder}/out"
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(job.result()) == [("junior", 1, None)]
        for hit in ((2, 5, "Senior"), (3, 2, "Mid, but fetched before the edit")):
            write_hit(*hit)
            query.processAllAvailable()
            assert rows(job.result()) == [("senior", 1, None)]
    finally:
        query.stop()


def test_seniority_summary_uses_native_state_operator(spark, folder):
    for day, title in enumerate(("Junior", "Senior")):
        write_part_file(folder, "raw_postings", [(day, 1, at(day), "1", title)])
    job = JOBS["stream_seniority_summary"](TableReader(spark, folder), f"{folder}/out")
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    operators = {
        state.operatorName
        for batch in query.recentProgress
        for state in batch.stateOperators
    }
    assert operators == {"stateStoreSave"}
    assert rows(job.result()) == [("senior", 1, None)]


def test_seniority_summary_handles_nulls_duplicates_and_ties(spark, folder):
    def ingest_and_summarize(*hits: tuple) -> list[tuple]:
        columns = "hit_id", "snapshot_id", "jobId", "jobTitle", SCORE_COLUMN
        write_part_file(
            folder,
            "raw_postings",
            [dict(zip(columns, hit), ingested_at_utc=at()) for hit in hits],
        )
        return rows(
            JOBS["stream_seniority_summary"](
                TableReader(spark, folder), f"{folder}/out"
            ).drain()
        )

    hits = [
        (5, 2, "1", "Junior", 10.9),
        (6, 2, None, "Senior", 50.0),
        (7, None, "", None, float("nan")),
    ]
    initial_summary = [("junior", 1, 10.0), ("unspecified", 1, None)]
    assert ingest_and_summarize(*hits, *hits) == initial_summary
    assert ingest_and_summarize() == initial_summary
    assert ingest_and_summarize((5, 2, "1", "Senior", 90.0), *hits) == initial_summary
    assert ingest_and_summarize((5, 1, "1", "Mid", None), (4, 2, "", "Mid", -3.9)) == [
        ("mid", 2, -3.0)
    ]


def test_presence_sessions_use_native_state_operator(spark, folder):
    for days in ((0, 3, 20), (1,)):
        write_part_file(
            folder,
            "raw_postings",
            [{"jobId": "1", "ingested_at_utc": at(day)} for day in days],
        )
    job = JOBS["stream_presence_spells"](TableReader(spark, folder), f"{folder}/out")
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    operators = {
        state.operatorName
        for batch in query.recentProgress
        for state in batch.stateOperators
    }
    assert operators == {"stateStoreSave"}
    assert rows(job.result()) == [("1", at(0), at(3), 3), ("1", at(20), at(20), 1)]


def test_late_hit_merges_two_sessions(spark, folder):
    def ingest_and_sessionize(*days: int) -> list[tuple]:
        write_part_file(
            folder,
            "raw_postings",
            [{"jobId": "1", "ingested_at_utc": at(day)} for day in days],
        )
        return rows(
            JOBS["stream_presence_spells"](
                TableReader(spark, folder), f"{folder}/out"
            ).drain()
        )

    assert ingest_and_sessionize(0, 14) == [
        ("1", at(0), at(0), 1),
        ("1", at(14), at(14), 1),
    ]
    assert ingest_and_sessionize(7) == [("1", at(0), at(14), 3)]


def assert_announces_each_new_posting(alert_rows: list[tuple], folder: str) -> None:
    candidates_sql = catalog.expand_sql(
        """SELECT jobId, hit_id, $clean_title, companyName, $city, $seniority, jobUrl
           FROM raw_postings ANTI JOIN warehouse_jobs USING (jobId) WHERE jobId IS NOT NULL"""
    )
    candidate_rows = set(connect_duckdb(folder).execute(candidates_sql).fetchall())
    assert set(alert_rows) <= candidate_rows
    assert sorted(row[0] for row in alert_rows) == sorted(
        {row[0] for row in candidate_rows}
    )


def test_new_postings_query_emits_one_alert_per_posting(spark, data_dir):
    assert_announces_each_new_posting(
        rows(queries.stream_new_postings(spark, data_dir)), data_dir
    )


def test_replayed_batches_do_not_duplicate_or_retract_alerts(spark, folder):
    reader = TableReader(spark, folder)
    out_dir = f"{folder}/out"
    alert_rows = []
    for _ in write_micro_batches(folder):
        previous_rows = set(alert_rows)
        alert_rows = rows(
            alerts.new_postings(
                reader.stream("raw_postings"), reader.read("warehouse_jobs"), out_dir
            ).drain()
        )
        assert previous_rows < set(alert_rows)
        assert_announces_each_new_posting(alert_rows, folder)
        delete_last_commit(out_dir)
