"""Tests for line deduplication over sorted runs."""

import random

import pytest

from jobatlas.errors import JobError
from jobatlas.llm.line_dedup import LineHashStore, dedupe_batch, dedupe_lines
from jobatlas.sources import storage
from tests.helpers import failing_call, frame, sort_records, get_physical_plan, rows
from tests.llm import plain
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns

LINES = [
    "",
    "short",
    "123456789",
    "1234567890",
    "Shared Footer",
    " \tshared FOOTER\r",
    "ÉCOLE ÉCOLE",
    "école école",
]


def generate_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    line_pool = [*LINES, "🟠" * 9, *[f"numbered line {number}" for number in range(40)]]
    return ["\n".join(rng.choices(line_pool, k=6)) for _ in range(count)]


@pytest.mark.parametrize("batches", [1, 4])
def test_lowest_doc_id_keeps_line_regardless_of_batching(spark, folder, batches):
    long_text = "\n".join(f"numbered line {number}" for number in range(30_000))
    sorted_records = list(
        enumerate([*generate_texts(1, 40), *EDGE_CASE_TEXTS, long_text, long_text])
    )
    sorted_records += [(70, "only in seventy")] * 2 + [
        (70, "only in seventy\nShared Footer")
    ]
    sorted_records += [
        (None, "only in seventy\nwithout any id"),
        (None, "without any id"),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, sorted_records[::-1])
    ).repartition(3)
    deduped_df = dedupe_lines(
        docs, LineHashStore(spark, f"{folder}/it's 100% odd"), batches
    )
    assert rows(deduped_df) == sort_records(plain.deduplicated(sorted_records))


def test_deduplicates_incrementally_across_compactions_failures_and_replays(
    spark, folder
):
    batches = [
        list(enumerate(generate_texts(batch_id, 3), -10 * batch_id))
        for batch_id in range(5)
    ]
    expected = plain.deduplicated(sum(batches, []))
    levels = []
    store = LineHashStore(spark, folder, fanout=2, buckets=2)
    for batch_id, records in enumerate(batches):
        docs = frame(spark, DOCUMENT_SCHEMA, records)
        if batch_id == 1:
            with failing_call(storage, "mark_complete"), pytest.raises(OSError):
                dedupe_batch(docs, store, batch_id)
        assert (
            rows(dedupe_batch(docs, store, batch_id))
            == expected[3 * batch_id : 3 * batch_id + 3]
        )
        levels.append([run.level for run in store.live()])

    assert levels == [[0], [1], [1, 0], [2], [2, 0]] and len(store.superseded()) == 5
    assert (
        rows(dedupe_batch(frame(spark, DOCUMENT_SCHEMA, batches[1]), store, 1))
        == expected[3:6]
    )
    with pytest.raises(JobError, match="does not follow"):
        dedupe_batch(docs, store, 7)

    line_hashes = spark.range(9).selectExpr(
        "struct(id AS doc_id) AS row", "xxhash64(id) AS high", "xxhash64(1, id) AS low"
    )
    plan = get_physical_plan(store.unseen(line_hashes, 2))
    assert plan.rindex("SortMergeJoin") < plan.index("HashAggregate")
    assert (
        plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
        and plan.count("Exchange") == 2
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_empty_corpus_returns_no_rows(spark, folder):
    assert (
        rows(
            dedupe_lines(
                frame(spark, DOCUMENT_SCHEMA, []), LineHashStore(spark, folder)
            )
        )
        == []
    )
