"""Tests that the skew-resistant operators match plain Python reference implementations."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from jobatlas.operators.components import find_component_roots
from jobatlas.operators.groups import with_group_aggregates
from jobatlas.operators.postings import to_processed, to_warehouse
from jobatlas.operators.ranking import top_per_key
from jobatlas.operators.term_join import join_terms
from jobatlas.operators.timelines import build_scd2_history, with_neighbour_value
from jobatlas.schemas import WAREHOUSE_JOB_SCHEMA
from tests.helpers import at, frame, sort_records, rows, settings


@pytest.fixture
def events() -> list[tuple]:
    """Return time-ordered (key, time, id, value) events, with a hot key and several events per time bucket."""
    rng = random.Random(3)
    offsets = sorted(rng.sample(range(40_000), 600))
    return [
        (
            rng.choice("hhhhabcde"),
            at(seconds=offset),
            event_id,
            rng.choice([None, "x", "x", "x", "y"]),
        )
        for event_id, offset in enumerate(offsets)
    ]


@pytest.fixture
def event_frame(spark, events):
    return frame(
        spark, "key string, time timestamp_ntz, id int, value string", events
    ).repartition(5)


def group_by_key(events: list[tuple]) -> dict[str, list[tuple]]:
    return {
        key: [event for event in events if event[0] == key]
        for key in {event[0] for event in events}
    }


@pytest.mark.parametrize("limit", [0, 3, 40, 2000])
def test_top_per_key_returns_ranked_rows_up_to_limit(spark, events, event_frame, limit):
    null_key_df = event_frame.replace("a", None, "key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        top_df = top_per_key(null_key_df, ["key"], [desc("time")], limit)
    latest_per_key = [
        key_events[::-1][:limit] for key_events in group_by_key(events).values()
    ]
    expected = [
        (event[2], rank)
        for key_events in latest_per_key
        for rank, event in enumerate(key_events, 1)
    ]
    assert rows(top_df, "id", "position") == sorted(expected)


def test_group_aggregates_are_added_to_every_row(events, event_frame):
    result_df = with_group_aggregates(
        event_frame, "value", "id", size=(F.sum, lit(1)), last=(F.max, "id")
    )
    sizes = Counter(event[3] for event in events)
    max_ids = {event[3]: event[2] for event in events}
    expected = [
        (event_id, value and sizes[value], value and max_ids[value])
        for _, _, event_id, value in events
    ]
    assert rows(result_df, "id", "size", "last") == expected


@pytest.mark.parametrize("following", [False, True])
def test_neighbour_values_are_found_across_time_buckets(events, event_frame, following):
    expected, nearest_by_key = [], {}
    for key, _, event_id, value in reversed(events) if following else events:
        expected.append((event_id, nearest_by_key.get(key)))
        if value == "y":
            nearest_by_key[key] = event_id
    sparse_df = event_frame.withColumn("value", when(col("value") == "y", col("id")))
    result_df = with_neighbour_value(
        sparse_df, "key", "time", "value", "near", following=following
    )
    assert rows(result_df, "id", "near") == sorted(expected)


def test_scd2_versions_span_time_buckets(events, event_frame):
    expected = []
    for key, key_events in group_by_key(events).items():
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, version, run[0][1], end_time, len(run), run[0][3]))
    assert rows(
        build_scd2_history(event_frame, "key", "time", ["value"])
    ) == sort_records(expected)


def test_join_terms_matches_regex_reference(spark):
    terms = [
        "C++",
        "c",
        ".NET",
        "++",
        "Azure",
        "azure databricks",
        "CI/CD",
        "żółw",
        "",
        None,
    ]
    rng = random.Random(4)
    fragments = [*filter(None, terms), " ", " ", "x", "_", "\n", "ŻÓŁW", "𝐀", "🟠"]
    texts = [None, *("".join(rng.choices(fragments, k=i % 9)) for i in range(400))]
    texts_df = frame(spark, "id int, text string", enumerate(texts))
    matches_df = join_terms(texts_df, "text", frame(spark, "term string", zip(terms)))
    assert set(rows(matches_df)) == {
        (text_id, term)
        for text_id, text in enumerate(texts)
        for term in terms
        if text
        and term
        and re.search(rf"(?<!\w){re.escape(term)}(?!\w)", text, re.IGNORECASE)
    }


@pytest.mark.parametrize("localities", [1, 50])
def test_finds_connected_components_of_chain_and_star_graphs(spark, localities):
    rng = random.Random(5)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
        (8000, None),
        (9, 9),
    ]
    edges_df = frame(
        spark,
        "a int, b int, near int",
        [(*edge, rng.randrange(localities)) for edge in edges * 2],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = rows(find_component_roots(edges_df, "a", "b", "near"))
    assert roots == [(node, 0) for node in range(1, 120)] + [
        (node, 1000) for node in (*range(1001, 1400), 1500)
    ]


def test_missing_columns_become_typed_nulls(spark):
    sparse_df = frame(
        spark, "jobId string, jobTitle string, unknown int", [("1", "Lead ⭐", 5)]
    )
    warehouse_df = to_warehouse(to_processed(sparse_df).drop("sector"), "stamp")
    assert warehouse_df.schema.simpleString() == WAREHOUSE_JOB_SCHEMA.simpleString()
    assert rows(warehouse_df) == [
        (
            "1",
            "Lead",
            None,
            "",
            "senior",
            None,
            None,
            None,
            None,
            None,
            "",
            "",
            None,
            "stamp",
        )
    ]
