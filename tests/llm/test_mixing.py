"""Tests for mixing sources according to target weights."""

import random
from collections import Counter

import pytest

from jobatlas.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from jobatlas.operators import groups
from tests.helpers import frame, rows
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns

SOURCED = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = frame(
        spark,
        SOURCED,
        [(0, "", source) for source in ["b", None, "🟠", "B", "", "\uffff", "b"]],
    )
    expected = {"": 1, "B": 2, "b": 3, "\uffff": 1, "🟠": 2, None: 3}
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == expected


def test_each_source_meets_target_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(1)
    sources = (
        ["hot"] * 1500 + ["middle"] * 400 + ["small"] * 30 + [None] * 250 + ["single"]
    )
    records = [
        (doc_id, "w " * rng.randint(0, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {"hot": 1, "middle": 2, "small": 3, None: 2, "single": 1}
    docs = frame(spark, SOURCED, records)
    weights_df = frame(spark, WEIGHTS, weights.items())
    plan = plan_mix(docs, weights_df, fan_in=8).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += len(plain.words(records[row.doc_id][1]))
        sampled_sizes[row.source] += row["size"] * row.copies
    targets = plain.compute_target_shares(source_sizes, weights)
    for row in plan:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
    assert all(abs(sampled_sizes[source] - targets[source]) <= 30 for source in weights)
    repartitioned_plan = plan_mix(docs.repartition(7), weights_df, fan_in=8)
    assert rows(repartitioned_plan, "doc_id", "copies") == sorted(
        (row.doc_id, row.copies) for row in plan
    )
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    assert rows(plan_mix(docs, weights_df, fan_in=8), "doc_id", "copies") == rows(
        repartitioned_plan, "doc_id", "copies"
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    records = [
        (doc_id, "w " * (1 + 19 * (doc_id % 2)), "ab"[doc_id >= 6000])
        for doc_id in range(12_000)
    ]
    plan = plan_mix(
        frame(spark, SOURCED, records), frame(spark, WEIGHTS, [("a", 0.3), ("b", 1.7)])
    )
    sampling_rates = [
        rate for *_, rate in rows(plan.groupBy("source", "size").avg("copies"))
    ]
    assert sampling_rates == pytest.approx([0.3, 0.3, 1.7, 1.7], abs=0.03)


def test_plan_and_apply_handle_edge_case_rows(spark):
    records = [(None, "a b", "x"), (None, "c d", "x"), (1, None, "x"), (2, "", "blank")]
    records += [(3, "e f", None)] * 2 + [(4, "w " * 100_000, "unweighted")]
    docs = with_conflicting_columns(frame(spark, SOURCED, records))
    weights_df = frame(
        spark, WEIGHTS, [("x", 1.0), (None, 1.0), ("blank", 1.0), ("unweighted", None)]
    )
    plan = plan_mix(docs, weights_df)
    expected = [
        (None, 2, 3),
        (None, 2, 3),
        (1, 0, 3),
        (2, 0, 0),
        (3, 2, 3),
        (3, 2, 3),
        (4, 100_000, 0),
    ]
    assert rows(plan, "doc_id", "size", "copies") == expected
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes and Counter(
        row.doc_id for row in mixed_df.collect()
    ) == {None: 6, 1: 3, 3: 6}


def test_empty_corpus_returns_empty_plan(spark):
    docs = frame(spark, SOURCED, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1, 2))).collect() == []
