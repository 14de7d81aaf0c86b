"""Tests for quality signals and the label model that combines rule votes."""

import random
from collections import Counter

import numpy as np
import pytest

from jobatlas.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    LabelModel,
    Rule,
    score_quality,
    compute_quality_signals,
)
from tests.helpers import frame, rows
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def test_base_signals_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "#\n"], [9, 3, 1], k=length))
        for length in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        "a\r\na\n \n \na",
        prose(1, 30_000) + prose(2, 10_000) * 2,
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *plain.quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(compute_quality_signals(documents(spark, texts)), *columns) == expected


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = [(0.98, 0.9), (0.9, 0.6), (0.95, 0.8), (0.6, 0.55), (0.8, 0.95)]

    def simulate_votes(label: int) -> tuple[int, ...]:
        votes = [
            label if rng.random() < accuracy[label == BAD] else -label
            for accuracy in accuracies
        ]
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    model = LabelModel.fit(
        Counter(map(simulate_votes, [GOOD] * 30_000 + [BAD] * 10_000)), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.75, abs=0.01)
    assert np.array(model.accuracies) == pytest.approx(np.array(accuracies), abs=0.02)


def test_rejects_low_quality_documents_despite_noisy_rule(spark):
    clean_texts = [prose(seed) for seed in range(200)]
    low_quality_texts = [
        separator.join(text.split())
        for text in clean_texts[:10]
        for separator in (" | ", "### ")
    ]
    low_quality_texts += [text.upper().replace(" ", "!! ") for text in clean_texts[:10]]
    scored_df, model = score_quality(
        documents(spark, clean_texts + low_quality_texts),
        [*RULES, Rule("whim", "doc_id % 4 = 0", "true")],
    )
    actual = scored_df.orderBy("doc_id").collect()
    assert [row.kept for row in actual] == [True] * len(clean_texts) + [False] * len(
        low_quality_texts
    )
    assert [row.quality for row in actual] == pytest.approx(
        [model.posterior(row.votes) for row in actual]
    )


def test_keeps_clean_corpus_and_edge_case_rows(spark):
    records = [
        *[(seed, prose(seed)) for seed in range(20)],
        (None, None),
        (30, ""),
        (30, ""),
    ]
    docs = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, records))
    assert rows(score_quality(docs)[0], "kept") == [(True,)] * len(records)
    assert score_quality(docs.limit(0))[0].collect() == []
