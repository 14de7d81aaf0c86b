"""Tests for BM25 retrieval and benchmark leak detection. All benchmark items are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobatlas.llm.batches import Words
from jobatlas.llm.bm25 import K1, B, Bm25Index
from jobatlas.llm.decontamination import (
    BenchmarkIndex,
    Thresholds,
    drop_contaminated,
    with_leaks,
)
from tests.helpers import frame, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def find_leaked_item_ids(docs, items, *args, **kwargs) -> list[list[int]]:
    leaks_df = with_leaks(docs, items, *args, **kwargs)
    return [ids for _, ids in rows(leaks_df, "doc_id", "leaks.item_id")]


@pytest.mark.parametrize(
    "threshold, block_items", [(0.1, 16), (0.4, 1), (0.4, 16), (0.7, 1000), (1.0, 8)]
)
def test_wand_matches_exhaustive_scoring(threshold, block_items):
    rng = np.random.default_rng(1)
    items, queries = (
        [rng.zipf(1.3, rng.integers(1, length_limit)) % 300 for _ in range(120)]
        for length_limit in (25, 90)
    )
    doc_freq = Counter(term for item in items for term in set(item))
    mean_length = np.mean(list(map(len, items)))

    def bm25(item, query) -> float:
        length_norm = K1 * (1 - B + B * len(item) / mean_length)
        idf = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in item
        }
        return sum(
            idf[term] * tf * (K1 + 1) / (tf + length_norm)
            for term, tf in Counter(item).items()
            if term in query
        )

    def flatten(term_lists) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(
            np.arange(len(term_lists)), list(map(len, term_lists))
        ), np.concatenate(term_lists).astype(np.uint64)

    scores = {
        (query_id, item_id): bm25(item, set(query)) / bm25(item, set(item))
        for query_id, query in enumerate(queries)
        for item_id, item in enumerate(items)
    }
    index, (query_ids, terms) = Bm25Index(*flatten(items), block_items), flatten(
        queries
    )
    in_vocabulary, term_ids = index.find_terms(terms)
    actual = {
        (query, item): score
        for query, item, score in index.search(
            query_ids[in_vocabulary], term_ids, threshold
        )
    }
    assert actual and actual == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= threshold}
    )


def test_word_splitting_ignores_case_and_punctuation_and_respects_text_boundaries():
    words = Words.of(
        pa.array(
            [
                "skipped",
                "“Żółw”—it’s\xa0A1",
                "b 漢字x 🟠",
                "",
                "x" * 30 + "y " + "x" * 31,
            ]
        )[1:]
    )
    actual = [
        words.data[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    assert actual[:8] == [
        "żółw",
        "it",
        "s",
        "a1",
        "b",
        "漢",
        "字",
        "x",
    ] and words.bounds.tolist() == [0, 4, 8, 8, 10]
    assert len(set(words.hashes())) == 10


@pytest.mark.parametrize("index_bytes", [2**20, 3000])
def test_detects_item_at_any_position(spark, index_bytes):
    questions = [prose(1000 + i, 8 + 2 * i) for i in range(30)]
    texts = [
        f"{prose(i, i)} {questions[i % 30]} {prose(-i - 500, i % 7)}"
        for i in range(240)
    ]
    texts += [
        f"{questions[3]} {prose(300, 100_000)} {questions[29]}",
        *map(prose, range(301, 340)),
    ]
    actual = find_leaked_item_ids(
        documents(spark, texts),
        frame(spark, ITEM_SCHEMA, enumerate(questions)),
        index_bytes=index_bytes,
    )
    assert actual == [[i % 30] for i in range(240)] + [[3, 29]] + [[]] * 39


def test_detects_lightly_edited_items_but_not_shared_vocabulary(spark):
    words = prose(1, 40).split()
    edited_texts = re.sub(" ", ",\n", " ".join(words).upper()), " ".join(
        [*words[:20], "changed", *words[21:]]
    )
    clean_texts = (
        " ".join(words[:7]),
        " ".join(sorted(words)),
        " x ".join(map(" ".join, zip(words, words[1:]))),
    )
    actual = find_leaked_item_ids(
        documents(spark, edited_texts + clean_texts),
        frame(spark, ITEM_SCHEMA, [(5, " ".join(words))]),
    )
    assert actual == [[5], [5], [], [], []]


@pytest.mark.parametrize("other_words", [10, 3000])
def test_ignores_scattered_phrases_regardless_of_other_item_lengths(spark, other_words):
    words = prose(1, 40).split()
    phrases = [" ".join(words[i : i + 5]) for i in range(0, 40, 5)]
    docs = documents(
        spark, [f" {prose(2, gap_words)} ".join(phrases) for gap_words in (150, 3)]
    )
    items = frame(
        spark, ITEM_SCHEMA, [(1, " ".join(words)), (2, prose(3, other_words))]
    )
    assert find_leaked_item_ids(docs, items) == [[], [1]]


def test_overlap_is_maximum_across_all_windows():
    rng = np.random.default_rng(2)
    question, *texts = (
        list(map(str, rng.integers(4, size=size))) for size in (20, *range(1, 400, 9))
    )

    def compute_overlap(window: list[str]) -> float:
        match_starts = [
            i for i in range(17) if " ".join(question[i : i + 4]) in " ".join(window)
        ]
        return (
            len({start + offset for start in match_starts for offset in range(4)}) / 20
        )

    max_overlaps = [
        max(compute_overlap(text[i : i + 56]) for i in range(len(text)))
        for text in texts
    ]
    items = pa.table({"item_id": [1], "question": [" ".join(question)], "answer": [""]})
    actual = (
        BenchmarkIndex(items, Thresholds(bm25=0.01))
        .leaks_in(pa.array(map(" ".join, texts)))
        .to_pylist()
    )
    assert [[leak["question_overlap"] for leak in leaks] for leaks in actual] == [
        [x] * (x >= 0.6) for x in max_overlaps
    ]


def test_ignores_answer_far_from_question(spark):
    question, answer = prose(1, 20), "forty two"
    docs = documents(
        spark, [f"{question} {prose(2, gap_words)} {answer}" for gap_words in (800, 10)]
    )
    assert find_leaked_item_ids(
        docs, frame(spark, ITEM_SCHEMA, [(1, question, answer), (2, prose(3, 3000))])
    ) == [[], [1]]


def test_requires_answer_match_unless_answer_threshold_is_zero(spark):
    question, answer = prose(1, 20), "forty two"
    docs = documents(
        spark, [f"Q: {question} The answer is: {answer}.", f"{question} Forty.", answer]
    )
    items = frame(spark, ITEM_SCHEMA, [(1, question, answer)])
    assert find_leaked_item_ids(docs, items) == [[1], [], []]
    assert find_leaked_item_ids(docs, items, Thresholds(answer_overlap=0)) == [
        [1],
        [1],
        [],
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    question = prose(1, 20)
    items = frame(
        spark,
        ITEM_SCHEMA,
        [(None, question), (None, question), (2, None), (3, ""), (4, "one")],
    ).drop("answer")
    docs = with_conflicting_columns(
        frame(
            spark,
            DOCUMENT_SCHEMA,
            [*enumerate(EDGE_CASE_TEXTS), (None, question), (None, question)],
        )
    )
    assert find_leaked_item_ids(docs, items) == [[None]] * 2 + [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert rows(drop_contaminated(docs, items)) == rows(docs)[2:]
    assert rows(drop_contaminated(docs, items.limit(0))) == rows(docs)
    assert find_leaked_item_ids(docs.limit(0), items) == []
