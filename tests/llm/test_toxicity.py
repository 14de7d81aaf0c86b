"""Tests for compression-based toxicity scoring. The 'insults' are synthetic nonsense words."""

import random

import pyarrow as pa
import pytest

from jobatlas.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, with_toxicity
from tests.helpers import frame, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["zorp", "wexling", "Quibbix", "jyxø"]


def text_of(seed: int) -> str:
    """Generate a text, inserting three insults when the seed is a multiple of five."""
    rng = random.Random(seed)
    words = prose(seed, 150).split()
    for _ in range(3 * (seed % 5 == 0)):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # One toxic text is duplicated 100 times; the model must not learn its benign words as toxic.
    seeds = [*range(400), *[0] * 100]
    docs_df = with_conflicting_columns(
        frame(
            spark,
            DOCUMENT_SCHEMA,
            [*enumerate(map(text_of, seeds)), (1, text_of(1)), (600, None)],
        )
    )
    labels = [
        *[(doc_id, int(seed % 5 == 0)) for doc_id, seed in enumerate(seeds)],
        (None, 1),
        (2, None),
        (3, 1),
        (600, 0),
    ]
    return fit_toxicity(docs_df, frame(spark, LABEL_SCHEMA, labels), max_per_class=250)


def test_classifies_unseen_texts(spark, model):
    seeds = range(1000, 1300)
    scores = rows(
        with_toxicity(documents(spark, map(text_of, seeds)), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [seed % 5 == 0 for seed in seeds]
    assert model.scores(pa.array([prose(0, 150)]))[0].as_py() < 0.5


def test_only_last_window_reaches_threshold_for_trailing_insult(model):
    _, savings = model.dictionaries.savings(
        pa.array([prose(1, 64 * 2000 - 1) + " zorp"])
    )
    assert savings[:-1].max() < model.window_threshold <= savings[-1]


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    docs_df = with_conflicting_columns(
        frame(
            spark,
            DOCUMENT_SCHEMA,
            [*enumerate(EDGE_CASE_TEXTS), *[(None, "ZORP, wexling, zorp!")] * 2],
        )
    )
    scores = [
        score for _, score in rows(with_toxicity(docs_df, model), "doc_id", "score")
    ]
    assert 1 >= scores[0] == scores[1] > 0.5 > max(scores[2:]) >= 0
    assert rows(drop_toxic(docs_df, model)) == rows(docs_df)[2:]
    assert with_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, 0), (99, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, ["zorp", None])
    model = fit_toxicity(docs_df, frame(spark, LABEL_SCHEMA, labels))
    assert (
        model == ToxicityModel()
        and rows(with_toxicity(docs_df, model), "score") == [(0.0,)] * 2
    )
