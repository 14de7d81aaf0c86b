"""Tests that embeddings and their scores are exact without materializing a row per word pair."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from jobatlas.functions.skills import DEFAULT_PROFILE, SkillProfile
from jobatlas.learning import embeddings
from jobatlas.learning.embeddings import (
    DIMENSIONS,
    SMOOTHING,
    compute_embedding_scores,
    learn_embeddings,
    tokenize_listings,
)
from tests.helpers import frame, get_physical_plan, rows, settings

# Synthetic test data.
TEXTS = [
    "Python scripts and notebooks. SQL joins",
    "scripts. No Git here",
    "window joins SQL reports",
    "",
    None,
] * 3


def read_texts_as_listings(spark, texts, profile=DEFAULT_PROFILE):
    records = [
        {"listing_id": listing_id, "jobDescription": text}
        for listing_id, text in enumerate(texts)
    ]
    return tokenize_listings(frame(spark, "board_listings", records), profile)


def test_cooccurrence_counts_are_exact_without_exploding_word_pairs(spark, monkeypatch):
    tokenized_df = read_texts_as_listings(spark, TEXTS)
    plans = []
    original_materialize = embeddings.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(embeddings, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual_norms = dict(
            rows(learn_embeddings(tokenized_df, DEFAULT_PROFILE), "word", "length")
        )
    assert max(plan.count("Generate explode") for plan in plans) == 1

    words_df = tokenized_df.select(explode("words").alias("word")).distinct()
    bucket_by_word = dict(
        rows(words_df.select("word", pmod(xxhash64("word"), lit(DIMENSIONS))))
    )
    doc_term_matrix = np.array(
        [
            [word in row.words for word in bucket_by_word]
            for row in tokenized_df.collect()
        ],
        float,
    )
    bucket_one_hot = np.equal.outer(
        list(bucket_by_word.values()), np.arange(DIMENSIONS)
    )
    doc_freqs = doc_term_matrix.sum(axis=0)
    bucket_rates = doc_term_matrix.mean(axis=0) @ bucket_one_hot
    cooccurrences = (
        doc_term_matrix.T @ doc_term_matrix - np.diag(doc_freqs)
    ) @ bucket_one_hot
    vectors = np.log(
        (cooccurrences + SMOOTHING) / (np.outer(doc_freqs, bucket_rates) + SMOOTHING)
    ) * np.sqrt(bucket_rates)
    assert actual_norms == pytest.approx(
        dict(zip(bucket_by_word, np.linalg.norm(vectors, axis=1)))
    )


@pytest.mark.parametrize("shared", [0, 4])
def test_scores_are_independent_of_shared_words_limit(spark, monkeypatch, shared):
    embeddings_df = learn_embeddings(
        read_texts_as_listings(spark, TEXTS), DEFAULT_PROFILE
    )
    test_df = read_texts_as_listings(
        spark, [*TEXTS, "unknown scripts", "window reports"]
    )
    expected = rows(compute_embedding_scores(test_df, DEFAULT_PROFILE, embeddings_df))
    monkeypatch.setattr(embeddings, "SHARED_WORDS", shared)
    assert (
        rows(compute_embedding_scores(test_df, DEFAULT_PROFILE, embeddings_df))
        == expected
        and expected[-1][1] > 0
    )


@pytest.mark.parametrize(
    "texts, profile, expected",
    [
        ([None], DEFAULT_PROFILE, (0, 0, [0] * 8)),
        (["a b"], SkillProfile(), (0, None, [])),
    ],
)
def test_scoring_handles_null_text_and_empty_profile(spark, texts, profile, expected):
    tokenized_df = read_texts_as_listings(spark, texts, profile)
    assert rows(
        compute_embedding_scores(
            tokenized_df, profile, learn_embeddings(tokenized_df, profile)
        )
    ) == [expected]
