"""Tests that the models outperform their baselines on held-out data and handle edge-case input."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import corr, size

from jobatlas.analytics.profiles import score_listings, match_skill_slots
from jobatlas.functions.skills import DEFAULT_PROFILE, Skill, SkillProfile
from jobatlas.learning import aliases, queries
from jobatlas.learning.aliases import suggest_aliases
from jobatlas.learning.embeddings import (
    PASSAGE_WORDS,
    compute_embedding_scores,
    learn_embeddings,
    split_passages,
    tokenize_listings,
)
from jobatlas.learning.required_skills import predict_skills
from jobatlas.learning.role_families import cluster_listings
from jobatlas.learning.seniority import predict_seniority
from jobatlas.sources.tables import TableReader
from tests.helpers import frame, get_physical_plan, rows


@pytest.fixture
def sample(spark, data_root):
    return TableReader(spark, f"{data_root}/sf0.01")


def board(spark, *texts: str | None, title: str | None = None):
    records = [
        {"listing_id": listing_id, "jobTitle": title, "jobDescription": text}
        for listing_id, text in enumerate(texts)
    ]
    return frame(spark, "board_listings", records)


def f1_score(predicted: set, ground_truth: set) -> float:
    return 2 * len(predicted & ground_truth) / (len(predicted) + len(ground_truth))


def test_skill_model_outperforms_keyword_baseline_on_held_out_listings(sample):
    listings_df = sample.read("board_listings")
    labels_df = sample.read("skill_labels")
    profile = sample.profile("default")
    predictions = predict_skills(listings_df, labels_df, profile)

    held_out_labels = {
        key: skills
        for key, skills in labels_df.join(listings_df, "listing_id", "semi").collect()
        if key % 5 == 0
    }
    true_pairs = {
        (key, skill) for key, skills in held_out_labels.items() for skill in skills
    }
    matches = rows(
        score_listings(listings_df, profile), "listing_id", "matchedKeywords"
    )
    keyword_pairs = {
        (key, skill)
        for key, skills in matches
        if key in held_out_labels
        for skill in skills
    }
    model_pairs = set(
        rows(predictions.rows.where("held_out AND required"), "listing_id", "keyword")
    )
    assert (predictions.model_f1, predictions.keyword_f1) == pytest.approx(
        (f1_score(model_pairs, true_pairs), f1_score(keyword_pairs, true_pairs))
    )
    assert predictions.model_f1 > predictions.keyword_f1 + 0.08


def test_skill_model_learns_negations_and_paraphrases_without_label_leakage(spark):
    ground_truth = {
        "We need Python.": True,
        "No Python required.": False,
        "You know pandas.": True,
        "We offer lunch.": False,
    }
    texts = list(ground_truth) * 25
    # All held-out labels are wrong, and the last text has no training labels that could mask a leak.
    labels = [
        (key, ["Python"] * (ground_truth[text] != (key % 5 == 0)))
        for key, text in enumerate(texts)
    ]
    labels += [(key, ["Python"]) for key in range(100, 200, 5)]
    listings_df = board(spark, *texts, *["We offer snakes."] * 100)
    predictions = predict_skills(
        listings_df,
        frame(spark, "skill_labels", labels),
        SkillProfile((Skill(1, "Python"),)),
    )
    prediction_rows = rows(predictions.rows, "listing_id", "required", "probability")
    assert [row[1] for row in prediction_rows] == [
        ground_truth[text] for text in texts
    ] + [False] * 100
    assert len({row[2] for row in prediction_rows}) <= 5
    assert predictions.model_f1 == 0


def test_skill_model_learns_many_synonyms_for_one_skill(spark):
    texts = [
        f"{prefix}{index}"
        for prefix in ("library", "perk")
        for index in range(30)
        for _ in range(6)
    ]
    labels = [
        (key, ["Python"] * text.startswith("library")) for key, text in enumerate(texts)
    ]
    profile = SkillProfile((Skill(1, "Python"),))
    predictions = predict_skills(
        board(spark, *texts), frame(spark, "skill_labels", labels), profile
    )
    assert rows(predictions.rows, "listing_id", "required") == [
        (key, bool(skills)) for key, skills in labels
    ]


@pytest.mark.parametrize("labels, required", [([], [("SQL",)]), ([(1, [])], [])])
def test_skill_model_handles_empty_or_all_negative_labels(spark, labels, required):
    predictions = predict_skills(
        board(spark, "MySQL", None),
        frame(spark, "skill_labels", labels),
        DEFAULT_PROFILE,
    )
    assert predictions.rows.where("probability BETWEEN 0 AND 1").count() == 16
    assert rows(predictions.rows.where("required"), "keyword") == required


def test_seniority_model_outperforms_majority_class_baseline(sample):
    predictions = predict_seniority(sample.read("board_listings"))
    prediction_rows = predictions.rows.collect()
    for row in prediction_rows:
        is_labelled = row.rule_seniority != "unspecified"
        assert row.held_out == (is_labelled and row.listing_id % 5 == 0)
        assert row.final_seniority == (
            row.rule_seniority if is_labelled else row.predicted
        )
    held_out = [row for row in prediction_rows if row.held_out]
    baseline_accuracy = max(
        Counter(row.rule_seniority for row in held_out).values()
    ) / len(held_out)
    assert predictions.accuracy == pytest.approx(
        np.mean([row.predicted == row.rule_seniority for row in held_out])
    )
    assert predictions.accuracy > baseline_accuracy + 0.15


@pytest.mark.parametrize(
    "title, predicted", [("Junior", "junior"), ("Senior", "senior"), (None, "junior")]
)
def test_seniority_model_handles_single_class_or_no_labels(spark, title, predicted):
    predictions_df = predict_seniority(board(spark, None, "", "text", title=title)).rows
    assert (
        rows(predictions_df.where("confidence BETWEEN 0 AND 1"), "predicted")
        == [(predicted,)] * 3
    )


def test_role_clusters_have_lower_inertia_than_single_cluster(spark, data_dir):
    tables = TableReader(spark, data_dir)
    catalog = tables.profile("catalog")
    slots = dict(rows(match_skill_slots(tables.read("board_listings"), catalog)))
    keys, match_counts, clusters, distances = map(
        np.array, zip(*rows(queries.cluster_role_families(spark, data_dir)))
    )
    vectors = np.array(
        [np.isin(range(len(catalog)), slots[key]) for key in keys], float
    )

    assert list(keys) == sorted(slots) and list(match_counts) == list(
        vectors.sum(axis=1)
    )
    assert set(clusters) <= set(range(6))
    centroids = {
        cluster: vectors[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assert distances == pytest.approx(
        np.linalg.norm(vectors - [centroids[cluster] for cluster in clusters], axis=1)
    )
    assert (distances**2).sum() < 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert len(
        {(*vector, cluster) for vector, cluster in zip(vectors, clusters)}
    ) == len(np.unique(vectors, axis=0))


@pytest.mark.parametrize("catalog", [DEFAULT_PROFILE, SkillProfile()])
def test_listings_with_identical_skills_form_one_cluster(spark, catalog):
    assert (
        rows(
            cluster_listings(board(spark, "SQL", "MySQL"), catalog),
            "cluster_id",
            "distance",
        )
        == [(0, 0.0)] * 2
    )


def test_embedding_scores_capture_paraphrases_and_correlate_with_unseen_labels(
    spark, sample
):
    profile = sample.profile("default")
    tokenized_df = tokenize_listings(sample.read("board_listings"), profile)
    embeddings_df = learn_embeddings(tokenized_df, profile)

    test_df = tokenize_listings(
        board(
            spark, "PostgreSQL", "joins and window queries", "a rooftop garden", None
        ),
        profile,
    )
    similarities = rows(
        compute_embedding_scores(test_df, profile, embeddings_df),
        "listing_id",
        "skill_closeness",
    )
    alias_score, paraphrase_score, unrelated_score, null_text_score = (
        row[1][profile.keywords.index("SQL")] for row in similarities
    )
    assert (
        alias_score > paraphrase_score > unrelated_score + 0.2 and null_text_score == 0
    )

    labelled_df = compute_embedding_scores(tokenized_df, profile, embeddings_df).join(
        sample.read("skill_labels"), "listing_id"
    )
    assert (
        labelled_df.agg(corr("embedding_score", size("required_skills"))).first()[0]
        > 0.7
    )


def test_negated_skill_scores_zero(spark, sample):
    profile = sample.profile("default")
    embeddings_df = learn_embeddings(
        tokenize_listings(sample.read("board_listings"), profile), profile
    )
    texts = (
        "We need Python.",
        "You cannot do this job without Python.",
        "No Python required.",
        "We don't use Python.",
    )
    scores_df = compute_embedding_scores(
        tokenize_listings(board(spark, *texts), profile), profile, embeddings_df
    )
    assert [
        row[1][0] for row in rows(scores_df, "listing_id", "skill_closeness")
    ] == pytest.approx([1, 1, 0, 0])


def test_rare_paraphrase_outscores_unrelated_word_in_large_vocabulary(spark):
    profile = SkillProfile((Skill(1, "Python"),))
    filler_texts = [
        " ".join(f"word{(20 * index + offset) % 2400}" for offset in range(20))
        for index in range(1200)
    ]
    related_texts = ["Python scripts notebooks"] * 40 + [
        "snakelang scripts notebooks"
    ] * 4
    tokenized_df = tokenize_listings(
        board(spark, *filler_texts, *related_texts), profile
    )
    test_df = tokenize_listings(board(spark, "snakelang", "word7"), profile)
    rare_score, unrelated_score = (
        row[1]
        for row in rows(
            compute_embedding_scores(
                test_df, profile, learn_embeddings(tokenized_df, profile)
            )
        )
    )
    assert rare_score > unrelated_score + 50


def test_long_listing_is_split_into_passages_without_dropping_words(spark):
    words = [f"word{index}" for index in range(5000)]
    tokenized_df = tokenize_listings(
        board(spark, " ".join(words), None, title=None), DEFAULT_PROFILE
    )
    passages = [row.words for row in split_passages(tokenized_df).collect()]
    assert (
        sorted(sum(passages, [])) == sorted(words)
        and max(map(len, passages)) <= PASSAGE_WORDS
    )
    assert learn_embeddings(tokenized_df, DEFAULT_PROFILE).where(
        "length > 0"
    ).count() == len(words)


def test_suggests_aliases_withheld_from_catalog(sample):
    withheld = {
        ("SQL", "postgresql"),
        ("Git", "github"),
        ("Kubernetes", "k8s"),
        ("GCP", "bigquery"),
        ("Linux", "bash"),
    }
    skills = [
        skill._replace(
            aliases=tuple(
                a for a in skill.aliases if (skill.keyword, a.lower()) not in withheld
            )
        )
        for skill in sample.profile("catalog").skills
    ]
    catalog = SkillProfile(tuple(skills))
    suggestions = rows(
        suggest_aliases(sample.read("board_listings"), catalog, per_skill=3),
        "keyword",
        "candidate",
    )
    assert withheld <= set(suggestions)
    assert not {candidate for _, candidate in suggestions} & set(catalog.terms)


def test_alias_suggestions_do_not_broadcast_listings(spark, monkeypatch):
    plans = []
    original_materialize = aliases.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(aliases, "materialize", materialize_spy)
    suggest_aliases(
        board(spark, "We use Python, pandas, SQL.", "We use Git, pandas, SQL."),
        DEFAULT_PROFILE,
    )
    joins = re.findall(r"(\w+Join) \[listing_id", "".join(plans))
    assert joins and "BroadcastHashJoin" not in joins


def test_alias_suggestions_include_paraphrases(spark, sample):
    suggestions = rows(
        queries.suggest_skill_aliases(spark, sample.folder), "keyword", "candidate"
    )
    assert {("Git", "version control"), ("SQL", "stored procedures")} <= set(
        suggestions
    )
    assert not [
        phrase
        for _, phrase in suggestions
        if re.search(r"\d{2}|\b(ltd|towns|you|we)\b", phrase)
    ]


@pytest.mark.parametrize(
    "query, rows_each, valid",
    [
        (
            queries.semantic_skill_match,
            8,
            "probability BETWEEN 0 AND 1 AND required = (probability >= 0.5)",
        ),
        (
            queries.infer_seniority,
            1,
            "confidence BETWEEN 0 AND 1 AND predicted IN ('junior', 'mid', 'senior')",
        ),
        (
            queries.embedding_match_score,
            1,
            "embedding_score BETWEEN 0 AND 100 AND size(skill_closeness) = 8",
        ),
    ],
)
def test_queries_return_valid_rows_for_every_edge_case_listing(
    spark, odd_folder, query, rows_each, valid
):
    keys = rows(
        TableReader(spark, odd_folder)
        .read("board_listings")
        .select("listing_id")
        .distinct()
    )
    assert rows(query(spark, odd_folder).where(valid), "listing_id") == sorted(
        keys * rows_each
    )
