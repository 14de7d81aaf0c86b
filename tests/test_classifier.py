"""Tests that the optimizer's feature count does not grow with the vocabulary and that rare words still affect predictions."""

import pytest
from pyspark.ml.classification import LogisticRegression

from jobatlas.functions.skills import Skill, SkillProfile
from jobatlas.learning import classifier
from jobatlas.learning.required_skills import predict_skills
from jobatlas.learning.seniority import predict_seniority
from tests.helpers import frame, get_physical_plan, rows


@pytest.fixture
def fitted_sizes(monkeypatch) -> list[int]:
    """Record the feature count of each fitted LogisticRegression model."""
    feature_counts = []
    original_fit = LogisticRegression.fit

    def fit_spy(self, train_df):
        model = original_fit(self, train_df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    return feature_counts


def test_rare_words_predict_seniority_with_bounded_feature_count(spark, fitted_sizes):
    # Synthetic data: each labelled listing has a unique word, and two unlabelled listings each reuse one of those words.
    titles = ("Junior", "Mid", "Senior")
    records = [
        {"listing_id": n, "jobTitle": titles[n % 3], "jobDescription": f"team{n}"}
        for n in range(15_000)
    ]
    records += [{"listing_id": -n, "jobDescription": f"team{n}"} for n in (1, 2)]
    predictions = (
        predict_seniority(frame(spark, "board_listings", records))
        .rows.where("NOT held_out")
        .collect()
    )
    predictions_by_id = {
        row.listing_id: (row.predicted, row.confidence) for row in predictions
    }
    assert max(fitted_sizes) < 1000
    assert sum(row.predicted == row.rule_seniority for row in predictions) > 0.9 * len(
        predictions
    )
    assert (predictions_by_id[-1], predictions_by_id[-2]) == (
        predictions_by_id[1],
        predictions_by_id[2],
    )


@pytest.mark.parametrize("classes", [2, 3])
def test_rare_feature_weight_matches_joint_fit(spark, monkeypatch, classes):
    records = [(["usual"], label, 10_000) for label in range(classes)] + [
        (["usual", "rare"], 1, 1)
    ]
    train_df = frame(spark, "features array<string>, label int, count long", records)

    def compute_lift() -> float:
        scored_df = classifier.with_probabilities(
            train_df.where("label = 1"), classifier.train(train_df, 3e-3), None
        )
        rare_prob, baseline_prob = (
            probabilities[1]
            for _, probabilities in rows(scored_df, "count", "probabilities")
        )
        return rare_prob - baseline_prob

    separate_fit_lift = compute_lift()
    monkeypatch.setattr(classifier, "COMMON_SHARE", 0)
    assert separate_fit_lift > 0 and separate_fit_lift == pytest.approx(
        compute_lift(), rel=0.02
    )


def test_skill_model_bounds_feature_count_and_avoids_broadcast(spark, fitted_sizes):
    # Synthetic data: each listing has a unique word in addition to the word that determines its label.
    listing_ids = range(15_000)
    records = [
        {"listing_id": n, "jobDescription": f"team{n} {'pandas' if n % 2 else 'lunch'}"}
        for n in listing_ids
    ]
    labels_df = frame(
        spark, "skill_labels", [(n, ["Python"] * (n % 2)) for n in listing_ids]
    )
    predictions = predict_skills(
        frame(spark, "board_listings", records),
        labels_df,
        SkillProfile((Skill(1, "Python"),)),
    )
    assert predictions.model_f1 == 1 and max(fitted_sizes) < 1000
    assert "Broadcast" not in get_physical_plan(predictions.rows)
