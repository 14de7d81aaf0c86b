"""Predict which skills a listing requires, using manually labelled listings as training data.

A single model classifies every (listing, skill) pair. If the text mentions the skill, the features are
the other words in those sentences, so that "no ... required" is learned once for all skills. Otherwise,
every word in the text is crossed with the skill, so the model can learn which words imply it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from jobatlas.functions.skills import SkillProfile
from jobatlas.functions.terms import tokens
from jobatlas.functions.text import posting_text, sentences
from jobatlas.learning import classifier
from jobatlas.operators.dedupe import dedupe_listings
from jobatlas.sources.storage import materialize

log = logging.getLogger(__name__)

# Few words imply a skill, so most weights should be zero.
REGULARIZATION, SPARSITY = 2e-4, 0.9


@dataclass(frozen=True)
class SkillPredictions:
    """Predictions per listing and skill, with holdout F1 scores for the model and the keyword baseline."""

    rows: DataFrame
    model_f1: float | None
    keyword_f1: float | None


def predict_skills(
    listings: DataFrame, labels: DataFrame, profile: SkillProfile
) -> SkillPredictions:
    """Predict the probability that each listing requires each skill. Without labels, fall back to keyword matching."""
    held_out = classifier.is_held_out(col("required_skills").isNotNull())
    # Force a sort-merge join: labels compress so well that Spark would broadcast millions of them.
    labels = labels.hint("merge")
    labelled = materialize(
        _tokenize_listings(listings.join(labels, "listing_id"), profile)
    )
    label = coalesce(array_contains("required_skills", col("keyword")), lit(False))
    examples = _explode_skills(labelled, profile).withColumn("label", label.cast("int"))

    features = _build_features()
    # Many examples have identical features. Aggregating them into weighted rows speeds up every training iteration.
    training = materialize(
        examples.filter(~held_out).groupBy(features, "label").count()
    )
    model = classifier.train(training, REGULARIZATION, SPARSITY, passes=50)

    def predict(pairs: DataFrame) -> DataFrame:
        keyword_baseline = array(~col("named"), col("named")).cast("array<double>")
        featurized = pairs.select("*", features).drop("words", "mentions")
        return (
            classifier.with_probabilities(featurized, model, untrained=keyword_baseline)
            .withColumn("probability", coalesce(get("probabilities", 1), lit(0.0)))
            .withColumn("required", col("probability") >= 0.5)
        )

    model_f1, keyword_f1 = (
        predict(examples.filter(held_out))
        .agg(_f1_score("required"), _f1_score("named"))
        .first()
    )
    log.info(
        "Held-out F1 is %s for the model and %s for keyword matching",
        model_f1,
        keyword_f1,
    )

    all_listings = _tokenize_listings(listings, profile).join(
        labels, "listing_id", "left"
    )
    predictions = predict(
        _explode_skills(all_listings.withColumn("held_out", held_out), profile)
    )
    columns = (
        "listing_id",
        "skill_id",
        "keyword",
        "held_out",
        "probability",
        "required",
    )
    return SkillPredictions(predictions.select(*columns), model_f1, keyword_f1)


def _tokenize_listings(listings: DataFrame, profile: SkillProfile) -> DataFrame:
    """Deduplicate listings and replace their text with `words` and `mentions`.

    A mention is a sentence containing skills, stored as their `slots` and the remaining words as `context`.
    """
    skill_words = tokens(lit(" ".join(profile.terms)))

    def tag_skills(sentence: Column) -> Column:
        return struct(profile.slots_in(sentence).alias("slots"), sentence.alias("text"))

    def to_mention(sentence: Column) -> Column:
        context = array_except(tokens(sentence["text"]), skill_words)
        return struct(sentence["slots"].alias("slots"), context.alias("context"))

    skill_sentences = F.filter(
        transform(sentences(posting_text()), tag_skills),
        lambda sentence: size(sentence["slots"]) > 0,
    )
    words = tokens(posting_text())
    passthrough_cols = [
        name for name in ("listing_id", "required_skills") if name in listings.columns
    ]
    return dedupe_listings(
        listings.select(
            *passthrough_cols,
            array_distinct(words).alias("words"),
            transform(skill_sentences, to_mention).alias("mentions")
        )
    )


def _explode_skills(tokenized: DataFrame, profile: SkillProfile) -> DataFrame:
    """Explode to one row per listing and skill, keeping that skill's `mentions` and setting `named` if any exist."""
    skill_mentions = F.filter(
        "mentions", lambda mention: array_contains(mention["slots"], col("slot"))
    )
    pairs = tokenized.select("*", profile.each_skill()).withColumn(
        "mentions", skill_mentions
    )
    return pairs.withColumn("named", size("mentions") > 0)


def _build_features() -> Column:
    slot = col("slot")
    context_features = array_append(
        array_distinct(flatten("mentions.context")), "<named>"
    )
    crossed_features = transform(
        array_append("words", "<unnamed>"), lambda word: concat_ws(" ", slot, word)
    )
    return (
        when(col("named"), context_features)
        .otherwise(crossed_features)
        .alias("features")
    )


def _f1_score(prediction_col: str) -> Column:
    predicted = col(prediction_col).cast("int")
    actual = col("label")
    return try_divide(2 * F.sum(predicted * actual), F.sum(predicted + actual))
