"""Train a seniority classifier on rule-labelled descriptions to classify the listings that the rules miss."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    element_at,
    lit,
    when,
)

from jobatlas.functions.seniority import STATED_SENIORITIES, UNSPECIFIED, seniority_of
from jobatlas.functions.terms import tokens
from jobatlas.learning import classifier
from jobatlas.operators.dedupe import dedupe_listings
from jobatlas.sources.storage import materialize

log = logging.getLogger(__name__)

REGULARIZATION = 3e-3


@dataclass(frozen=True)
class SeniorityPredictions:
    """Predictions, one row per listing, and the model's accuracy on the held-out set."""

    rows: DataFrame
    accuracy: float | None


def predict_seniority(listings: DataFrame) -> SeniorityPredictions:
    """Predict each listing's seniority from its description alone. Rule-based labels take precedence."""
    classes = lit(list(STATED_SENIORITIES))
    rule_label = col("rule_seniority")
    is_labelled = rule_label != UNSPECIFIED
    # Append a sentinel token so that listings without text still have one feature.
    features = array_append(array_distinct(tokens("jobDescription")), "<listing>")
    features_df = listings.select(
        "listing_id", seniority_of().alias("rule_seniority"), features.alias("features")
    )
    features_df = materialize(dedupe_listings(features_df)).withColumn(
        "held_out", classifier.is_held_out(is_labelled)
    )

    label = (array_position(classes, rule_label) - 1).alias("label")
    train_df = features_df.filter(is_labelled & ~col("held_out")).select(
        "features", label, lit(1).alias("count")
    )
    model = classifier.train(train_df, REGULARIZATION)

    uniform_probabilities = lit([1 / len(STATED_SENIORITIES)] * len(STATED_SENIORITIES))
    argmax = array_position("probabilities", array_max("probabilities")).cast("int")
    predictions = (
        classifier.with_probabilities(features_df, model, uniform_probabilities)
        .withColumns(
            {
                "predicted": element_at(classes, argmax),
                "confidence": array_max("probabilities"),
            }
        )
        .withColumn(
            "final_seniority", when(is_labelled, rule_label).otherwise(col("predicted"))
        )
        .drop("probabilities")
    )
    accuracy = (
        predictions.filter("held_out")
        .agg(avg((col("predicted") == rule_label).cast("int")))
        .first()[0]
    )
    log.info("Held-out accuracy is %s", accuracy)
    return SeniorityPredictions(predictions, accuracy)
