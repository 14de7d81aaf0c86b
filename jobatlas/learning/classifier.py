"""Logistic regression over sets of text features, shared by the supervised models.

Spark's optimizer keeps dozens of copies of the weights on the driver and aggregates all weights on every
iteration, while the vocabulary grows with the corpus. It therefore fits only the common features, whose count
is bounded by example length. A rare feature's weight depends far more on regularization than on other weights,
so it is estimated by aggregating the residuals of that fit and stored in a table that is joined at scoring time.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    signum,
    size,
    unwrap_udt,
)

from jobatlas.functions.columns import evaluate_once
from jobatlas.sources.storage import materialize

# Features are hashed to buckets, so none is dropped. The hash space is sized to keep collisions rare.
WEIGHTS_PER_FEATURE = 8
MIN_WEIGHTS = 2**14
MAX_WEIGHTS = 2**22

# A bucket is common if it occurs in at least this fraction of the examples.
COMMON_SHARE = 1e-4

HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class Model:
    """Per-class weights for hashed features.

    `common` holds the sorted common buckets and their weights. `rare` is a table of each remaining `bucket`
    with its `weights`, or None if they are all zero.
    """

    encoder: HashingTF
    intercepts: np.ndarray
    common: Broadcast
    rare: DataFrame | None = None


def is_held_out(is_labelled: Column) -> Column:
    """Return whether a listing is in the holdout set: one in five labelled listings, selected by ID."""
    return is_labelled & (col("listing_id") % HOLD_OUT_EVERY == 0)


def train(
    examples: DataFrame, regularization: float, l1_ratio: float = 0.0, passes: int = 30
) -> Model | None:
    """Fit a model, or return None if there are no examples.

    Each example has `features` (an array of strings), `label` (a zero-based class) and `count` (its sample weight).
    `l1_ratio` is the L1 fraction of the elastic net penalty, which drives uninformative weights to zero.
    """
    features = examples.select(explode("features").alias("feature"))
    vocab_size = features.agg(approx_count_distinct("feature")).first()[0]
    if not vocab_size:
        return None
    num_buckets = min(
        max(1 << (WEIGHTS_PER_FEATURE * vocab_size).bit_length(), MIN_WEIGHTS),
        MAX_WEIGHTS,
    )
    encoder = HashingTF(
        inputCol="features", outputCol="_vector", binary=True, numFeatures=num_buckets
    )
    hashed = materialize(_hash_features(examples, encoder))
    total_count = hashed.agg(F.sum("count")).first()[0]
    bucket_counts = (
        hashed.withColumn("bucket", explode("_buckets"))
        .groupBy("bucket")
        .agg(F.sum("count").alias("uses"))
    )
    # The optimizer needs at least one bucket, even if none is common.
    common_buckets = sorted(
        row.bucket
        for row in bucket_counts.filter(
            col("uses") >= COMMON_SHARE * total_count
        ).collect()
    ) or [0]

    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, common_buckets)), "_buckets", "_vector"
    )
    regression = LogisticRegression(
        featuresCol="_vector",
        weightCol="count",
        regParam=regularization,
        elasticNetParam=l1_ratio,
        standardization=False,
        maxIter=passes,
        tol=1e-4,
    )
    vectorized = vectorizer.transform(
        hashed.withColumn("_buckets", col("_buckets").cast("array<string>"))
    )
    fitted = regression.fit(materialize(vectorized.drop("_buckets")))
    # The intercept is infinite if all examples belong to one class.
    weights = fitted.coefficientMatrix.toArray()
    intercepts = np.nan_to_num(fitted.interceptVector.toArray())
    if len(weights) == 1:
        weights = np.vstack([np.zeros_like(weights), weights])
        intercepts = np.append(0.0, intercepts)
    model = Model(
        encoder,
        intercepts,
        examples.sparkSession.sparkContext.broadcast(
            (np.array(common_buckets), weights)
        ),
    )
    return replace(
        model,
        rare=_fit_rare_weights(hashed, model, total_count, regularization, l1_ratio),
    )


def with_probabilities(
    df: DataFrame, model: Model | None, untrained: Column
) -> DataFrame:
    """Replace `features` with per-class `probabilities`, falling back to `untrained` if there is no model."""
    if model is None:
        return df.withColumn("probabilities", untrained).drop("features")
    scored = _with_margins(_hash_features(df, model.encoder), model)
    classes = range(len(model.intercepts))
    if model.rare is not None:
        scored = materialize(scored.withColumn("_row", monotonically_increasing_id()))
        rare_weights = scored.select("_row", explode("_rare").alias("bucket")).join(
            model.rare.hint("merge"), "bucket"
        )
        # Decimal sums are order-independent, so identical texts get identical probabilities.
        sums = [
            F.sum(col("weights")[label].cast("decimal(28,18)")).cast("double")
            for label in classes
        ]
        rare_margins = rare_weights.groupBy("_row").agg(array(*sums).alias("_added"))
        margins = [
            col("_margins")[label] + coalesce(col("_added")[label], lit(0.0))
            for label in classes
        ]
        scored = scored.join(rare_margins.hint("merge"), "_row", "left").withColumn(
            "_margins", array(*margins)
        )
    return scored.select(
        *df.drop("features").columns,
        array(*_probabilities(model)).alias("probabilities")
    )


def _hash_features(df: DataFrame, encoder: HashingTF) -> DataFrame:
    """Replace `features` with their sorted hash bucket indexes in `_buckets`."""
    buckets = unwrap_udt("_vector")["indices"]
    return (
        encoder.transform(df)
        .withColumn("_buckets", buckets)
        .drop("features", "_vector")
    )


def _with_margins(hashed: DataFrame, model: Model) -> DataFrame:
    """Replace `_buckets` with per-class `_margins` from the common buckets and the remaining `_rare` buckets."""
    intercepts = model.intercepts
    common_broadcast = model.common

    @arrow_udf("_margins array<double>, _rare array<int>")
    def compute_margins(bucket_lists: pa.Array) -> pa.Array:
        common_buckets, weights = common_broadcast.value
        buckets = bucket_lists.flatten().to_numpy()
        row_idx = np.repeat(np.arange(len(bucket_lists)), bucket_lists.value_lengths())
        weight_idx = np.minimum(
            np.searchsorted(common_buckets, buckets), len(common_buckets) - 1
        )
        is_common = common_buckets[weight_idx] == buckets
        margins = (
            np.column_stack(
                [
                    np.bincount(
                        row_idx, coefs[weight_idx] * is_common, len(bucket_lists)
                    )
                    for coefs in weights
                ]
            )
            + intercepts
        )
        offsets = np.arange(len(bucket_lists) + 1)
        rare_buckets = pa.ListArray.from_arrays(
            np.searchsorted(row_idx[~is_common], offsets), buckets[~is_common]
        )
        class_margins = pa.ListArray.from_arrays(
            offsets * len(weights), margins.ravel()
        )
        return pa.StructArray.from_arrays(
            [class_margins, rare_buckets], ["_margins", "_rare"]
        )

    scored = hashed.withColumn("_weighed", evaluate_once(compute_margins("_buckets")))
    return scored.select(*hashed.drop("_buckets").columns, "_weighed.*")


def _probabilities(model: Model) -> list[Column]:
    exp_margins = [
        exp(col("_margins")[label] - array_max("_margins"))
        for label in range(len(model.intercepts))
    ]
    return [exp_margin / sum(exp_margins) for exp_margin in exp_margins]


def _fit_rare_weights(
    hashed: DataFrame,
    model: Model,
    total_count: int,
    regularization: float,
    l1_ratio: float,
) -> DataFrame | None:
    """Estimate the rare buckets' weights with one Newton step from zero on the fitted model's loss.

    The step uses an upper bound on the curvature, so many rare words in one text cannot jointly overshoot.
    """
    # A bucket's gradient is bounded by its share of the examples, so this L1 penalty would zero every rare weight.
    if regularization * l1_ratio >= COMMON_SHARE:
        return None
    count = col("count")
    probabilities = _probabilities(model)
    residuals = [
        count * ((col("label") == label).cast("int") - prob)
        for label, prob in enumerate(probabilities)
    ]
    if len(residuals) == 2:
        # In binary classification, class 0 is the reference class and its weights stay zero.
        residuals[0] = lit(0.0)
    loss_terms = _with_margins(hashed, model).select(
        "_rare",
        array(*residuals).alias("errors"),
        (count * size("_rare") / 2).alias("curvature"),
    )

    def estimate_weight(label: int) -> Column:
        neg_gradient = F.sum(col("errors")[label]) / total_count
        soft_thresholded = signum(neg_gradient) * greatest(
            F.abs(neg_gradient) - regularization * l1_ratio, lit(0.0)
        )
        return soft_thresholded / (
            regularization * (1 - l1_ratio) + F.sum("curvature") / total_count
        )

    by_bucket = loss_terms.withColumn("bucket", explode("_rare")).groupBy("bucket")
    rare_weights = materialize(
        by_bucket.agg(
            array(*map(estimate_weight, range(len(residuals)))).alias("weights")
        )
    )
    return None if rare_weights.isEmpty() else rare_weights
