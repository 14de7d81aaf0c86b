"""Cluster listings into role families by required skills, regardless of job title."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    get,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from jobatlas.analytics.profiles import match_skill_slots
from jobatlas.functions.columns import typed_literal
from jobatlas.functions.skills import SkillProfile
from jobatlas.sources.storage import materialize


def cluster_listings(
    listings: DataFrame, catalog: SkillProfile, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Run k-means on binary skill vectors and return each listing's cluster and distance to its centroid.

    The model is fitted on the distinct vectors, weighted by listing count, to avoid iterating over every listing.
    """
    slots = typed_literal(list(range(max(len(catalog), 1))), "array<int>")
    flags = transform(slots, lambda slot: array_contains("slots", slot).cast("double"))

    def with_features(df: DataFrame) -> DataFrame:
        return df.withColumn("flags", flags).withColumn(
            "features", array_to_vector("flags")
        )

    matched = materialize(match_skill_slots(listings, catalog))
    vector_counts = materialize(
        with_features(matched.groupBy("slots").count()).select("features", "count")
    )
    k = vector_counts.limit(num_clusters).count()
    model = (
        KMeans(k=k, weightCol="count", predictionCol="cluster_id", seed=seed).fit(
            vector_counts
        )
        if k > 1
        else None
    )

    def assign_clusters(df: DataFrame) -> DataFrame:
        return model.transform(df) if model else df.withColumn("cluster_id", lit(0))

    # Recompute the centroids, because k-means stops before its centres equal the exact cluster means.
    weighted_mean = Summarizer.mean(col("features"), col("count").cast("double"))
    means = dict(
        assign_clusters(vector_counts)
        .groupBy("cluster_id")
        .agg(weighted_mean)
        .collect()
    )
    centroids = typed_literal(
        [means[i].toArray().tolist() if i in means else [] for i in range(k)],
        "array<array<double>>",
    )
    squared_diffs = zip_with(
        "flags", get(centroids, "cluster_id"), lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assign_clusters(with_features(matched)).select(
        "listing_id",
        size("slots").alias("skills_matched"),
        "cluster_id",
        distance.alias("distance"),
    )
