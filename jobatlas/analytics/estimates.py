"""Approximate dashboard metrics over the full archive, each computed in one pass with bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from jobatlas.functions.seniority import seniority_of
from jobatlas.functions.text import extract_city
from jobatlas.functions.times import (
    to_utc_date,
    start_of_day,
    parse_published_date,
    seconds_between,
    week_start,
)

# A theta sketch keeps the 2^14 smallest hashes: exact up to that cardinality, about 0.8% error above it.
THETA_SIZE_LOG2 = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
AGE_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def estimate_distinct_postings(hits: DataFrame) -> DataFrame:
    """Count hits and estimate distinct postings and companies by week and city, with all totals.

    Totals are unions of the finest-grained sketches, which avoids scanning the archive four times.
    Theta sketches are insensitive to input order and duplicates.
    """
    source_columns = {"est_postings": "jobId", "est_companies": "companyName"}

    def build_sketch(name: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        value_hash = when(col(name).isNotNull(), xxhash64(name))
        return theta_sketch_agg(value_hash, THETA_SIZE_LOG2)

    def estimate_cardinality(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, THETA_SIZE_LOG2))

    week = week_start(to_utc_date("ingested_at_utc"))
    city = extract_city("location")
    sketches = hits.groupBy(week.alias("week_start"), city.alias("city")).agg(
        count("*").alias("hits"),
        *[build_sketch(source).alias(name) for name, source in source_columns.items()],
    )
    return sketches.cube("week_start", "city").agg(
        F.sum("hits").alias("hits"),
        *[estimate_cardinality(name).alias(name) for name in source_columns],
    )


def estimate_age_quantiles(hits: DataFrame) -> DataFrame:
    """Estimate quantiles of posting age at search time, in hours, for each seniority."""
    age_seconds = seconds_between(
        start_of_day(parse_published_date("publishedAt")), "ingested_at_utc"
    )
    hits_with_age = hits.withColumn("hours", age_seconds.cast("double") / 3600).filter(
        col("hours") >= 0
    )
    summary = hits_with_age.groupBy(seniority_of().alias("seniority")).agg(
        count("*").alias("hits"),
        percentile_approx(
            "hours", list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("ages"),
    )
    quantiles = [
        col("ages")[index].alias(name) for index, name in enumerate(AGE_QUANTILES)
    ]
    return summary.select("seniority", "hits", *quantiles)


def estimate_top_advertisers(
    hits: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all companies with at least `share` of the hits, and none below `share` minus `tolerance`.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. It is sized
    to keep the error under half the tolerance, and the threshold is the midpoint of the tolerance band.
    """
    threshold = share - tolerance / 2
    top_k = math.ceil(1 / (share - tolerance))
    num_counters = max(math.ceil(10 / tolerance), top_k)
    top_companies = call_function(
        "approx_top_k", col("companyName"), lit(top_k), lit(num_counters)
    )
    summary = hits.filter(col("companyName") != "").agg(
        top_companies.alias("leaders"), count("*").alias("total_hits")
    )
    candidates = summary.select(
        inline("leaders").alias("companyName", "est_hits"), "total_hits"
    )
    return candidates.filter(col("est_hits") >= col("total_hits") * threshold)
