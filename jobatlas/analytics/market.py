"""Job-market reports: posting counts and match scores by city, seniority and title."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    least,
    lit,
    nullif,
    row_number,
    try_divide,
    when,
)

from jobatlas.functions.match_fields import finite_score
from jobatlas.functions.seniority import SENIORITIES, seniority_of
from jobatlas.functions.text import clean_title
from jobatlas.functions.times import parse_published_date
from jobatlas.operators.dedupe import dedupe_hits_per_snapshot, get_latest_hits
from jobatlas.operators.ranking import top_per_key
from jobatlas.schemas import SCORE_COLUMN


def count_postings_by_seniority(postings: DataFrame) -> DataFrame:
    """Count processed postings per seniority, sorted by descending count."""
    counts = postings.groupBy("seniority").agg(count("*").alias("postings"))
    return counts.orderBy(desc("postings"), "seniority")


def average_score_by_seniority(postings: DataFrame) -> DataFrame:
    """Compute the unrounded mean match score of processed postings per seniority, sorted by name."""
    return postings.groupBy("seniority").agg(mean_raw_score()).orderBy("seniority")


def mean_raw_score() -> Column:
    """Return the mean of the raw provider scores as `avg_score`, excluding NaN and infinite values."""
    return avg(finite_score(SCORE_COLUMN)).alias("avg_score")


def summarize_seniority_by_snapshot(hits: DataFrame) -> DataFrame:
    """Compute posting count and mean score per snapshot and seniority; `position` ranks by count within a snapshot."""
    report = (
        dedupe_hits_per_snapshot(hits.withColumn("seniority", seniority_of()))
        .groupBy("snapshot_id", "seniority")
        .agg(count("*").alias("postings"), mean_raw_score())
    )
    rank_window = Window.partitionBy("snapshot_id").orderBy(
        desc("postings"), "seniority"
    )
    return report.withColumn("position", row_number().over(rank_window))


def build_market_overview(jobs: DataFrame) -> DataFrame:
    """Aggregate postings, companies and scores for every combination of city, seniority and contract type.

    The `all_` flags distinguish subtotals from null values. Postings are pre-aggregated by company
    because the cube expands each input row into eight.
    """
    grouping_flags = {
        "city": "all_cities",
        "seniority": "all_seniorities",
        "contractType": "all_contracts",
    }
    company_stats = jobs.groupBy(
        *grouping_flags, nullif("companyName", lit("")).alias("company")
    ).agg(
        count("*").alias("postings"),
        count(SCORE_COLUMN).alias("scored"),
        F.sum(col(SCORE_COLUMN).cast("double")).alias("score_sum"),
    )
    metrics = {
        "postings": F.sum("postings"),
        "companies": count_distinct("company"),
        "scored": F.sum("scored"),
        "avg_match_score": try_divide(F.sum("score_sum"), F.sum("scored")),
    }
    totals = company_stats.cube(*grouping_flags).agg(
        *[(grouping(name) == 1).alias(flag) for name, flag in grouping_flags.items()],
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    return totals.select(*grouping_flags.values(), *grouping_flags, *metrics)


def get_top_matches(jobs: DataFrame, per_group: int = 10) -> DataFrame:
    """Return the top-scoring postings per city and seniority, breaking ties by most recent publication date."""
    candidates = jobs.filter(col(SCORE_COLUMN).isNotNull() & (col("city") != ""))
    top_matches = top_per_key(
        candidates.withColumn("published", parse_published_date("publishedAt")),
        ["city", "seniority"],
        [desc(SCORE_COLUMN), desc_nulls_last("published"), "jobId"],
        per_group,
    )
    posting_columns = (
        "jobId",
        "jobTitleClean",
        "companyName",
        SCORE_COLUMN,
        "published",
        "jobUrl",
    )
    return top_matches.select("city", "seniority", "position", *posting_columns)


def compute_junior_gap(jobs: DataFrame) -> DataFrame:
    """Compute each city's share of junior postings and whether their mean score is below every other seniority's."""

    def mean_score_where(condition: Column) -> Column:
        return avg(when(condition, col(SCORE_COLUMN)))

    is_junior = col("seniority").eqNullSafe("junior")
    other_means = [
        mean_score_where(col("seniority") == name)
        for name in SENIORITIES
        if name != "junior"
    ]
    return (
        jobs.filter(col("city") != "")
        .groupBy("city")
        .agg(
            count("*").alias("postings"),
            count_if(is_junior).alias("junior_postings"),
            (count_if(is_junior) / count("*")).alias("junior_share"),
            mean_score_where(is_junior).alias("junior_avg_score"),
            mean_score_where(~is_junior).alias("other_avg_score"),
            (mean_score_where(is_junior) < least(*other_means)).alias("junior_lowest"),
        )
    )


def summarize_titles(hits: DataFrame) -> DataFrame:
    """Count postings, distinct raw titles and distinct companies per cleaned title, with the mean score."""
    return (
        get_latest_hits(hits)
        .groupBy(clean_title("jobTitle").alias("jobTitleClean"))
        .agg(
            count("*").alias("postings"),
            count_distinct("jobTitle").alias("spellings"),
            count_distinct("companyName").alias("companies"),
            mean_raw_score(),
        )
    )
