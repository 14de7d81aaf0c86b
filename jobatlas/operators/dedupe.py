"""Deduplicate job posting records. The record that is kept never depends on row order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from jobatlas.operators.ranking import first_per_key


def filter_non_null_job_ids(postings: DataFrame) -> DataFrame:
    """Return the rows with a non-null jobId."""
    return postings.filter(col("jobId").isNotNull())


def get_latest_hits(hits: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest hit for each non-null jobId, optionally also grouped by `group_cols`.

    Keeps the most recently ingested hit, breaking ties by lowest hit_id. Archived hits are numbered
    within their snapshot, so snapshot_id breaks ties between searches that ran at the same time.
    """
    return first_per_key(
        filter_non_null_job_ids(hits),
        ["jobId", *group_cols],
        [desc("ingested_at_utc"), "hit_id", "snapshot_id"],
    )


def dedupe_hits_per_snapshot(hits: DataFrame) -> DataFrame:
    """Remove duplicates caused by pagination within each snapshot. Null jobIds are treated as one key."""
    return first_per_key(hits, ["snapshot_id", "jobId"], ["hit_id"])


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate by listing_id, since the job board delivers some records twice."""
    return first_per_key(listings, ["listing_id"], ["listing_id"])


def get_first_listings(listings: DataFrame) -> DataFrame:
    """Return the earliest job board listing for each non-null jobId."""
    return first_per_key(filter_non_null_job_ids(listings), ["jobId"], ["listing_id"])


def count_duplicates(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Return rows_before, rows_after, removed and null_ids for a deduplication by jobId, overall or per group."""
    job_id_counts = postings.groupBy(*group_cols, "jobId").count()
    rows_before = coalesce(F.sum("count"), lit(0))
    rows_after = count("*")
    null_ids = coalesce(F.sum(when(col("jobId").isNull(), col("count"))), lit(0))
    return job_id_counts.groupBy(*group_cols).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("removed"),
        null_ids.alias("null_ids"),
    )
