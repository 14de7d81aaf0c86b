"""Append-only streams that emit each alert exactly once and never retract it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobatlas.functions.skills import DEFAULT_PROFILE, SkillProfile
from jobatlas.operators.dedupe import filter_non_null_job_ids
from jobatlas.operators.postings import to_processed, with_match_fields
from jobatlas.operators.search import matching_listings
from jobatlas.schemas import SCORE_COLUMN
from jobatlas.streaming.job import StreamJob, appending, first_arrivals


def new_postings(hits: DataFrame, jobs: DataFrame, folder: str) -> StreamJob:
    """Emit an alert for each posting in the hit stream that is missing from the static `jobs` table.

    Hits are deduplicated before the join, so each posting is looked up once and hot keys cannot cause skew.
    """
    required_columns = (
        "jobId",
        "hit_id",
        "jobTitle",
        "companyName",
        "location",
        "experienceLevel",
        "jobUrl",
    )
    first_hits = first_arrivals(
        filter_non_null_job_ids(hits).select(*required_columns), ["jobId"]
    )
    unmatched_hits = first_hits.join(jobs.select("jobId"), "jobId", "left_anti")
    alerts = to_processed(unmatched_hits, "hit_id").select(
        "jobId", "hit_id", "jobTitleClean", "companyName", "city", "seniority", "jobUrl"
    )
    return appending(alerts, folder, "announcements")


def search_alerts(
    listings: DataFrame,
    searches: DataFrame,
    folder: str,
    profile: SkillProfile = DEFAULT_PROFILE,
    min_score: float = 50,
) -> StreamJob:
    """Emit one alert per saved search and matching streamed listing that scores at least `min_score`."""
    scored_matches = with_match_fields(matching_listings(listings, searches), profile)
    alerts = scored_matches.filter(col(SCORE_COLUMN) >= min_score).select(
        "search_id", "listing_id", "jobId", "jobTitle", SCORE_COLUMN, "matchedKeywords"
    )
    return appending(
        first_arrivals(alerts, ["search_id", "listing_id"]), folder, "alerts"
    )
