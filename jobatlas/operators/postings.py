"""Transformations that score and clean postings and convert them to the warehouse schema.

All are projections, so they need no shuffle and also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, size

from jobatlas.functions.columns import evaluate_once
from jobatlas.functions.match_fields import join_keywords, truncate_score
from jobatlas.functions.seniority import seniority_of
from jobatlas.functions.skills import SkillProfile
from jobatlas.functions.text import extract_city, clean_title
from jobatlas.schemas import (
    KEYWORD_LIST_COLUMNS,
    PROCESSED_POSTING_SCHEMA,
    RAW_POSTING_SCHEMA,
    SCORE_COLUMN,
    WAREHOUSE_JOB_SCHEMA,
    conform_to_schema,
)


def with_skill_indices(postings: DataFrame, profile: SkillProfile) -> DataFrame:
    """Add a `slots` column with the profile indices of the skills found in the title or description."""
    return postings.withColumn("slots", evaluate_once(profile.slots_in()))


def build_match_fields(profile: SkillProfile) -> dict[str, Column]:
    """Build expressions for both keyword lists and the match score from the `slots` column."""
    return {
        "matchedKeywords": profile.keywords_at("slots"),
        "unmatchedKeywords": profile.keywords_at(profile.other_slots("slots")),
        SCORE_COLUMN: profile.score(size("slots")),
    }


def with_match_fields(postings: DataFrame, profile: SkillProfile) -> DataFrame:
    """Set the match score and both keyword lists from the posting's text."""
    return (
        with_skill_indices(postings, profile)
        .withColumns(build_match_fields(profile))
        .drop("slots")
    )


def to_processed(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert raw postings to the 13 processed columns, followed by `extra_cols`. Missing fields are null."""
    derived_cols = {
        "jobTitleClean": clean_title("jobTitle"),
        "city": extract_city("location"),
        "seniority": seniority_of(),
    }
    conformed_df = conform_to_schema(raw_df, RAW_POSTING_SCHEMA, *extra_cols)
    return conformed_df.withColumns(derived_cols).select(
        *PROCESSED_POSTING_SCHEMA.names, *extra_cols
    )


def to_warehouse(
    processed_df: DataFrame, load_timestamp: str, *extra_cols: str
) -> DataFrame:
    """Convert processed postings to the 14 warehouse columns, followed by `extra_cols`."""
    derived_cols = {name: join_keywords(name) for name in KEYWORD_LIST_COLUMNS}
    derived_cols |= {
        SCORE_COLUMN: truncate_score(SCORE_COLUMN),
        "loaded_at_utc": lit(load_timestamp),
    }
    conformed_df = conform_to_schema(
        processed_df, PROCESSED_POSTING_SCHEMA, *extra_cols
    )
    return conformed_df.withColumns(derived_cols).select(
        *WAREHOUSE_JOB_SCHEMA.names, *extra_cols
    )
