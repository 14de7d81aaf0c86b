"""Skill reports over the keyword lists that are stored with each posting in the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    array_union,
    col,
    count,
    desc,
    explode,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
)

from jobatlas.functions.match_fields import split_keywords
from jobatlas.schemas import SCORE_COLUMN


def filter_jobs_by_skill(jobs: DataFrame, skill: str) -> DataFrame:
    """Return the postings with an exact match for `skill`, along with their other matched skills."""
    skills = split_keywords("matchedKeywords")
    # The substring filter is redundant with the exact match, but it is pushed down to the Parquet scan.
    matching_jobs = jobs.filter(
        col("matchedKeywords").contains(skill) & array_contains(skills, skill)
    )
    other_skills = array_remove(skills, skill).alias("other_skills")
    return matching_jobs.select(
        "jobId",
        "jobTitleClean",
        "companyName",
        "city",
        "seniority",
        SCORE_COLUMN,
        other_skills,
        "jobUrl",
    )


def compute_demand_by_seniority(jobs: DataFrame) -> DataFrame:
    """Count the assessed and matched postings for each seniority and skill.

    The skill list changes over time, so each share is based only on postings assessed for that skill.
    """
    keyword_list_counts = jobs.groupBy(
        "seniority", "matchedKeywords", "unmatchedKeywords"
    ).count()
    matched = split_keywords("matchedKeywords")
    assessed = array_union(matched, split_keywords("unmatchedKeywords"))
    is_matched = array_contains(matched, col("skill"))
    demand = (
        keyword_list_counts.withColumn("skill", explode(assessed))
        .groupBy("seniority", "skill")
        .agg(
            F.sum("count").alias("assessed"),
            F.sum(when(is_matched, col("count")).otherwise(0)).alias("matched"),
        )
    )
    rank_window = Window.partitionBy("seniority").orderBy(desc("matched"), "skill")
    return demand.withColumns(
        {
            "match_share": col("matched") / col("assessed"),
            "position": row_number().over(rank_window),
        }
    )


def pairs(jobs: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, lift and Jaccard similarity for each pair of matched skills.

    Postings are pre-aggregated by distinct skill set, so pairs are generated once per set
    rather than once per posting.
    """
    skill_set = sort_array(array_distinct(split_keywords("matchedKeywords")))
    set_counts = jobs.groupBy(skill_set.alias("skills")).count()
    exploded = set_counts.select(
        "skills", "count", posexplode("skills").alias("at", "skill_a")
    )
    skill_counts = exploded.groupBy("skill_a").agg(F.sum("count").alias("postings_a"))
    subsequent_skills = F.slice("skills", col("at") + 2, size("skills"))
    pair_counts = (
        exploded.withColumn("skill_b", explode(subsequent_skills))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("count").alias("together"))
    )

    n_ab, n_a, n_b = (
        col(name).cast("double") for name in ("together", "postings_a", "postings_b")
    )
    total_postings = jobs.agg(count("*")).scalar()
    return (
        pair_counts.join(skill_counts, "skill_a")
        .join(skill_counts.toDF("skill_b", "postings_b"), "skill_b")
        .select("skill_a", "skill_b", "together", "postings_a", "postings_b")
        .withColumns(
            {
                "lift": n_ab * total_postings / (n_a * n_b),
                "jaccard": n_ab / (n_a + n_b - n_ab),
            }
        )
    )
