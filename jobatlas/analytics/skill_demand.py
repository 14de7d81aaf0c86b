"""Skill demand reports, computed by matching the board's posting text against a skill catalog."""

import math
from collections.abc import Collection
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    unix_date,
)

from jobatlas.functions.columns import typed_literal
from jobatlas.functions.match_fields import join_keywords
from jobatlas.functions.skills import SkillProfile
from jobatlas.functions.times import parse_published_date, week_start
from jobatlas.operators.dedupe import get_first_listings
from jobatlas.operators.postings import with_skill_indices
from jobatlas.sources.storage import materialize

_ANY_SKILL = -1


def compute_weekly_trend(listings: DataFrame, catalog: SkillProfile) -> DataFrame:
    """Compute the weekly share of new postings that require each skill, with the previous week's share."""
    week = week_start(parse_published_date("publishedAt"))
    postings = (
        _get_postings_with_skills(listings, catalog)
        .withColumn("week_start", week)
        .dropna(subset="week_start")
    )
    # Append a sentinel index to every posting to get the weekly total in the same pass.
    weekly_counts = (
        postings.select(
            "week_start", explode(array_append("slots", _ANY_SKILL)).alias("slot")
        )
        .groupBy("week_start", "slot")
        .count()
        .groupBy("week_start")
        .agg(map_from_entries(collect_list(struct("slot", "count"))).alias("tally"))
    )
    skill_counts = weekly_counts.select(
        "week_start", "tally", catalog.each_skill()
    ).select(
        "week_start",
        "skill_id",
        "keyword",
        col("tally")[_ANY_SKILL].alias("postings"),
        coalesce(col("tally")[col("slot")], lit(0)).alias("matched"),
    )
    shares = skill_counts.withColumn("share", col("matched") / col("postings"))
    skill_window = Window.partitionBy("skill_id").orderBy(unix_date("week_start"))
    return shares.withColumn(
        "previous_share", F.max("share").over(skill_window.rangeBetween(-7, -7))
    )


def find_frequent_itemsets(
    listings: DataFrame, catalog: SkillProfile, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find skill sets of any size that occur in at least `min_support` of the postings."""
    required_skills = materialize(_extract_required_skills(listings, catalog))
    total_postings = required_skills.count()
    # FP-growth computes ceil(support * count) in floating point; subtracting 0.5 keeps the threshold exact.
    min_count = max(math.ceil(min_support * total_postings), 1)
    adjusted_support = min((min_count - 0.5) / max(total_postings, 1), 1.0)
    itemsets = (
        FPGrowth(itemsCol="needs", minSupport=adjusted_support)
        .fit(required_skills)
        .freqItemsets
    )
    return itemsets.select(
        join_keywords(sort_array("items")).alias("skills"),
        size("items").alias("set_size"),
        col("freq").alias("postings"),
        (col("freq") / total_postings).alias("support"),
    )


def build_learning_path(
    listings: DataFrame,
    catalog: SkillProfile,
    known_skills: Collection[str],
    steps: int = 5,
) -> DataFrame:
    """Greedily select skills, at each step maximizing the postings whose requirements are fully covered.

    The listings are scanned once. Each step then aggregates counts per distinct set of missing skills
    and collects one count per catalog skill to the driver.
    """

    def get_missing_skills(required_col: str, skills: Collection[str]) -> Column:
        return array_except(
            required_col, typed_literal(list(skills), "array<string>")
        ).alias("lacking")

    required_skills = _extract_required_skills(listings, catalog).filter(
        size("needs") > 0
    )
    skill_gaps = required_skills.groupBy(get_missing_skills("needs", known_skills)).agg(
        count("*").alias("postings")
    )
    coverable_gaps = materialize(skill_gaps.filter(size("lacking") <= steps))

    candidates = sorted(set(catalog.keywords) - set(known_skills))
    path = []
    for step in range(1, min(steps, len(candidates)) + 1):
        remaining_gaps = coverable_gaps.select(
            get_missing_skills("lacking", [entry["skill"] for entry in path]),
            "postings",
        )
        coverage_counts = (
            remaining_gaps.filter(size("lacking") <= 1)
            .groupBy(get("lacking", 0))
            .sum("postings")
        )
        gains = dict(coverage_counts.collect())
        skill = max(candidates, key=lambda candidate: gains.get(candidate, 0))
        candidates.remove(skill)
        gain = gains.get(skill, 0)
        covered = gains.get(None, 0)
        path.append(
            {
                "step": step,
                "skill": skill,
                "newly_covered": gain,
                "total_covered": covered + gain,
            }
        )

    entry_type = (
        "struct<step:int,skill:string,newly_covered:bigint,total_covered:bigint>"
    )
    return listings.sparkSession.range(1).select(
        inline(typed_literal(path, f"array<{entry_type}>"))
    )


def _get_postings_with_skills(listings: DataFrame, catalog: SkillProfile) -> DataFrame:
    """Return each posting's first listing with the indices of its matched skills."""
    return get_first_listings(with_skill_indices(listings, catalog))


def _extract_required_skills(listings: DataFrame, catalog: SkillProfile) -> DataFrame:
    keywords = array_distinct(catalog.keywords_at("slots"))
    return _get_postings_with_skills(listings, catalog).select(keywords.alias("needs"))
