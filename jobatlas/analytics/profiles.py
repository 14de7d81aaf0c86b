"""Score posting text against one or more skill profiles.

Text is scanned once, before any shuffle, so only the few matched skill indices are shuffled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from jobatlas.functions.skills import SkillProfile, percentage
from jobatlas.operators.dedupe import (
    dedupe_listings,
    dedupe_hits_per_snapshot,
    get_latest_hits,
)
from jobatlas.operators.groups import join_lookup
from jobatlas.operators.postings import build_match_fields, with_skill_indices
from jobatlas.operators.ranking import first_per_key
from jobatlas.operators.term_join import join_terms


def match_skill_slots(listings: DataFrame, profile: SkillProfile) -> DataFrame:
    """Return listing_id and the matched skill indices (`slots`) for each distinct listing."""
    return dedupe_listings(
        with_skill_indices(listings, profile).select("listing_id", "slots")
    )


def score_listings(listings: DataFrame, profile: SkillProfile) -> DataFrame:
    """Return each listing's matched skills, unmatched skills and match score."""
    return (
        match_skill_slots(listings, profile)
        .withColumns(build_match_fields(profile))
        .drop("slots")
    )


def find_best_profiles(listings: DataFrame, skills: DataFrame) -> DataFrame:
    """Find the top-scoring profile in `skills` for each listing, breaking ties by most matches, then by name.

    Only (listing, term) pairs are shuffled and sorted. Profiles are joined afterwards, preserving the listing
    order, so no task has to buffer the much larger set of per-profile matches.
    """
    term_expr = explode(array_append(coalesce("aliases", array()), col("keyword")))
    skill_terms = skills.select(
        "profile", struct("skill_id", "keyword").alias("skill"), term_expr.alias("term")
    )
    profile_terms = (
        skill_terms.dropna()
        .groupBy("profile", "term")
        .agg(collect_set("skill").alias("skills"))
    )
    skills_by_term = map_from_entries(collect_list(struct("term", "skills"))).alias(
        "skills_by_term"
    )
    profile_sizes = skills.groupBy("profile").agg(count("*").alias("size"))
    profiles = (
        profile_terms.groupBy("profile")
        .agg(skills_by_term)
        .join(profile_sizes, "profile")
    )

    left_join = partial(
        join_lookup,
        most_rows=skill_terms.count(),
        spread_by="listing_id",
        keep_unmatched=True,
    )
    listing_terms = _explode_matched_terms(
        listings, skill_terms.select("term").distinct()
    )
    joined = left_join(
        left_join(listing_terms, profile_terms.select("profile", "term"), "term"),
        profiles,
        "profile",
    )
    # The join yields one row per shared term; keep the first to deduplicate each (listing, profile) pair.
    is_first = col("profile").isNull() | ~arrays_overlap(
        "earlier_terms", map_keys("skills_by_term")
    )
    matched_skills = flatten(
        transform("terms", lambda term: coalesce(col("skills_by_term")[term], array()))
    )
    matches = joined.filter(is_first).select(
        "listing_id", "profile", "size", array_distinct(matched_skills).alias("matched")
    )

    score = percentage(size("matched"), col("size")).alias("score")
    sort_key = when(
        col("profile").isNotNull(),
        struct(-score, -size("matched"), "profile", score, "matched"),
    )
    best_matches = matches.groupBy("listing_id").agg(
        F.min(sort_key).alias("best"), count("profile").alias("profiles")
    )
    return best_matches.select(
        "listing_id",
        col("best.profile").alias("best_profile"),
        coalesce("best.score", lit(0)).cast("int").alias("best_score"),
        coalesce(sort_array("best.matched")["keyword"], array()).alias(
            "matchedKeywords"
        ),
        col("profiles").cast("int").alias("profiles_matched"),
    )


def _explode_matched_terms(listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per listing_id and matched `term`, with all matched `terms` and the preceding `earlier_terms`.

    Every listing also gets one row with a null term, so listings without matches are retained.
    """
    texts = listings.select(
        "listing_id", explode(array("jobTitle", "jobDescription")).alias("text")
    )
    matches = join_terms(texts.filter(col("listing_id").isNotNull()), "text", terms)
    pairs = matches.unionByName(
        listings.select("listing_id"), allowMissingColumns=True
    ).repartition("listing_id")
    distinct_pairs = first_per_key(pairs, ["listing_id", "term"], ["term"])
    with_terms = distinct_pairs.withColumn(
        "terms", collect_list("term").over(Window.partitionBy("listing_id"))
    )
    return with_terms.withColumn(
        "earlier_terms", F.slice("terms", 1, array_position("terms", col("term")) - 1)
    )


def rescore_snapshots(
    hits: DataFrame, default: SkillProfile, revised: SkillProfile
) -> DataFrame:
    """Compare posting scores under the default and revised profiles for each snapshot."""
    postings = dedupe_hits_per_snapshot(
        with_skill_indices(hits, SkillProfile.chained([default, revised]))
    )
    default_match_count = size(
        F.filter("slots", lambda skill_index: skill_index < len(default))
    )
    scores = postings.select(
        "snapshot_id",
        default.score(default_match_count).alias("before"),
        revised.score(size("slots") - default_match_count).alias("after"),
    )
    return scores.groupBy("snapshot_id").agg(
        count("*").alias("postings"),
        avg("before").alias("avg_default"),
        avg("after").alias("avg_revised"),
        count_if(col("after") > col("before")).alias("raised"),
        count_if(col("after") < col("before")).alias("lowered"),
    )


def compute_provider_agreement(hits: DataFrame, profile: SkillProfile) -> DataFrame:
    """Count, per skill, how often the provider's matches agree with those recomputed from the archived text."""

    def contains_keyword(array_col: str) -> Column:
        return coalesce(array_contains(array_col, col("keyword")), lit(False))

    postings = get_latest_hits(with_skill_indices(hits, profile))
    match_flags = postings.select("*", profile.each_skill()).select(
        "skill_id",
        "keyword",
        (
            contains_keyword("matchedKeywords") | contains_keyword("unmatchedKeywords")
        ).alias("assessed"),
        contains_keyword("matchedKeywords").alias("provider"),
        array_contains("slots", col("slot")).alias("text"),
    )
    is_assessed = col("assessed")
    provider_match = col("provider")
    text_match = col("text")
    outcomes = {
        "both_match": provider_match & text_match,
        "provider_only": provider_match & ~text_match,
        "text_only": is_assessed & ~provider_match & text_match,
        "neither": is_assessed & ~provider_match & ~text_match,
        "not_assessed": ~is_assessed,
    }
    # Placeholder rows with null flags don't affect the counts, and keep every skill in the report for an empty archive.
    skills = hits.sparkSession.range(1).select(profile.each_skill()).drop("slot")
    return (
        match_flags.unionByName(skills, allowMissingColumns=True)
        .groupBy("skill_id", "keyword")
        .agg(*[count_if(outcome).alias(name) for name, outcome in outcomes.items()])
    )
