"""Query entry points that run each report against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobatlas.analytics import (
    companies,
    estimates,
    history,
    market,
    profiles,
    quality,
    searches,
    seniority_rules,
    skill_demand,
    stored_skills,
)
from jobatlas.functions.seniority import deciding_field, seniority_of
from jobatlas.functions.text import extract_city, clean_title
from jobatlas.sources.storage import new_work_path
from jobatlas.sources.tables import TableReader

# Cleaning and searching


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip emoji and extra whitespace from each hit's title, and flag the titles that changed."""
    hits = TableReader(spark, data_dir).read("raw_postings")
    cleaned_title = clean_title("jobTitle")
    is_changed = ~cleaned_title.eqNullSafe(col("jobTitle"))
    return hits.select(
        "hit_id", cleaned_title.alias("jobTitleClean"), is_changed.alias("changed")
    )


def classify_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's seniority and whether it was derived from the title or the experience level."""
    hits = TableReader(spark, data_dir).read("raw_postings")
    return hits.select(
        "hit_id",
        seniority_of().alias("seniority"),
        deciding_field().alias("decided_by"),
    )


def extract_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city from each hit's free-text location."""
    hits = TableReader(spark, data_dir).read("raw_postings")
    return hits.select("hit_id", "location", extract_city("location").alias("city"))


# Job market


def seniority_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the processed batch per seniority, sorted by descending count."""
    return market.count_postings_by_seniority(
        TableReader(spark, data_dir).read("processed_postings")
    )


def score_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean match score of the processed batch per seniority, sorted by name."""
    return market.average_score_by_seniority(
        TableReader(spark, data_dir).read("processed_postings")
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings and match scores by city, seniority and contract type, with all subtotals."""
    return market.build_market_overview(
        TableReader(spark, data_dir).read("warehouse_jobs")
    )


def best_matches_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-matching postings for each city and seniority."""
    return market.get_top_matches(TableReader(spark, data_dir).read("warehouse_jobs"))


def junior_gap_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of junior postings and whether they have the lowest mean match score."""
    return market.compute_junior_gap(
        TableReader(spark, data_dir).read("warehouse_jobs")
    )


def seniority_report_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posting count and mean match score per seniority for each archived snapshot."""
    return market.summarize_seniority_by_snapshot(
        TableReader(spark, data_dir).read("raw_postings")
    )


def title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and distinct raw titles per cleaned title."""
    return market.summarize_titles(TableReader(spark, data_dir).read("raw_postings"))


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company dimension table from the warehouse postings and return it."""
    jobs = TableReader(spark, data_dir).read("warehouse_jobs")
    return companies.write_company_dimension(jobs, new_work_path(spark, "companies"))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postings for the same role that a company reposted under new ids."""
    return companies.group_reposts(TableReader(spark, data_dir).read("raw_postings"))


# Skills


def match_skills(
    spark: SparkSession, data_dir: str, profile: str = "default"
) -> DataFrame:
    """Return each listing's matched skills, unmatched skills and match score."""
    tables = TableReader(spark, data_dir)
    return profiles.score_listings(
        tables.read_spread("board_listings"), tables.profile(profile)
    )


def best_profile_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching skill profile for each listing."""
    tables = TableReader(spark, data_dir)
    return profiles.find_best_profiles(
        tables.read_spread("board_listings"), tables.read("skill_profiles")
    )


def historical_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived snapshot's match scores under the default and revised skill profiles."""
    tables = TableReader(spark, data_dir)
    hits = tables.read_spread("raw_postings")
    return profiles.rescore_snapshots(
        hits, tables.profile("default"), tables.profile("revised")
    )


def provider_match_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provider's skill matches with those recomputed from the archived text."""
    tables = TableReader(spark, data_dir)
    return profiles.compute_provider_agreement(
        tables.read_spread("raw_postings"), tables.profile("default")
    )


def find_jobs_by_skill(
    spark: SparkSession, data_dir: str, skill: str = "SQL"
) -> DataFrame:
    """Return the warehouse postings that matched `skill`."""
    return stored_skills.filter_jobs_by_skill(
        TableReader(spark, data_dir).read("warehouse_jobs"), skill
    )


def skill_demand_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested skills in warehouse postings for each seniority."""
    return stored_skills.compute_demand_by_seniority(
        TableReader(spark, data_dir).read("warehouse_jobs")
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return stored_skills.pairs(TableReader(spark, data_dir).read("warehouse_jobs"))


def weekly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of newly published postings that mention each tracked skill."""
    tables = TableReader(spark, data_dir)
    return skill_demand.compute_weekly_trend(
        tables.read_spread("board_listings"), tables.profile("catalog")
    )


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent skill itemsets of any size, with a minimum support of 1% of postings."""
    tables = TableReader(spark, data_dir)
    return skill_demand.find_frequent_itemsets(
        tables.read_spread("board_listings"), tables.profile("catalog")
    )


def skills_to_learn_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new skills, in learning order, that qualify the job seeker for the most postings."""
    tables = TableReader(spark, data_dir)
    listings = tables.read_spread("board_listings")
    known_skills = tables.profile("default").keywords
    return skill_demand.build_learning_path(
        listings, tables.profile("catalog"), known_skills
    )


# Seniority rules


def title_versus_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often title and experience level disagree on seniority, and how often each leaves it unspecified."""
    return seniority_rules.compare_title_and_level(
        TableReader(spark, data_dir).read("raw_postings")
    )


def seniority_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the postings that each candidate seniority rule set would reclassify."""
    tables = TableReader(spark, data_dir)
    return seniority_rules.compute_rule_impact(
        tables.read("raw_postings"), tables.read("seniority_rules")
    )


def unspecified_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words from titles classified as 'unspecified', as candidates for new rules."""
    return seniority_rules.find_unclassified_words(
        TableReader(spark, data_dir).read("raw_postings")
    )


# History


def posting_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's first-seen, last-seen and closing times."""
    tables = TableReader(spark, data_dir)
    return history.compute_posting_lifecycles(
        tables.read("raw_postings"), tables.read("snapshot_runs")
    )


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history: one row per posting version, with its validity period."""
    hits = TableReader(spark, data_dir).read("raw_postings")
    return history.write_history(hits, new_work_path(spark, "history"))


def daily_seniority_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active postings, new postings and mean match score per seniority."""
    return history.compute_daily_trend(
        TableReader(spark, data_dir).read("raw_postings")
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long postings stay open per seniority; active postings are right-censored."""
    tables = TableReader(spark, data_dir)
    return history.survival(tables.read("raw_postings"), tables.read("snapshot_runs"))


def posting_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often advertisers edit each field after publishing."""
    return history.count_field_edits(TableReader(spark, data_dir).read("raw_postings"))


def closed_warehouse_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse postings that are no longer on the job board."""
    tables = TableReader(spark, data_dir)
    return history.find_closed_jobs(
        tables.read("warehouse_jobs"),
        tables.read("raw_postings"),
        tables.read("snapshot_runs"),
    )


# Searches


def current_postings_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active postings in the latest snapshot of each search."""
    tables = TableReader(spark, data_dir)
    return searches.get_current_postings(
        tables.read("snapshot_runs"), tables.read("raw_postings")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the postings added, removed and retained in each snapshot since the previous run of its search."""
    tables = TableReader(spark, data_dir)
    return searches.diff_consecutive_runs(
        tables.read("snapshot_runs"), tables.read("raw_postings")
    )


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings each search returns, and how many are exclusive to that search."""
    tables = TableReader(spark, data_dir)
    return searches.compute_search_yields(
        tables.read("snapshot_runs"), tables.read("raw_postings")
    )


def search_cap_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching postings cut off by each saved search's result limit."""
    tables = TableReader(spark, data_dir)
    return searches.count_truncated_results(
        tables.read_spread("board_listings"), tables.read("saved_searches")
    )


# Data quality


def dedupe_snapshot_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings within each archived snapshot and flag conflicting duplicates."""
    return quality.deduplicate_hits(TableReader(spark, data_dir).read("raw_postings"))


def dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's declared items, row counts before and after deduplication, and rows removed."""
    tables = TableReader(spark, data_dir)
    return quality.audit_snapshot_counts(
        tables.read("snapshot_runs"), tables.read("raw_postings")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, how often each raw text field is null, blank or 'Not Applicable'."""
    return quality.compute_field_completeness(
        TableReader(spark, data_dir).read("raw_postings")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types the provider has sent, with first-seen and last-seen times."""
    return quality.detect_schema_drift(
        TableReader(spark, data_dir).snapshot_files().elements()
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warehouse posting and violated constraint."""
    return quality.find_constraint_violations(
        TableReader(spark, data_dir).read_as_stored("warehouse_jobs")
    )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings that were never loaded, are stale or have no raw data."""
    tables = TableReader(spark, data_dir)
    return quality.reconcile_postings(
        tables.read("raw_postings"), tables.read("warehouse_jobs")
    )


# Estimates


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and companies per week and city, with totals."""
    return estimates.estimate_distinct_postings(
        TableReader(spark, data_dir).read("raw_postings")
    )


def approx_posting_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quantiles of the postings in search results, by seniority."""
    return estimates.estimate_age_quantiles(
        TableReader(spark, data_dir).read("raw_postings")
    )


def approx_top_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent companies in search results, with estimated hit counts."""
    return estimates.estimate_top_advertisers(
        TableReader(spark, data_dir).read("raw_postings")
    )
