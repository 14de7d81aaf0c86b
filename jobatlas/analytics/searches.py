"""Per-search reports. A search is a distinct `query` value, and each of its runs is a snapshot."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit, struct

from jobatlas.operators.dedupe import filter_non_null_job_ids
from jobatlas.operators.groups import join_lookup, with_group_aggregates
from jobatlas.operators.ranking import first_per_key
from jobatlas.operators.search import search_results
from jobatlas.operators.timelines import with_neighbour_value
from jobatlas.sources.storage import materialize


def with_search_ids(runs: DataFrame) -> DataFrame:
    """Add `search`, the minimum snapshot_id per query, as a key that is cheaper to shuffle than the query."""
    return with_group_aggregates(
        runs, "query", "snapshot_id", search=(F.min, "snapshot_id")
    )


def get_current_postings(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the postings in the latest snapshot of each search."""
    latest_runs = first_per_key(
        runs, ["query"], [desc("ingested_at_utc"), desc("snapshot_id")]
    )
    current_hits = join_lookup(
        filter_non_null_job_ids(hits).drop("ingested_at_utc"),
        latest_runs,
        "snapshot_id",
        spread_by="hit_id",
    )
    return first_per_key(current_hits, ["snapshot_id", "jobId"], ["hit_id"]).select(
        "snapshot_id",
        "jobId",
        *_search_fields(),
        "ingested_at_utc",
        "hit_id",
        "jobTitle",
        "companyName"
    )


def diff_consecutive_runs(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Count the postings each run added, dropped and kept relative to the previous run of its search.

    `returned` counts added postings that also appeared in an older run. The diff uses only counts
    and a join on snapshot and posting, so a snapshot's postings are never collected in one place.
    """
    run_sequence = with_neighbour_value(
        runs.select("snapshot_id", "query", "ingested_at_utc"),
        key="query",
        time="ingested_at_utc",
        value="snapshot_id",
        name="previous_snapshot_id",
        tie_break=["snapshot_id"],
    )
    snapshot_jobs = materialize(
        filter_non_null_job_ids(hits).select("snapshot_id", "jobId").distinct()
    )
    snapshot_sizes = _count(snapshot_jobs, "snapshot_id", "size")

    run_jobs = join_lookup(
        snapshot_jobs, run_sequence, "snapshot_id", runs.count(), spread_by="jobId"
    )
    previous_jobs = snapshot_jobs.toDF("previous_snapshot_id", "jobId")
    retained_counts = _count(
        run_jobs.join(previous_jobs, previous_jobs.columns, "left_semi"),
        "snapshot_id",
        "kept",
    )

    first_run = F.min(struct("ingested_at_utc", "snapshot_id"))["snapshot_id"].alias(
        "snapshot_id"
    )
    first_seen = run_jobs.groupBy("query", "jobId").agg(first_run)

    run_counts = _merge_counts(
        "snapshot_id",
        snapshot_sizes,
        retained_counts,
        _count(first_seen, "snapshot_id", "debuts"),
    )
    counts = (
        run_sequence.join(run_counts, "snapshot_id", "left")
        .join(
            snapshot_sizes.toDF("previous_snapshot_id", "previous_size"),
            "previous_snapshot_id",
            "left",
        )
        .fillna(0, ["size", "kept", "debuts", "previous_size"])
    )
    added = col("size") - col("kept")
    return counts.select(
        "snapshot_id",
        "previous_snapshot_id",
        added.alias("added"),
        (col("previous_size") - col("kept")).alias("dropped"),
        "kept",
        (added - col("debuts")).alias("returned"),
    )


def compute_search_yields(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Count each search's runs, hits, postings and exclusive postings (found by no other search)."""
    search_hits = join_lookup(
        hits, runs.select("snapshot_id", "query"), "snapshot_id", spread_by="hit_id"
    )
    hit_counts = search_hits.groupBy("query", "jobId").count()
    totals = hit_counts.groupBy("query").agg(
        F.sum("count").alias("hits"), count("jobId").alias("postings")
    )
    searches_per_job = hit_counts.groupBy("jobId").agg(
        count("*").alias("searches"), F.min("query").alias("query")
    )
    exclusive_counts = _count(
        filter_non_null_job_ids(searches_per_job).filter(col("searches") == 1),
        "query",
        "exclusive_postings",
    )
    report = _merge_counts(
        "query", _count(runs, "query", "runs"), totals, exclusive_counts
    )
    return report.select(
        *_search_fields(), "runs", "hits", "postings", "exclusive_postings"
    )


def count_truncated_results(
    listings: DataFrame, saved_searches: DataFrame
) -> DataFrame:
    """Count the postings that match each saved search and how many exceed its result limit."""
    match_counts = _count(
        search_results(listings, saved_searches), "search_id", "matches"
    )
    truncated_count = greatest(col("matches") - greatest("max_items", lit(0)), lit(0))
    report = saved_searches.join(match_counts, "search_id", "left").fillna(
        {"matches": 0}
    )
    return report.select(
        "search_id",
        "keyword",
        "location",
        "max_items",
        "matches",
        truncated_count.alias("lost"),
    )


def _search_fields() -> list[Column]:
    published_window = col("query.publishedAt_window").alias("published_window")
    return [col("query.keyword"), col("query.location"), published_window]


def _count(df: DataFrame, key: str, output_col: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(output_col))


def _merge_counts(key: str, *count_dfs: DataFrame) -> DataFrame:
    """Merge count DataFrames on `key` in a single shuffle, filling missing counts with 0."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs)
    count_cols = [name for name in unioned.columns if name != key]
    return unioned.groupBy(key).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    )
