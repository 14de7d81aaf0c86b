"""Posting lifecycles, version history and trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lag,
    lit,
    product,
    sequence,
    struct,
)

from jobatlas.analytics.market import mean_raw_score
from jobatlas.analytics.searches import with_search_ids
from jobatlas.functions.match_fields import truncate_score
from jobatlas.functions.seniority import SENIORITIES, seniority_of
from jobatlas.functions.times import SECONDS_PER_DAY, to_utc_date, seconds_between
from jobatlas.operators.dedupe import filter_non_null_job_ids, get_latest_hits
from jobatlas.operators.groups import join_lookup, with_group_aggregates
from jobatlas.operators.postings import to_processed
from jobatlas.operators.ranking import first_per_key
from jobatlas.operators.timelines import build_scd2_history, with_neighbour_value
from jobatlas.schemas import SCORE_COLUMN
from jobatlas.sources.outputs import overwrite_parquet
from jobatlas.sources.storage import materialize

# A change in any of these starts a new version of a posting.
TRACKED_FIELDS = (
    "jobTitleClean",
    "companyName",
    "city",
    "seniority",
    "contractType",
    SCORE_COLUMN,
)


def compute_posting_lifecycles(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each posting's first-seen, last-seen and closing times, with its snapshot and search counts.

    `gone_at` is the first run after `last_seen` of any search that ever returned the posting, so a
    posting that is missing from one run and later reappears is not treated as closed.
    """
    runs = materialize(
        with_search_ids(runs).select("snapshot_id", "search", "ingested_at_utc")
    )
    searches = runs.drop("ingested_at_utc")
    search_hits = join_lookup(
        filter_non_null_job_ids(hits),
        searches,
        "snapshot_id",
        spread_by="hit_id",
        keep_unmatched=True,
    )
    per_search = search_hits.groupBy("jobId", "search").agg(
        F.min("ingested_at_utc").alias("first"),
        F.max("ingested_at_utc").alias("last"),
        count_distinct("snapshot_id").alias("held"),
    )
    aggregates = {
        "first_seen": (F.min, "first"),
        "last_seen": (F.max, "last"),
        "snapshots": (F.sum, "held"),
        "searches": (F.sum, col("search").isNotNull().cast("int")),
    }
    posting_stats = materialize(
        with_group_aggregates(per_search, "jobId", "search", **aggregates)
    )
    next_runs = materialize(_find_next_runs(posting_stats, runs))
    joined = join_lookup(
        posting_stats,
        next_runs,
        ["search", "last_seen"],
        spread_by="jobId",
        keep_unmatched=True,
    )
    return joined.groupBy("jobId", *aggregates).agg(F.min("next_run").alias("gone_at"))


def _find_next_runs(last_seen_times: DataFrame, runs: DataFrame) -> DataFrame:
    """For each distinct (search, last_seen), return the time of that search's first run strictly after last_seen."""
    run_time = col("ingested_at_utc")
    timeline = (
        runs.select("search", run_time.alias("last_seen"), run_time.alias("run"))
        .unionByName(
            last_seen_times.select("search", "last_seen").dropna(),
            allowMissingColumns=True,
        )
        .groupBy("search", "last_seen")
        .agg(F.max("run").alias("run"))
    )
    return with_neighbour_value(
        timeline, "search", "last_seen", "run", "next_run", following=True
    ).drop("run")


def build_posting_versions(hits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per posting version, with its validity period."""
    deduped_hits = first_per_key(
        filter_non_null_job_ids(hits),
        ["jobId", "ingested_at_utc"],
        ["hit_id", "snapshot_id"],
    )
    processed = to_processed(deduped_hits, "ingested_at_utc").withColumn(
        SCORE_COLUMN, truncate_score(SCORE_COLUMN)
    )
    return build_scd2_history(processed, "jobId", "ingested_at_utc", TRACKED_FIELDS)


def write_history(hits: DataFrame, path: str) -> DataFrame:
    """Replace `<path>/jobs_history` and return it. Derived afresh, it gives late hits their place."""
    return overwrite_parquet(build_posting_versions(hits), f"{path}/jobs_history")


def compute_daily_trend(hits: DataFrame) -> DataFrame:
    """Compute active postings, new postings and mean score per seniority for every day of the archive."""
    dated_hits = filter_non_null_job_ids(hits).withColumns(
        {"day": to_utc_date("ingested_at_utc"), "seniority": seniority_of()}
    )
    # Applied after deduplicating to one row per posting and day, so the window is small even for hot keys.
    is_new = col("day") == F.min("day").over(Window.partitionBy("jobId"))
    daily_stats = (
        get_latest_hits(dated_hits, "day")
        .withColumn("is_new", is_new)
        .groupBy("day", "seniority")
        .agg(
            count("*").alias("postings"),
            count_if("is_new").alias("new_postings"),
            mean_raw_score(),
        )
    )
    date_spine = (
        dated_hits.agg(sequence(F.min("day"), F.max("day")).alias("days"))
        .select(explode("days").alias("day"))
        .withColumn("seniority", explode(lit(list(SENIORITIES))))
    )
    trend = date_spine.join(daily_stats, ["day", "seniority"], "left").fillna(
        0, ["postings", "new_postings"]
    )
    previous_day_count = lag("postings").over(
        Window.partitionBy("seniority").orderBy("day")
    )
    return trend.withColumn("day_change", col("postings") - previous_day_count)


def survival(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days on the market per seniority; active postings are right-censored."""
    seniorities = get_latest_hits(hits.withColumn("seniority", seniority_of())).select(
        "jobId", "seniority"
    )
    duration_seconds = seconds_between("first_seen", coalesce("gone_at", "last_seen"))
    outcomes = (
        compute_posting_lifecycles(hits, runs)
        .join(seniorities, "jobId")
        .groupBy(
            "seniority",
            floor(duration_seconds / SECONDS_PER_DAY).cast("int").alias("days"),
        )
        .agg(
            count("gone_at").alias("gone"),
            count_if(col("gone_at").isNull()).alias("live"),
        )
    )
    seniority_window = Window.partitionBy("seniority")
    at_risk = F.sum(col("gone") + col("live")).over(
        seniority_window.orderBy(desc("days"))
    )
    conditional_survival = 1 - col("gone") / col("at_risk")
    return outcomes.select(
        "seniority", "days", at_risk.alias("at_risk"), "gone", "live"
    ).withColumn(
        "survival", product(conditional_survival).over(seniority_window.orderBy("days"))
    )


def count_field_edits(hits: DataFrame) -> DataFrame:
    """Count the edits, edited postings and changes to null for each tracked field."""
    history = materialize(
        build_posting_versions(hits).select(
            "jobId", "version", struct(*TRACKED_FIELDS).alias("now")
        )
    )
    previous = history.select(
        "jobId", (col("version") + 1).alias("version"), col("now").alias("before")
    )
    changes = [
        struct(
            lit(name).alias("field"),
            col("now")[name].eqNullSafe(col("before")[name]).alias("same"),
            col("now")[name].isNull().alias("erased"),
        )
        for name in TRACKED_FIELDS
    ]
    field_diffs = history.join(previous, ["jobId", "version"]).select(
        "jobId", inline(array(*changes))
    )
    return (
        field_diffs.filter(~col("same"))
        .groupBy("field")
        .agg(
            count("*").alias("edits"),
            count_distinct("jobId").alias("postings"),
            count_if("erased").alias("erased"),
        )
    )


def find_closed_jobs(jobs: DataFrame, hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Return warehouse postings no longer on the job board. Loads never delete rows, so these still appear open."""
    closed = compute_posting_lifecycles(hits, runs).dropna(subset="gone_at")
    return jobs.join(closed, "jobId").select(
        "jobId", "jobTitleClean", "companyName", "city", "last_seen", "gone_at"
    )
