"""Data quality checks: duplicates, missing data, provider schema drift and stale rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from jobatlas.functions.columns import true_condition_names
from jobatlas.functions.json_values import json_type
from jobatlas.functions.match_fields import split_keywords
from jobatlas.functions.seniority import SENIORITIES
from jobatlas.functions.text import WHITE_SPACE, fold
from jobatlas.functions.times import to_utc_date, parse_utc, parse_published_date
from jobatlas.operators.dedupe import count_duplicates, filter_non_null_job_ids
from jobatlas.schemas import (
    KEYWORD_LIST_COLUMNS,
    RAW_POSTING_SCHEMA,
    SCORE_COLUMN,
    STRING,
)
from jobatlas.sources.warehouse import check_columns, check_keys

TEXT_FIELDS = tuple(
    field.name for field in RAW_POSTING_SCHEMA if field.dataType == STRING
)


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Return the first hit per snapshot and jobId, with its row count and a flag for conflicting duplicates."""
    compared_columns = ("jobTitle", "companyName", "location", "experienceLevel")
    values = struct(*compared_columns)
    groups = hits.groupBy("snapshot_id", "jobId").agg(
        F.min(struct("hit_id", *compared_columns)).alias("first"),
        count("*").alias("copies"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )
    return groups.select("snapshot_id", "jobId", "first.*", "copies", "conflicting")


def audit_snapshot_counts(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Compare each snapshot's declared item count with its row counts before and after deduplication."""
    actual_counts = count_duplicates(hits, "snapshot_id")
    declared_counts = runs.select(
        "snapshot_id", col("item_count").alias("declared_items")
    )
    audit = declared_counts.join(actual_counts, "snapshot_id", "full").fillna(
        0, actual_counts.drop("snapshot_id").columns
    )
    return audit.withColumn("missing_items", col("declared_items") - col("rows_before"))


def compute_field_completeness(hits: DataFrame) -> DataFrame:
    """Per day and text field, how many hits have it null, blank or 'Not Applicable'."""
    value = col("value")
    # Check the first character up front so that most values skip trimming and lowercasing.
    may_be_missing = F.ascii(value).isin([0, *map(ord, "nN" + WHITE_SPACE)])
    unpivoted = hits.withColumn("day", to_utc_date("ingested_at_utc")).unpivot(
        "day", TEXT_FIELDS, "field", "value"
    )
    field_stats = (
        unpivoted.withColumn("folded", when(may_be_missing, fold(value)))
        .groupBy("day", "field")
        .agg(
            count("*").alias("hits"),
            count_if(value.isNull()).alias("null_values"),
            count_if(col("folded") == "").alias("blank_values"),
            count_if(col("folded") == "not applicable").alias("not_applicable"),
        )
    )
    usable_count = (
        col("hits") - col("null_values") - col("blank_values") - col("not_applicable")
    )
    return field_stats.withColumn("usable_share", usable_count / col("hits"))


def detect_schema_drift(elements: DataFrame) -> DataFrame:
    """Report each field and JSON type in the provider's items, with counts and first-seen and last-seen times."""
    values = elements.select(
        "file_name", "ingested_at", explode("fields").alias("field", "value")
    )
    typed_values = values.withColumn("json_type", json_type("value"))
    per_file = typed_values.groupBy(
        "field", "json_type", "file_name", "ingested_at"
    ).count()
    is_known = col("field").isin(RAW_POSTING_SCHEMA.names).alias("known")
    return per_file.groupBy("field", "json_type", is_known).agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("files"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def find_constraint_violations(jobs: DataFrame) -> DataFrame:
    """Return one row per warehouse posting and violated constraint.

    Invalid columns, keys or timestamps make the whole table unusable and raise an error instead.
    """
    check_columns(jobs)
    check_keys(jobs)
    violations = {
        "null_title": col("jobTitleClean").isNull(),
        "null_city": col("city").isNull(),
        "unknown_seniority": col("seniority").isNull()
        | ~col("seniority").isin(*SENIORITIES),
        "score_out_of_range": ~col(SCORE_COLUMN).between(0, 100),
        "bad_date": col("publishedAt").isNotNull()
        & parse_published_date("publishedAt").isNull(),
        "skill_in_both_lists": arrays_overlap(
            *map(split_keywords, KEYWORD_LIST_COLUMNS)
        ),
    }
    return jobs.select(
        "jobId", explode(true_condition_names(violations)).alias("problem")
    )


def reconcile_postings(hits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Label each posting's warehouse status as 'not_loaded', 'not_archived', 'stale' or 'current'."""
    fetched = (
        filter_non_null_job_ids(hits)
        .groupBy("jobId")
        .agg(F.max("ingested_at_utc").alias("last_fetched"))
    )
    loaded = jobs.select(
        "jobId",
        parse_utc("loaded_at_utc").alias("last_loaded"),
        lit(True).alias("stored"),
    )
    status = (
        when(col("stored").isNull(), "not_loaded")
        .when(col("last_fetched").isNull(), "not_archived")
        .when(col("last_loaded") >= col("last_fetched"), "current")
        .otherwise("stale")
    )
    joined = fetched.join(loaded, "jobId", "full")
    return joined.select("jobId", "last_fetched", "last_loaded", status.alias("status"))
