"""Jobs that atomically load processed postings or the raw archive into the warehouse."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, size, when

from jobatlas.functions.columns import true_condition_names
from jobatlas.functions.skills import SkillProfile
from jobatlas.functions.times import format_load_timestamp
from jobatlas.operators.dedupe import filter_non_null_job_ids, get_latest_hits
from jobatlas.operators.postings import to_processed, to_warehouse, with_match_fields
from jobatlas.operators.ranking import first_per_key
from jobatlas.plans.reporting import log_rows
from jobatlas.schemas import PROCESSED_POSTING_SCHEMA
from jobatlas.sources.outputs import read_parquet, overwrite_parquet
from jobatlas.sources.stored_table import Audit
from jobatlas.sources.warehouse import SUMMARY_VIEW, Warehouse

log = logging.getLogger(__name__)

# Sort columns for a batch that spans several snapshots: ingestion time and file name for
# backfills, as-of time and search ID for saved searches, and row ID for everything else.
LOAD_ORDER = ("ingested_at", "file_name", "as_of", "search_id", "row_id")


@dataclass(frozen=True)
class LoadReport:
    """Row counts and summary for a load. `rows_left_out` counts rows rejected for a null jobId."""

    rows_upserted: int
    rows_left_out: int
    total_rows: int
    summary: DataFrame


def prepare_batch(processed_df: DataFrame, load_timestamp: str) -> DataFrame:
    """Convert a processed batch to the warehouse columns, followed by any `LOAD_ORDER` columns it has.

    Deduplicates by jobId, keeping the last row in that order. A batch with no ordering columns
    cannot be deduplicated, so the warehouse rejects it if it contains duplicates.
    """
    valid_df = filter_non_null_job_ids(processed_df)
    order_cols = _get_order_columns(processed_df)
    if order_cols:
        valid_df = first_per_key(
            valid_df, ["jobId"], [desc(name) for name in order_cols]
        )
    return to_warehouse(valid_df, load_timestamp, *order_cols)


def load(
    processed_path: str,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    audit: Audit | None = None,
) -> LoadReport:
    """Upsert the processed Parquet table, using `loaded_at` (default: now) as the load timestamp.

    The last write wins, even with nulls or older data, and rows are never deleted. `audit` runs on
    the new table before it is published and can abort the load by raising.
    """
    processed_df = read_parquet(warehouse.spark, processed_path, "processed table")
    upserted_count = warehouse.upsert(
        prepare_batch(processed_df, format_load_timestamp(loaded_at)).drop(*LOAD_ORDER),
        audit,
    )
    if not upserted_count:
        log.warning("Nothing to load from %s", processed_path)
    return _publish_views_and_report(warehouse, upserted_count, processed_df)


def rebuild(
    hits: DataFrame, warehouse: Warehouse, loaded_at: datetime | None = None
) -> LoadReport:
    """Fully rebuild the warehouse, as if every snapshot had been loaded in chronological order.

    Hits with a null jobId are recorded in the `set_aside` output under the warehouse folder.
    """
    null_id_hits = hits.filter(col("jobId").isNull()).select(
        "snapshot_id", "hit_id", "ingested_at_utc", "jobId"
    )
    rejected_hits = overwrite_parquet(null_id_hits, f"{warehouse.table.path}/set_aside")
    jobs = to_warehouse(
        to_processed(get_latest_hits(hits)), format_load_timestamp(loaded_at)
    )
    return _publish_views_and_report(warehouse, warehouse.replace(jobs), rejected_hits)


def refresh_scores(
    hits: DataFrame,
    profile: SkillProfile,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Score each archived posting's latest text against a profile, and upsert the result."""
    rescored_hits = with_match_fields(get_latest_hits(hits), profile)
    jobs = to_warehouse(to_processed(rescored_hits), format_load_timestamp(loaded_at))
    return _publish_views_and_report(warehouse, warehouse.upsert(jobs), hits)


def preview_upsert(processed_df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dry-run an upsert, returning each posting's action and the columns that would change or be set to null."""
    compare_cols = [name for name in PROCESSED_POSTING_SCHEMA.names if name != "jobId"]
    batch_df = prepare_batch(processed_df, format_load_timestamp())
    joined_df = batch_df.alias("new").join(
        jobs.alias("old"), col("new.jobId") == col("old.jobId"), "left"
    )

    is_matched = col("old.jobId").isNotNull()
    changed_flags = {
        name: is_matched & ~col(f"new.{name}").eqNullSafe(col(f"old.{name}"))
        for name in compare_cols
    }
    nulled_flags = {
        name: changed_flags[name] & col(f"new.{name}").isNull() for name in compare_cols
    }
    action = (
        when(~is_matched, "insert")
        .when(size("changed_columns") > 0, "update")
        .otherwise("unchanged")
    )
    return joined_df.withColumn(
        "changed_columns", true_condition_names(changed_flags)
    ).select(
        "new.jobId",
        *_get_order_columns(processed_df),
        action.alias("action"),
        "changed_columns",
        true_condition_names(nulled_flags).alias("erased_columns"),
    )


def _get_order_columns(processed_df: DataFrame) -> list[str]:
    return [name for name in LOAD_ORDER if name in processed_df.columns]


def _publish_views_and_report(
    warehouse: Warehouse, upserted_count: int, source_df: DataFrame
) -> LoadReport:
    """Publish the SQL views for the current table, then log and return the load report."""
    rejected_count = source_df.filter(col("jobId").isNull()).count()
    warehouse.serve()
    report = LoadReport(
        upserted_count,
        rejected_count,
        warehouse.table.current().rows,
        warehouse.summary(),
    )
    log.info(
        "Upserted %d rows and left out %d without a jobId; the table has %d rows",
        upserted_count,
        rejected_count,
        report.total_rows,
    )
    log_rows(log, SUMMARY_VIEW, report.summary)
    return report
