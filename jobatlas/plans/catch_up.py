"""Incrementally load the archive into the warehouse by day. Safe to interrupt at any point.

The load log is stored in the metadata (`note`) of the commit that loads the data, so it always matches the table.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, when
from pyspark.sql.types import DateType

from jobatlas.functions.columns import typed_literal
from jobatlas.functions.times import to_utc_date, format_load_timestamp, start_of_day
from jobatlas.operators.dedupe import filter_non_null_job_ids, get_latest_hits
from jobatlas.operators.postings import to_processed, to_warehouse
from jobatlas.schemas import LONG, create_single_row_df, build_schema
from jobatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOG_ENTRY_SCHEMA = build_schema(
    day=DateType(),
    raw_rows=LONG,
    rejected_rows=LONG,
    upserted=LONG,
    inserted=LONG,
    updated=LONG,
    total_rows=LONG,
)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the load log, with one row per loaded day."""
    return create_single_row_df(warehouse.spark).select(
        inline(
            typed_literal(
                _read_log_entries(warehouse),
                f"array<{LOG_ENTRY_SCHEMA.simpleString()}>",
            )
        )
    )


def catch_up(
    hits: DataFrame,
    warehouse: Warehouse,
    end_date: date | None = None,
    loaded_at: datetime | None = None,
    days_per_commit: int = 31,
) -> int:
    """Load the UTC days missing from the load log, oldest first, and return the number of days loaded.

    Logged days are never reloaded, so set `end_date` (inclusive) to exclude days that may still receive
    hits; late-arriving hits are counted in a warning. Each commit rewrites the table, so days are
    batched by `days_per_commit`, which also bounds the work lost to an interruption.
    """
    log_entries = _read_log_entries(warehouse)
    dated_hits = hits.withColumn("day", to_utc_date("ingested_at_utc"))
    counts_by_day = {
        day.isoformat(): count
        for day, count in dated_hits.groupBy("day").count().dropna().collect()
    }
    if late_count := sum(
        max(counts_by_day.pop(entry["day"], 0) - entry["raw_rows"], 0)
        for entry in log_entries
    ):
        log.warning(
            "%d hits arrived for days that are already loaded; a rebuild takes them in",
            late_count,
        )

    pending_days = sorted(
        day
        for day in map(date.fromisoformat, counts_by_day)
        if day <= (end_date or date.max)
    )
    for offset in range(0, len(pending_days), days_per_commit):
        batch_days = pending_days[offset : offset + days_per_commit]
        loaded_days = [date.fromisoformat(e["day"]) for e in log_entries]
        # A simple range predicate can be pushed down to Parquet to skip the rest of the archive.
        first_day = lit(batch_days[0])
        last_day = lit(max(batch_days + loaded_days))
        hits_in_range = dated_hits.filter(
            col("ingested_at_utc").between(
                start_of_day(first_day), start_of_day(last_day + 1)
            )
        )
        batch_hits = hits_in_range.filter(col("day").isin(batch_days))
        # A late-arriving day must not overwrite newer values from a day that is already loaded.
        latest_hits = get_latest_hits(
            hits_in_range.filter(col("day").isin(batch_days + loaded_days))
        )
        if max(loaded_days, default=date.min) > batch_days[0]:
            latest_hits = latest_hits.join(
                batch_hits.select("jobId").distinct(), "jobId", "left_semi"
            )
        log_entries = log_entries + _build_log_entries(batch_hits, warehouse)
        warehouse.upsert(
            to_warehouse(to_processed(latest_hits), format_load_timestamp(loaded_at)),
            note={"days": log_entries},
        )
        warehouse.serve()
    log.info("Loaded %d days", len(pending_days))
    return len(pending_days)


def _read_log_entries(warehouse: Warehouse) -> list[dict]:
    return warehouse.table.current().note.get("days", [])


def _build_log_entries(batch_hits: DataFrame, warehouse: Warehouse) -> list[dict]:
    """Build one small log entry per day, with the row counts from loading the batch's days in order."""
    hit_counts_df = batch_hits.groupBy("jobId", "day").count()
    null_id_count = when(col("jobId").isNull(), col("count")).otherwise(0)
    daily_counts_df = hit_counts_df.groupBy("day").agg(
        F.sum("count").alias("raw_rows"),
        F.sum(null_id_count).alias("rejected_rows"),
        F.count("jobId").alias("upserted"),
    )
    first_seen_df = (
        filter_non_null_job_ids(batch_hits)
        .groupBy("jobId")
        .agg(F.min("day").alias("day"))
    )
    insert_counts_df = (
        first_seen_df.join(warehouse.read(), "jobId", "left_anti")
        .groupBy("day")
        .agg(F.count("*").alias("inserted"))
    )
    metrics_df = daily_counts_df.join(insert_counts_df, "day", "left").fillna(
        {"inserted": 0}
    )

    entries = []
    total_rows = warehouse.table.current().rows
    for row in sorted(metrics_df.collect()):
        total_rows += row.inserted
        derived_fields = {
            "day": row.day.isoformat(),
            "updated": row.upserted - row.inserted,
        }
        entries.append(row.asDict() | derived_fields | {"total_rows": total_rows})
    return entries
