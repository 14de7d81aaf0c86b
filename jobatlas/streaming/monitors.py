"""Streaming aggregations that maintain metrics over incoming hits.

Per-posting state lives in Spark's state store, so a micro-batch touches only the postings it contains.
Each task pre-aggregates its hits per posting, so hot keys do not cause skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, DecimalType

from jobatlas.functions.match_fields import truncate_score
from jobatlas.functions.seniority import seniority_of
from jobatlas.functions.times import (
    SECONDS_PER_DAY,
    to_utc_date,
    from_micros,
    to_micros,
    start_of_day,
    period_number,
)
from jobatlas.operators.dedupe import filter_non_null_job_ids
from jobatlas.schemas import LONG, SCORE_COLUMN, STRING, build_schema
from jobatlas.sources.stored_table import StoredTable
from jobatlas.streaming.job import StreamJob, cached, keeping, thinned, updating
from jobatlas.workers import ship_library

_EXACT_SUM_TYPE = DecimalType(38, 0)
_SENIORITY_TOTALS_SCHEMA = build_schema(
    seniority=STRING, postings=LONG, scored=LONG, score_sum=_EXACT_SUM_TYPE
)
_SESSION_SCHEMA = build_schema(jobId=STRING, first_seen=LONG, last_seen=LONG, hits=LONG)


def seniority_summary(hits: DataFrame, folder: str) -> StreamJob:
    """Maintain the posting count and mean match score per seniority, based on each posting's latest hit.

    An edited posting is retracted from its old group and added to its new one. A stateful UDF would call
    Python once per posting, and a running maximum would lose the old group, forcing a full recount in
    every batch. A posting's state is therefore the list of its pre-deduplicated hits.
    """
    ship_library(hits.sparkSession)
    totals = StoredTable(
        hits.sparkSession, f"{folder}/summary", _SENIORITY_TOTALS_SCHEMA
    )
    recency_keys = {
        "fetched": to_micros("ingested_at_utc"),
        "listed_first": bitwise_not("hit_id"),
        "snapshot_first": bitwise_not(coalesce("snapshot_id", lit(0))),
    }
    recency_columns = [column.alias(name) for name, column in recency_keys.items()]
    value_columns = seniority_of().alias("seniority"), truncate_score(
        SCORE_COLUMN
    ).alias("score")
    projected_hits = filter_non_null_job_ids(hits).select(
        "jobId", *recency_columns, *value_columns
    )
    # current_timestamp() is constant within a micro-batch and unchanged when that batch is replayed.
    batch_marker = -unix_micros(current_timestamp())
    hit = struct(
        *recency_keys, batch_marker.alias("arrived_first"), "seniority", "score"
    )
    candidate_hits = thinned(projected_hits, ["jobId"], recency_keys).select(
        "jobId", hit.alias("hit")
    )
    posting_state = candidate_hits.groupBy("jobId").agg(
        collect_list("hit").alias("hits")
    )
    deltas = posting_state.select(
        inline(_posting_deltas(col("hits"), batch_marker))
    ).select("sign", "seniority", "score")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        sign = col("sign")
        score = col("score").cast(_EXACT_SUM_TYPE)
        signed_metrics = batch_df.select(
            "seniority", sign, sign * score.isNotNull().cast("long"), sign * score
        )
        with cached(_sum_by_seniority(signed_metrics)) as net_deltas:
            if totals.current().note.get("batch_id") != batch_id:
                totals.replace(
                    _sum_by_seniority(totals.read().union(net_deltas)),
                    {"batch_id": batch_id},
                )

    def read_summary() -> DataFrame:
        mean_score = try_divide(col("score_sum").cast("double"), col("scored"))
        non_empty_groups = totals.read().filter(col("postings") > 0)
        return non_empty_groups.select(
            "seniority", "postings", F.round(mean_score, 1).alias("avg_match_score")
        )

    return updating(deltas, folder, apply_batch, read_summary)


def _sum_by_seniority(metrics: DataFrame) -> DataFrame:
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in _SENIORITY_TOTALS_SCHEMA[1:]
    ]
    return metrics.toDF(*_SENIORITY_TOTALS_SCHEMA.names).groupBy("seniority").agg(*sums)


def _posting_deltas(hits: Column, batch_marker: Column) -> Column:
    """Return signed deltas that add a posting's latest hit and retract its latest from earlier batches, if any."""
    previous_hits = F.filter(hits, lambda hit: hit["arrived_first"] != batch_marker)
    addition = array_max(hits).withField("sign", lit(1))
    retraction = array_max(previous_hits).withField("sign", lit(-1))
    return array_compact(array(addition, retraction))


def rolling_skill_demand(
    hits: DataFrame, folder: str, window_days: int = 7
) -> StreamJob:
    """Count distinct postings per skill in sliding windows of `window_days` days starting at each UTC midnight."""
    mentions = filter_non_null_job_ids(hits).select(
        "jobId", to_utc_date("ingested_at_utc"), explode("matchedKeywords")
    )
    mentions = mentions.toDF("jobId", "day", "skill").filter(col("skill") != "")
    window_starts = explode(sequence(col("day") - (window_days - 1), "day"))
    windowed_mentions = mentions.select("jobId", "skill", window_starts.alias("start"))
    posting_counts = (
        thinned(windowed_mentions, windowed_mentions.columns)
        .dropDuplicates()
        .groupBy("start", "skill")
        .count()
    )
    demand = posting_counts.select(
        start_of_day("start"),
        start_of_day(col("start") + window_days),
        "skill",
        "count",
    )
    output_df = demand.toDF("window_start", "window_end", "skill", "postings")
    return keeping(output_df, folder, "demand", ["window_start", "skill"])


def presence_sessions(
    hits: DataFrame, folder: str, max_gap_seconds: int = 7 * SECONDS_PER_DAY
) -> StreamJob:
    """Sessionize hits into the intervals during which each posting is visible. A late hit can merge two sessions.

    Spark's session windows drop rows that arrive behind the watermark, so a posting's state is a list of
    partial sessions: (first_seen, last_seen, hits) per Arrow batch and period with hits. A built-in
    aggregate maintains that list, since a stateful UDF would call Python once per posting.
    """
    ship_library(hits.sparkSession)
    period = period_number("ingested_at_utc", max_gap_seconds).alias("period")
    events = filter_non_null_job_ids(hits).select(
        "jobId", period, to_micros("ingested_at_utc").alias("time")
    )
    partial_sessions = collect_list(struct(*_SESSION_SCHEMA.names[1:])).alias("pieces")
    posting_state = (
        events.mapInArrow(_build_partial_sessions, _SESSION_SCHEMA)
        .groupBy("jobId")
        .agg(partial_sessions)
    )
    sessions = posting_state.select(
        "jobId", inline(merge_sessions(col("pieces"), max_gap_seconds * 1_000_000))
    )
    output_df = sessions.withColumns(
        {name: from_micros(name) for name in ("first_seen", "last_seen")}
    )
    return keeping(output_df, folder, "spells", ["jobId"])


def merge_sessions(partial_sessions: Column, max_gap: int) -> Column:
    """Merge the (first_seen, last_seen, hits) sessions in an array that overlap or are at most `max_gap` apart."""

    def merge_or_append(acc: Column, session: Column) -> Column:
        last_session = try_element_at(acc, lit(-1))
        extended_session = last_session.withField(
            "last_seen", greatest(last_session["last_seen"], session["last_seen"])
        )
        merged_session = extended_session.withField(
            "hits", last_session["hits"] + session["hits"]
        )
        is_within_gap = session["first_seen"] - last_session["last_seen"] <= max_gap
        earlier_sessions = F.slice(acc, 1, size(acc) - 1)
        return when(
            is_within_gap, concat(earlier_sessions, array(merged_session))
        ).otherwise(concat(acc, array(session)))

    return aggregate(
        sort_array(partial_sessions),
        array().cast(ArrayType(_SESSION_SCHEMA[1:])),
        merge_or_append,
    )


def _build_partial_sessions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate hits per posting and period. This is safe because no gap within a period can split a session."""
    for batch in batches:
        groups = pa.table(batch).group_by(["jobId", "period"], use_threads=False)
        partial_sessions = groups.aggregate(
            [("time", "min"), ("time", "max"), ("time", "count")]
        ).drop_columns("period")
        yield from partial_sessions.rename_columns(_SESSION_SCHEMA.names).to_batches()


def snapshot_completion(runs: DataFrame, hits: DataFrame, folder: str) -> StreamJob:
    """Track whether each snapshot has received as many hits as its envelope declares.

    The two streams are unioned and aggregated instead of joined, so the state is two numbers per
    snapshot and hits are never buffered waiting for their envelope.
    """
    envelopes = runs.select("snapshot_id", "item_count")
    events = envelopes.unionByName(
        hits.select("snapshot_id", "hit_id"), allowMissingColumns=True
    )
    declared_count = F.max("item_count")
    received_count = count("hit_id")
    status = (
        when(declared_count.isNull(), "no_envelope")
        .when(received_count == declared_count, "complete")
        .when(received_count < declared_count, "short")
        .otherwise("excess")
    )
    statuses = events.groupBy("snapshot_id").agg(
        declared_count.alias("declared_items"),
        received_count.alias("received_items"),
        status.alias("status"),
    )
    return keeping(statuses, folder, "snapshots", ["snapshot_id"])
