"""Tests for the query plan properties needed at scale, such as pushdown, column pruning and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id, when

from jobatlas import catalog
from jobatlas.analytics import history
from jobatlas.operators import groups
from jobatlas.operators.dedupe import get_latest_hits
from jobatlas.operators.groups import join_lookup, with_group_aggregates
from jobatlas.operators.ranking import top_per_key
from jobatlas.operators.timelines import with_neighbour_value
from jobatlas.sources.tables import TableReader
from tests.helpers import assert_matches_sql, get_physical_plan, rows, settings

QUERIES = catalog.queries()
REPORTS = sorted(
    name for name, query in QUERIES.items() if ".analytics." in query.__module__
)

# Disable auto-broadcast and partition coalescing so that small tables are planned like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def at_scale(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_broadcasts_and_python_udfs(spark, odd_folder, name):
    assert not re.findall(
        "CartesianProduct|Broadcast|EvalPython",
        get_physical_plan(QUERIES[name](spark, odd_folder)),
    )


@pytest.mark.parametrize("name", ["stream_search_alerts"])
def test_search_alerts_match_sql_without_broadcast(spark, odd_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder),
        catalog.load_sql_statements()[name],
        odd_folder,
    )


@pytest.mark.parametrize(
    "name",
    [
        "current_postings_per_search",
        "snapshot_changes",
        "search_yield",
        "posting_lifecycle",
        "repost_groups",
    ],
)
def test_reports_match_sql_when_hot_keys_are_salted(spark, odd_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder),
        catalog.load_sql_statements()[name],
        odd_folder,
    )


def test_profile_scores_match_sql_without_broadcast(spark, odd_folder):
    name = "best_profile_per_listing"
    assert_matches_sql(
        QUERIES[name](spark, odd_folder),
        catalog.load_sql_statements()[name],
        odd_folder,
    )


@pytest.mark.parametrize(
    "name",
    ["clean_titles", "classify_seniority", "extract_cities", "find_jobs_by_skill"],
)
def test_row_level_queries_do_not_shuffle_or_read_descriptions(spark, odd_folder, name):
    assert not re.findall(
        "Exchange|jobDescription", get_physical_plan(QUERIES[name](spark, odd_folder))
    )


def test_skill_filter_is_pushed_down(spark, odd_folder):
    assert "StringContains(matchedKeywords,SQL)" in get_physical_plan(
        QUERIES["find_jobs_by_skill"](spark, odd_folder)
    )


@pytest.mark.parametrize(
    "name", ["title_groups", "best_matches_per_city", "load_change_set", "match_skills"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_folder, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(QUERIES[name](spark, odd_folder)),
    )


def test_deduplication_prunes_unused_columns(spark, odd_folder):
    plan = get_physical_plan(
        get_latest_hits(TableReader(spark, odd_folder).read("raw_postings")).select(
            "sector"
        )
    )
    assert (
        "struct<hit_id:bigint,snapshot_id:bigint,ingested_at_utc:timestamp_ntz,jobId:string,sector:string>"
        in plan
    )


def test_snapshot_files_are_parsed_once(spark, odd_folder):
    plan = get_physical_plan(TableReader(spark, odd_folder).snapshot_files().items())
    assert plan.count("from_json(StructField(pair,VariantType") == 1


def test_posting_history_scans_raw_postings_once(spark, odd_folder):
    versions_df = history.build_posting_versions(
        TableReader(spark, odd_folder).read("raw_postings")
    )
    versions_df.collect()
    assert (
        get_physical_plan(versions_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_skewed_group_is_distributed_across_all_partitions(spark):
    timestamp = expr("TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE")
    skewed_df = spark.range(20_000).withColumns(
        {"key": (col("id") < 0).cast("int"), "time": timestamp}
    )
    aggregated_df = with_group_aggregates(skewed_df, "key", "id", found=(F.max, "id"))
    for result_df in (
        aggregated_df,
        with_neighbour_value(skewed_df, "key", "time", "id", "found"),
    ):
        sizes = [
            row[1]
            for row in result_df.groupBy(spark_partition_id())
            .agg(count("found"))
            .collect()
        ]
        assert len(sizes) == 8 and max(sizes) < 20_000 / 4


@pytest.mark.parametrize(
    "hot_key, keep_unmatched", [(7, False), (7, True), (None, True)]
)
def test_large_lookup_join_salts_hot_key_without_aqe(spark, hot_key, keep_unmatched):
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    facts_df = spark.range(8000).withColumn("key", join_key.cast("int"))
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            facts_df, lookup_df, "key", spread_by="id", keep_unmatched=keep_unmatched
        )
        sizes = [
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("value"))
            .collect()
        ]
    assert rows(joined_df) == rows(
        facts_df.join(lookup_df, "key", "left" if keep_unmatched else "inner")
    )
    assert len(sizes) == 8 and max(sizes) < 8000 / 4


def test_large_lookup_join_handles_empty_input(spark):
    assert join_lookup(spark.range(0), spark.range(5), "id", spread_by="id").isEmpty()


def test_top_per_key_with_large_limit_uses_multiple_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("key", (col("id") < 0).cast("int"))
    top = (
        top_per_key(skewed_df, ["key"], [desc("id")], 15_000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.position, row.id) for row in top) == [
        (rank, 20_000 - rank) for rank in range(1, 15_001)
    ]
    assert len({row.task for row in top}) > 2
