"""Query entry points for the streaming jobs. Each processes all available input into a new work folder."""

from pyspark.sql import DataFrame, SparkSession

from jobatlas.sources.storage import new_work_path
from jobatlas.sources.tables import TableReader
from jobatlas.streaming import alerts, monitors


def stream_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per posting missing from the warehouse, deduplicated across snapshots."""
    tables = TableReader(spark, data_dir)
    folder = new_work_path(spark, "new-postings")
    return alerts.new_postings(
        tables.stream("raw_postings"), tables.read("warehouse_jobs"), folder
    ).drain()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for incoming listings that match a saved search and score at least 50."""
    tables = TableReader(spark, data_dir)
    folder = new_work_path(spark, "search-alerts")
    listings = tables.stream("board_listings")
    searches = tables.read("saved_searches")
    return alerts.search_alerts(
        listings, searches, folder, tables.profile("default")
    ).drain()


def stream_seniority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the seniority summary as hits arrive and postings are edited."""
    hits = TableReader(spark, data_dir).stream("raw_postings")
    return monitors.seniority_summary(
        hits, new_work_path(spark, "seniority-summary")
    ).drain()


def stream_rolling_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the demand for each skill over a sliding seven-day window as hits arrive."""
    hits = TableReader(spark, data_dir).stream("raw_postings")
    return monitors.rolling_skill_demand(
        hits, new_work_path(spark, "skill-demand")
    ).drain()


def stream_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each posting's presence sessions, starting a new session after a gap of more than a week."""
    hits = TableReader(spark, data_dir).stream("raw_postings")
    return monitors.presence_sessions(hits, new_work_path(spark, "presence")).drain()


def stream_snapshot_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incoming hits with envelope item counts to determine which snapshots are complete."""
    tables = TableReader(spark, data_dir)
    runs = tables.stream("snapshot_runs")
    hits = tables.stream("raw_postings")
    return monitors.snapshot_completion(
        runs, hits, new_work_path(spark, "completion")
    ).drain()
