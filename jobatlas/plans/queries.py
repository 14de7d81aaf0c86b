"""Batch jobs exposed as queries over a folder of input tables.

Each query runs its job in a new work folder and reads back the output. Input tables are never
modified, and timestamps are fixed so that results can be compared between runs.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobatlas.errors import JobError, MissingInputError
from jobatlas.functions.json_values import json_type
from jobatlas.functions.times import to_utc_date, format_load_timestamp
from jobatlas.plans import catch_up, chain, load
from jobatlas.plans.archive_files import archive_files
from jobatlas.plans.widen import NewField, widen
from jobatlas.schemas import (
    KEYWORD_LIST_COLUMNS,
    PROCESSED_POSTING_SCHEMA,
    RAW_POSTING_SCHEMA,
    SCORE_COLUMN,
    create_empty_df,
)
from jobatlas.sources.outputs import read_parquet
from jobatlas.sources.processed import ProcessedFolder, read_csv, write_csv
from jobatlas.sources.snapshot_files import LandingFolder
from jobatlas.sources.storage import make_folder, materialize, new_work_path
from jobatlas.sources.tables import TableReader

log = logging.getLogger(__name__)

SEARCH_TIME = datetime(2024, 1, 31)
LOAD_TIME = datetime(2024, 2, 1)
RELOAD_TIME = datetime(2024, 2, 2)

# Fields recently added by the provider that the transform drops.
NEW_FIELDS = (
    NewField("applicant_count", "applicantCount", "bigint"),
    NewField("pay_from", "pay.from", "bigint"),
    NewField("pay_to", "pay.to", "bigint"),
    NewField("pay_currency", "pay.currency", "string"),
)

_PUBLISHED_SCHEMA = "run int, output string, seniority string, succeeded boolean, postings bigint, avg_match_score double"


def check_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify snapshot files as usable, corrupt, missing items or empty."""
    return TableReader(spark, data_dir).snapshot_files().check()


def scan_snapshot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder as one typed table of raw postings with their provenance."""
    return TableReader(spark, data_dir).landing_folder().items()


def export_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed postings as CSV and read the export back."""
    path = new_work_path(spark, "export")
    write_csv(TableReader(spark, data_dir).read("processed_postings"), path)
    return read_csv(spark, path)


def prepare_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed batch in warehouse format: joined keyword lists, integer scores and a load timestamp."""
    return load.prepare_batch(
        TableReader(spark, data_dir).read("processed_postings"),
        format_load_timestamp(LOAD_TIME),
    )


def load_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which processed postings would be inserted, updated or only given a new load timestamp."""
    tables = TableReader(spark, data_dir)
    return load.preview_upsert(
        tables.read("processed_postings"), tables.read("warehouse_jobs")
    )


def _create_processed_folder(spark: SparkSession) -> ProcessedFolder:
    return ProcessedFolder(spark, new_work_path(spark, "processed"))
