"""Common interface for raw snapshot sources, covering both provider files and the archive.

An entry is a row with a snapshot's `PROVENANCE_COLUMNS` and status, plus one element of its items:
item_pos, `item` and, if the item is an object, `fields`. A snapshot may also have one entry with a null
item_pos, and always does if it has no elements. A snapshot's status is the maximum over its entries.
"""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, is_valid_utf8, regexp_replace, when

from jobatlas.errors import BadSnapshotError
from jobatlas.functions import json_values as J
from jobatlas.functions.columns import evaluate_once
from jobatlas.functions.times import parse_utc
from jobatlas.schemas import RAW_POSTING_SCHEMA
from jobatlas.sources import storage

PROVENANCE_COLUMNS = (
    "file_name",
    "ingested_at",
    "run_id",
    "query_keyword",
    "query_location",
)

# Maps each unusable status to the reason the snapshot cannot be transformed.
UNUSABLE_REASONS = {
    "corrupt": "is not one complete JSON document",
    "no_items": "has no list of items",
}


def unusable_reason(status_column: str = "status") -> Column:
    """Return the reason a snapshot cannot be transformed, or null if it is usable."""
    return coalesce(
        *[
            when(col(status_column) == status, reason)
            for status, reason in UNUSABLE_REASONS.items()
        ]
    )


def envelope_columns(envelope: Column) -> list[Column]:
    """Extract the provenance columns from a parsed envelope. Missing or wrongly typed values become null."""
    return [
        parse_utc(J.as_string(envelope["ingested_at_utc"])).alias("ingested_at"),
        J.as_string(envelope["run_id"]).alias("run_id"),
        J.as_string(J.get_member(envelope["query"], "keyword")).alias("query_keyword"),
        J.as_string(J.get_member(envelope["query"], "location")).alias(
            "query_location"
        ),
    ]


def with_item_fields(entries: DataFrame) -> DataFrame:
    return entries.withColumn("fields", evaluate_once(J.as_object("item")))


def quote_long_ids(json_text: Column) -> Column:
    """Quote integer jobIds in JSON text that exceed a variant's precision, so they parse as strings."""
    quoted_json = regexp_replace(
        json_text, r'"jobId"(\s*:\s*)(-?[1-9]\d{38,}+)(?![.eE])', '"jobId"$1"$2"'
    )
    return when(is_valid_utf8(json_text), quoted_json)


def posting_columns(fields_column: str = "fields") -> list[Column]:
    """Extract the 14 posting fields from an item. Missing or wrongly typed values become null."""
    columns = []
    for field in RAW_POSTING_SCHEMA:
        value = col(fields_column)[field.name]
        typed_value = (
            J.as_identifier(value)
            if field.name == "jobId"
            else J.as_type(value, field.dataType)
        )
        columns.append(typed_value.alias(field.name))
    return columns


def to_raw_postings(entries: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Convert JSON object entries to raw postings with their provenance, followed by `extra_columns`."""
    object_entries = entries.filter(col("fields").isNotNull())
    return object_entries.select(
        "file_name",
        "item_pos",
        *PROVENANCE_COLUMNS[1:],
        *posting_columns(),
        *extra_columns,
    )


class Snapshots(ABC):
    """Base class for sources of raw snapshots, independent of how they are stored."""

    spark: SparkSession

    @abstractmethod
    def statuses(self) -> DataFrame:
        """Return file_name, status, ingested_at, declared_items and actual_items for each snapshot.

        The status is 'corrupt', 'no_items', 'empty' or 'ok'.
        """

    @abstractmethod
    def entries(self, as_sent: bool = False) -> DataFrame:
        """Return the entries of all snapshots, with `quote_long_ids` applied unless `as_sent` is set."""

    @abstractmethod
    def latest(self) -> tuple[datetime, str] | None:
        """Return the timestamp and name of the latest readable snapshot, by ingest time rather than file name."""

    @abstractmethod
    def postings(self, name: str) -> DataFrame:
        """Return item_pos and the raw posting fields of one snapshot, which must exist and be readable."""

    def newest(self) -> str | None:
        """Return only the snapshot name from `latest`."""
        return snapshot[1] if (snapshot := self.latest()) else None

    def check(self, strict: bool = False) -> DataFrame:
        """Return each snapshot's status and whether its item count matches. If `strict`, raise on a corrupt one."""
        statuses = self.statuses().withColumn(
            "count_matches", col("declared_items") == col("actual_items")
        )
        if strict:
            statuses = storage.materialize(statuses)
            if (
                corrupt_row := statuses.filter(col("status") == "corrupt")
                .orderBy("file_name")
                .first()
            ):
                raise BadSnapshotError(
                    f"The snapshot {corrupt_row.file_name} {UNUSABLE_REASONS['corrupt']}"
                )
        return statuses

    def elements(self) -> DataFrame:
        """Return the entries that contain an item, preserving each value's original type."""
        return self.entries(as_sent=True).filter(col("item_pos").isNotNull())

    def items(self) -> DataFrame:
        """Return the raw postings of all snapshots, as produced by `to_raw_postings`."""
        return to_raw_postings(self.entries())
