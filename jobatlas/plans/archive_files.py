"""Archive the provider's files in full, so that fields missing from the schema can be reprocessed later."""

import json
import logging
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import VariantType

from jobatlas.functions import json_values as J
from jobatlas.functions.columns import evaluate_once
from jobatlas.plans.reporting import log_rows
from jobatlas.schemas import SEARCH_QUERY_SCHEMA, build_schema
from jobatlas.session import get_shuffle_partitions, using_settings
from jobatlas.sources.archive import SnapshotArchive
from jobatlas.sources.snapshot_files import (
    SMALL_ARROW_BATCH_SETTINGS,
    SnapshotFiles,
    parse_files,
)
from jobatlas.sources.snapshots import unusable_reason
from jobatlas.sources.storage import materialize
from jobatlas.workers import ship_library

log = logging.getLogger(__name__)

_JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|([\[{])|([\]}])|([,:])')
_ENVELOPE_STRING_FIELDS = ("source", "run_id", "dataset_id")
_CHARS_PER_CHUNK = 2**20


def archive_files(files: SnapshotFiles, archive: SnapshotArchive) -> DataFrame:
    """Archive each readable file as a snapshot of the same name; return `file_name` and `reason` for skipped files.

    Each item's raw JSON is preserved. Files that are already archived are skipped, so the job is
    idempotent.
    """
    spark = files.spark
    ship_library(spark)
    parsed_df = parse_files(files.all_files(), "content")
    checked_df = parsed_df.select(
        "file_name",
        "ingested_at",
        "declared_items",
        unusable_reason().alias("reason"),
        "content",
    )
    with using_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        split_df = materialize(
            checked_df.mapInArrow(
                _split_documents, f"{checked_df.schema.toDDL()}, item_pos int"
            )
        )

    envelopes_df = split_df.filter(col("item_pos").isNull()).withColumnRenamed(
        "file_name", "snapshot"
    )
    archived_df = archive.envelopes().select(
        "snapshot", lit("is already archived").alias("known")
    )
    envelopes_df = envelopes_df.join(archived_df, "snapshot", "left").withColumn(
        "reason", coalesce("reason", "known")
    )
    pending_df = envelopes_df.filter(col("reason").isNull())
    if not pending_df.isEmpty():
        items_df = split_df.dropna(subset="item_pos").withColumnsRenamed(
            {"file_name": "snapshot", "content": "item_json"}
        )
        archive.add(
            _parse_envelopes(pending_df),
            items_df,
            "snapshot",
            get_shuffle_partitions(spark),
        )
    skipped_df = envelopes_df.dropna(subset="reason").select(
        col("snapshot").alias("file_name"), "reason"
    )
    log_rows(log, "Files that were not archived", skipped_df)
    return skipped_df


def _parse_envelopes(envelopes_df: DataFrame) -> DataFrame:
    envelope_schema = build_schema(
        **dict.fromkeys([*_ENVELOPE_STRING_FIELDS, "query"], VariantType())
    )
    query_cols = [
        J.as_string(J.get_member("sent.query", name)).alias(name)
        for name in SEARCH_QUERY_SCHEMA.names
    ]
    return envelopes_df.withColumn(
        "sent", evaluate_once(J.parse_document("content", envelope_schema))
    ).select(
        "snapshot",
        col("ingested_at").alias("ingested_at_utc"),
        *[
            J.as_string(col("sent")[name]).alias(name)
            for name in _ENVELOPE_STRING_FIELDS
        ],
        struct(*query_cols).alias("query"),
        col("declared_items").alias("item_count"),
        col("content").alias("as_sent"),
    )


def _split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each file row into an envelope row followed by one row per item, each with its JSON in `content`."""
    for batch in batches:
        for chunk in _iter_document_chunks(batch):
            row_indices, item_positions, texts = map(list, zip(*chunk))
            output_batch = (
                batch.drop_columns("content")
                .take(row_indices)
                .append_column("content", pa.array(texts, pa.string()))
            )
            yield output_batch.append_column(
                "item_pos", pa.array(item_positions, pa.int32())
            )


def _iter_document_chunks(
    batch: pa.RecordBatch,
) -> Iterator[list[tuple[int, int | None, str | None]]]:
    """Yield (row_index, item_pos, text) for each envelope and item, in chunks of about `_CHARS_PER_CHUNK` characters."""
    chunk, char_count = [], 0
    for row_index, (content, reason) in enumerate(
        zip(batch["content"], batch["reason"])
    ):
        envelope, items = (
            (None, []) if reason.is_valid else _split_document(content.as_py())
        )
        lines = (item.replace("\n", "").replace("\r", "") for item in items)
        for item_pos, text in chain([(None, envelope)], enumerate(lines)):
            chunk.append((row_index, item_pos, text))
            char_count += len(text or "")
            if char_count >= _CHARS_PER_CHUNK:
                yield chunk
                chunk, char_count = [], 0
    if chunk:
        yield chunk


def _split_document(document: str) -> tuple[str, list[str]]:
    """Split a valid document into the JSON text of its envelope and of each item."""
    elements = _iter_json_elements(document.strip())
    members = {json.loads(key): (key, value) for key, value in zip(elements, elements)}
    _, items_json = members.pop("items")
    return "{" + ",".join(map(":".join, members.values())) + "}", list(
        _iter_json_elements(items_json)
    )


def _iter_json_elements(json_text: str) -> Iterator[str]:
    """Yield the raw text of each element of a valid JSON array, or of each key and value of an object."""
    depth, start = 0, 1
    for match in _JSON_TOKEN_PATTERN.finditer(json_text):
        open_bracket, close_bracket, separator = match.groups()
        if depth == 1 and (close_bracket or separator):
            yield from filter(None, [json_text[start : match.start()].strip()])
            start = match.end()
        depth += bool(open_bracket) - bool(close_bracket)
