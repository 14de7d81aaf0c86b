"""Read raw snapshots in the provider's delivery format: one JSON document per file.

A document is an envelope (`ingested_at_utc`, `source`, `run_id`, `dataset_id`, `query`,
`item_count`) with the postings under `items`. Files are parsed in parallel, each by one task, and
a malformed file or value never affects another. A JSON document is not splittable, so snapshots
too large for a task's memory belong in the archive, which uses splittable files.
"""

import re
import uuid
from abc import abstractmethod
from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    desc,
    format_string,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from jobatlas.errors import BadSnapshotError, JobError, MissingInputError
from jobatlas.functions import json_values as J
from jobatlas.functions.columns import evaluate_once
from jobatlas.functions.times import parse_utc
from jobatlas.schemas import RAW_POSTING_SCHEMA, create_single_row_df, build_schema
from jobatlas.session import get_shuffle_partitions, using_settings
from jobatlas.sources import storage
from jobatlas.sources.snapshots import (
    PROVENANCE_COLUMNS,
    UNUSABLE_REASONS,
    Snapshots,
    envelope_columns,
    quote_long_ids,
    to_raw_postings,
    with_item_fields,
)

# Read schemas for a document. Variants preserve each value's original type until it is validated.
_INGESTED_AT_SCHEMA = build_schema(ingested_at_utc=VariantType())
DOCUMENT_SCHEMA = build_schema(
    _INGESTED_AT_SCHEMA,
    run_id=VariantType(),
    query=VariantType(),
    item_count=VariantType(),
    items=ArrayType(VariantType()),
)

# Limit memory use: a Python worker buffers several Arrow batches, and each row here is a whole document.
SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)

# Spark assigns at most 32 files to a task, however small they are, so setup overhead outweighs parsing time.
# Repartition to about this size per task instead, subject to a minimum number of tasks per core.
_BYTES_PER_TASK, _TASKS_PER_CORE = 32 * 2**20, 2

# Spark's readers skip hidden files. All but Spark's own markers and checksums still count as snapshots.
_HIDDEN = r"^[_.]"
_BOOKKEEPING = r"^(_SUCCESS|\..*\.crc)\z"


def parse_files(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each file (file_name, content) into one row with its status, envelope fields and untyped items.

    `extra_columns` are passed through as the last columns. Also supports streaming DataFrames.
    """
    J.allow_duplicate_keys(files.sparkSession)
    documents = files.select(
        "file_name",
        *extra_columns,
        evaluate_once(J.parse_document("content", DOCUMENT_SCHEMA)).alias("document"),
    )
    document = col("document")
    status = (
        when(document.isNull(), "corrupt")
        .when(document["items"].isNull(), "no_items")
        .when(array_size(document["items"]) == 0, "empty")
        .otherwise("ok")
    )
    return documents.select(
        "file_name",
        status.alias("status"),
        *envelope_columns(document),
        J.as_integer(document["item_count"]).alias("declared_items"),
        document["items"].alias("items"),
        *extra_columns,
    )


def _parse_preserving_long_ids(files: DataFrame) -> DataFrame:
    return parse_files(
        files.select(
            "file_name", evaluate_once(quote_long_ids(col("content"))).alias("content")
        )
    )


def _explode_items(parsed_df: DataFrame) -> DataFrame:
    return with_item_fields(
        parsed_df.select(
            *PROVENANCE_COLUMNS,
            "status",
            posexplode_outer("items").alias("item_pos", "item"),
        )
    )


class SnapshotFiles(Snapshots):
    """Base class for sources of JSON snapshot documents, independent of how they are stored."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return file_name and content for each file. Zero-length files may be omitted."""

    def all_files(self) -> DataFrame:
        """Return file_name and content for every file, including zero-length files."""
        return self.files()

    def file(self, name: str) -> DataFrame:
        """Return file_name and content for one file, or an empty DataFrame if it does not exist."""
        return self.all_files().filter(col("file_name") == name)

    def statuses(self) -> DataFrame:
        actual_items = array_size("items").cast("long").alias("actual_items")
        return parse_files(self.all_files()).select(
            "file_name", "status", "ingested_at", "declared_items", actual_items
        )

    def entries(self, as_sent: bool = False) -> DataFrame:
        return _explode_items(
            (parse_files if as_sent else _parse_preserving_long_ids)(self.all_files())
        )

    def elements(self) -> DataFrame:
        """Return the entries that contain an item, skipping the lookup of zero-length files, which have none."""
        return _explode_items(parse_files(self.files())).filter(
            col("item_pos").isNotNull()
        )

    def latest(self) -> tuple[datetime, str] | None:
        return self._pick(desc, ["ok", "empty"])

    def oldest(self) -> str | None:
        """Return the name of the earliest snapshot that has items."""
        return snapshot[1] if (snapshot := self._pick(asc, ["ok"])) else None

    def newest_with_items(self) -> str | None:
        return snapshot[1] if (snapshot := self._pick(desc, ["ok"])) else None

    def postings(self, name: str) -> DataFrame:
        parsed_df = storage.materialize(_parse_preserving_long_ids(self.file(name)))
        status_rows = parsed_df.select("status").collect()
        if not status_rows:
            raise MissingInputError(f"There is no snapshot named {name}")
        if status_rows[0].status in UNUSABLE_REASONS:
            raise BadSnapshotError(
                f"The snapshot {name} {UNUSABLE_REASONS[status_rows[0].status]}"
            )
        # A single task has to parse the file, so repartition to process its items in parallel.
        return to_raw_postings(
            _explode_items(parsed_df).repartition("item_pos")
        ).select("item_pos", *RAW_POSTING_SCHEMA.names)

    def _pick(
        self, sort_order: Callable[[str], Column], allowed_statuses: list[str]
    ) -> tuple[datetime, str] | None:
        """Sort files by parsing only their ingest time, then fully parse each until one has an allowed status."""
        ingested_at = parse_utc(J.as_string(col("head.ingested_at_utc")))
        headers = self.files().select(
            "file_name",
            evaluate_once(J.parse_document("content", _INGESTED_AT_SCHEMA)).alias(
                "head"
            ),
        )
        ingest_times = headers.select(ingested_at.alias("time"), "file_name").dropna()
        sorted_df = ingest_times.orderBy(sort_order("time"), sort_order("file_name"))
        offset = 0
        while candidates := sorted_df.offset(offset).take(16 + 3 * offset):
            for timestamp, name in candidates:
                if (
                    parse_files(self.file(name)).select("status").first().status
                    in allowed_statuses
                ):
                    return timestamp, name
            offset += len(candidates)
        return None


class PackedFiles(SnapshotFiles):
    """Snapshot documents packed into a table, one row per file, to avoid the small files problem."""

    def __init__(self, files: DataFrame):
        self.spark = files.sparkSession
        self._files = files.select("file_name", "content")

    def files(self) -> DataFrame:
        return self._files

    def unpack(self, path: str) -> "LandingFolder":
        """Restore the files, byte for byte, into a new folder that must be accessible to pyarrow on the executors."""
        if storage.exists(self.spark, path):
            raise JobError(
                f"Snapshots are only unpacked into a new folder, but {path} exists"
            )
        storage.make_folder(self.spark, path)
        folder = UnpackedFolder(self.spark, path)
        output_files = self._files.select(
            folder.stored_name(col("file_name")).alias("name"), "content"
        )
        with using_settings(self.spark, SMALL_ARROW_BATCH_SETTINGS):
            output_files.mapInArrow(
                _make_file_writer(folder.arrow_uri()), "name string"
            ).write.format("noop").mode("append").save()
        return folder


class LandingFolder(SnapshotFiles):
    """A landing folder to which the provider delivers snapshot documents.

    Hidden files (names starting with '_' or '.') are read with pyarrow on the executors.
    """

    _NESTED = False

    def __init__(self, spark: SparkSession, path: str):
        storage.require_path(spark, path, "landing folder")
        self.spark, self.path = spark, path

    def stored_name(self, name: Column) -> Column:
        """Map a snapshot name to its file name within the folder."""
        return name

    def snapshot_name(self, path: Column) -> Column:
        """Extract the snapshot name from a file path."""
        return substring_index(path, "/", -1)

    def arrow_uri(self) -> str:
        return re.sub("^s3a:", "s3:", storage.get_uri(self.spark, self.path))

    def files(self) -> DataFrame:
        return self._with_hidden(self._dealt(self._scan(self.path)))

    def all_files(self) -> DataFrame:
        scan = self._scan(self.path)
        return self._with_hidden(self._dealt(scan).union(self._passed_over(scan)))

    def zero_length_files(self) -> DataFrame:
        """Return file_name and content for zero-length files, which Spark's readers list but emit no rows for."""
        return self._passed_over(self._scan(self.path))

    def hidden_files(self) -> DataFrame | None:
        """Return file_name and content for hidden files, if any. Batch and streaming readers do not list them."""
        paths = (
            None
            if self._NESTED
            else storage.glob_paths_df(self.spark, self.path, "[_.]*")
        )
        if paths is None:
            return None
        file_names = paths.select(substring_index("path", "/", -1).alias("file_name"))
        return self._read_with_arrow(
            file_names.filter(~col("file_name").rlike(_BOOKKEEPING))
        )

    def file(self, name: str) -> DataFrame:
        placeholder_df = create_single_row_df(self.spark, file_name=name, content="")
        stored_name = placeholder_df.select(self.stored_name(col("file_name"))).first()[
            0
        ]
        path = f"{self.path}/{stored_name}"
        storage.require_path(self.spark, path, f"snapshot named {name}")
        if re.match(_HIDDEN, stored_name):
            return self._read_with_arrow(placeholder_df)
        return (
            self._texts(self._scan(path))
            if storage.get_size_bytes(self.spark, path)
            else placeholder_df
        )

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the entries as a stream. Files must be fully written before they appear in the folder."""
        reader = self.spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
            **storage.build_stream_options(files_per_batch)
        )
        scan = reader.load(
            storage.escape_glob(self.path),
            "binaryFile",
            recursiveFileLookup=self._NESTED,
        )
        return _explode_items(_parse_preserving_long_ids(self._dealt(scan)))

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.load(
            storage.escape_glob(path), "binaryFile", recursiveFileLookup=self._NESTED
        )

    def _tasks(self, scan: DataFrame) -> int:
        target_partitions = (
            get_shuffle_partitions(self.spark)
            if scan.isStreaming
            else storage.get_input_bytes(scan) // _BYTES_PER_TASK
        )
        return max(
            target_partitions,
            _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism,
        )

    def _dealt(self, scan: DataFrame) -> DataFrame:
        """Repartition the file contents evenly. Spark sorts files by size, so coalesce alone would cause skew."""
        num_partitions = self._tasks(scan)
        return self._texts(scan.coalesce(num_partitions)).repartition(
            num_partitions, "file_name"
        )

    def _texts(self, scan: DataFrame) -> DataFrame:
        return scan.select(
            self.snapshot_name(col("path")).alias("file_name"),
            col("content").cast("string"),
        )

    def _with_hidden(self, files: DataFrame) -> DataFrame:
        hidden_files = self.hidden_files()
        return files if hidden_files is None else files.union(hidden_files)

    def _read_with_arrow(self, file_names: DataFrame) -> DataFrame:
        files = file_names.mapInArrow(
            _make_file_reader(self.arrow_uri()), "file_name string, content binary"
        )
        return files.withColumn("content", col("content").cast("string"))

    def _passed_over(self, scan: DataFrame) -> DataFrame:
        """Return the files that the scan lists but emits no rows for, without reading any content."""
        path = url_decode(replace("path", lit("+"), lit("%2B")))
        listed_files = storage.get_input_uris(scan).select(
            self.snapshot_name(path).alias("file_name")
        )
        scanned_files = self._texts(scan.coalesce(self._tasks(scan))).select(
            "file_name"
        )
        skipped_files = listed_files.join(scanned_files, "file_name", "left_anti")
        return skipped_files.withColumn("content", lit(""))


class UnpackedFolder(LandingFolder):
    """A folder created by `PackedFiles.unpack` that supports arbitrary snapshot names.

    File systems reject some characters and long names, so names are URL-encoded and split into
    subfolders every 200 characters. A fixed prefix and suffix keep Spark from treating them as hidden.
    """

    _NESTED = True

    def stored_name(self, name: Column) -> Column:
        return format_string(
            "file-%s.json", regexp_replace(url_encode(name), ".{200}", "$0-/more-")
        )

    def snapshot_name(self, path: Column) -> Column:
        return url_decode(
            regexp_replace(substring_index(path, "/file-", -1), r"-/more-|\.json$", "")
        )


def _make_file_reader(
    folder_uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Build a mapInArrow function that reads each row's file and skips folders. Executors only need pyarrow."""

    def read_files(batches):
        fs, folder = FileSystem.from_uri(folder_uri)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            if fs.get_file_info(f"{folder}/{name}").is_file:
                with fs.open_input_file(f"{folder}/{name}") as source:
                    yield pa.record_batch(
                        {"file_name": [name], "content": [source.read()]}
                    )

    return read_files


def _make_file_writer(
    folder_uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Build a mapInArrow function that writes each row as a file. Executors only need pyarrow."""

    def write_files(batches):
        fs, folder = FileSystem.from_uri(folder_uri)
        # Spark ignores this hidden temp file, so a failed or retried task never exposes a partial write.
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                with fs.open_output_stream(temp_path) as out:
                    out.write(content.as_buffer())
                target_path = f"{folder}/{name.as_py()}"
                fs.create_dir(target_path.rpartition("/")[0])
                fs.move(temp_path, target_path)
        return iter(())

    return write_files
