"""File, folder and completion marker utilities for any file system the Spark session can access."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobatlas.errors import JobError, MissingInputError

# Limits how much a stream reprocesses after a failure, and the size of each commit.
MAX_BATCH_BYTES = 64 * 2**30

_COMPLETE = "_COMPLETE"


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path string."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    fs, location = _resolve_path(spark, path)
    return fs.exists(location)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive MissingInputError if an input path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"There is no {description} at {path}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, location = _resolve_path(spark, path)
    return fs.getContentSummary(location).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, location = _resolve_path(spark, path)
    fs.mkdirs(location)


def get_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, which resolves identically on every cluster node."""
    fs, location = _resolve_path(spark, path)
    return fs.resolvePath(location).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, qualified with its file system's scheme and authority."""
    fs, location = _resolve_path(spark, path)
    return fs.makeQualified(location).toString()


def format_sql_location(spark: SparkSession, path: str) -> str:
    """Format the path as a SQL string literal for a table's LOCATION clause."""
    return "'" + re.sub(r"([\\'])", r"\\\1", qualify_path(spark, path)) + "'"


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, which Spark's readers would otherwise expand."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name. Intended for small result sets."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_statuses(spark, pattern)) > 0


def glob_paths_df(spark: SparkSession, folder: str, pattern: str) -> DataFrame | None:
    """Return a folder's glob matches as a `path` column, or None if there are none. The listing stays in the JVM."""
    statuses = _glob_statuses(spark, f"{escape_glob(folder)}/{pattern}")
    if not statuses:
        return None
    paths = _to_scala_seq(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    joined_paths = paths.addString(
        spark._jvm.scala.collection.mutable.StringBuilder(), "\0"
    )
    return _paths_to_df(
        spark, spark._jvm.java.util.regex.Pattern.compile("\0").split(joined_paths)
    )


def get_input_uris(scan: DataFrame) -> DataFrame:
    """Return the URIs of a scan's input files as a `path` column. The listing stays in the JVM."""
    return _paths_to_df(scan.sparkSession, scan._jdf.inputFiles())


def get_input_bytes(scan: DataFrame) -> int:
    """Return the total size in bytes of a scan's input files, without listing them again."""
    return int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())


def _paths_to_df(spark: SparkSession, java_strings) -> DataFrame:
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    dataset = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, java_strings), string_encoder
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


def _to_scala_seq(spark: SparkSession, java_array):
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(java_array)


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, location = _resolve_path(spark, pattern)
    return fs.globStatus(location) or []


def build_stream_options(files_per_batch: int | None) -> dict[str, int | str]:
    """Build file stream options that limit each micro-batch by file count if given, otherwise by bytes."""
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # By default, Spark would ignore a late file last modified over a week before the newest one.
    return {**batch_limit, "maxFileAge": "36500d"}


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, location = _resolve_path(spark, path)
    stream = fs.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    _write(*_resolve_path(spark, path), content)


def _write(fs, location, content: bytes) -> None:
    stream = fs.create(location, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def switch_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically overwrite a small text file, so readers see either the old or the new content."""
    fs, location = _resolve_path(spark, path)
    location = fs.makeQualified(location)
    is_local = location.toUri().getScheme() == "file"
    if is_local:
        # Bypass Hadoop's checksum sidecar file, which cannot be replaced atomically with the data file.
        fs = fs.getRawFileSystem()
    temp_location = location.suffix(f".{uuid.uuid4().hex}.draft")
    _write(fs, temp_location, text.encode())
    if not (is_local and fs.rename(temp_location, location)):
        fs_package = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(
            fs_package.Options.Rename, 1
        )
        rename_options[0] = fs_package.Options.Rename.OVERWRITE
        file_context = fs_package.FileContext.getFileContext(
            location.toUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(temp_location, location, rename_options)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, location = _resolve_path(spark, target)
    if fs.exists(location) or not fs.rename(_resolve_path(spark, source)[1], location):
        raise JobError(f"{source} could not be moved to {target}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent`, hidden from Spark's readers, and delete it on exit."""
    path = f"{parent}/_draft-{uuid.uuid4().hex}"
    fs, location = _resolve_path(spark, path)
    fs.mkdirs(location)
    try:
        yield path
    finally:
        fs.delete(location, True)


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a folder and, on success, rename it to `path`, which must not exist."""
    with scratch_folder(spark, path.rpartition("/")[0]) as staging_folder:
        yield f"{staging_folder}/content"
        move(spark, f"{staging_folder}/content", path)


@contextmanager
def fresh_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique folder name under `parent`, and delete that folder if the block raises."""
    name = f"{prefix}{uuid.uuid4().hex}"
    try:
        yield name
    except Exception:
        fs, location = _resolve_path(spark, f"{parent}/{name}")
        fs.delete(location, True)
        raise


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the marker file that indicates a folder is fully written."""
    write_bytes(spark, f"{folder}/{_COMPLETE}", b"")


def list_complete_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Return the names of the folders under `parent` that start with `prefix` and are marked complete."""
    return [
        marker.split("/")[-2]
        for marker in glob_paths(spark, f"{escape_glob(parent)}/{prefix}*/{_COMPLETE}")
    ]


def get_shared_folder(spark: SparkSession) -> str:
    """The cluster's folder for intermediate data, as named by `spark.checkpoint.dir`.

    Only a local session without that setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise JobError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="jobatlas-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for the outputs of one run."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
