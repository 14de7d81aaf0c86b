"""Safely overwrite job outputs at fixed paths that any tool can read.

Spark's overwrite mode deletes the target first, so a failed run leaves no output. Instead, each run
stages its output in a sibling `_<name>.runs` folder and moves it into place only once it is complete.
The previous output is kept under `_<name>.runs`, which Spark and Arrow ignore.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobatlas.errors import JobError
from jobatlas.sources import storage


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a file or folder that replaces the output at `path` if the block succeeds."""
    glob_prefix = f"{storage.escape_glob(path)}/"
    if storage.has_glob_match(spark, f"{glob_prefix}*") and not storage.has_glob_match(
        spark, glob_prefix + "{_SUCCESS,_COMPLETE}"
    ):
        raise JobError(
            f"{path} holds files that are no job's output, so it is not replaced"
        )
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    runs_dir = f"{parent}/_{name}.runs"
    with storage.scratch_folder(spark, runs_dir) as scratch_dir:
        staging_path = f"{scratch_dir}/{name}"
        backup_path = f"{runs_dir}/superseded-{uuid.uuid4().hex}"
        yield staging_path
        if had_output := storage.exists(spark, path):
            storage.move(spark, path, backup_path)
        try:
            storage.move(spark, staging_path, path)
        except Exception:
            if had_output:
                storage.move(spark, backup_path, path)
            raise


def overwrite_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet output at `path` and return the stored rows."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by)
    return read_parquet_like(df, path)


def read_parquet_like(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet files at `path` using the schema of `df`, which works even if no rows were written."""
    return df.sparkSession.read.schema(df.schema).parquet(storage.escape_glob(path))


def read_parquet(
    spark: SparkSession, path: str, description: str = "output"
) -> DataFrame:
    """Read a Parquet output using the schema stored in its files."""
    storage.require_path(spark, path, description)
    return spark.read.parquet(storage.escape_glob(path))
