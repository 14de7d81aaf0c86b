"""The processed layer: cleaned postings as Parquet for the load job and as a human-readable CSV export."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobatlas.functions.match_fields import join_keywords
from jobatlas.schemas import (
    KEYWORD_LIST_COLUMNS,
    PROCESSED_POSTING_SCHEMA,
    STRING,
    conform_to_schema,
    build_schema,
)
from jobatlas.sources import outputs, storage

log = logging.getLogger(__name__)

CSV_POSTING_SCHEMA = build_schema(
    **{
        f.name: STRING if f.name in KEYWORD_LIST_COLUMNS else f.dataType
        for f in PROCESSED_POSTING_SCHEMA
    }
)

# Spreadsheets expect doubled quotes; by default, Spark escapes with backslashes and trims values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(postings: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the CSV export at `path`, with keyword lists joined by '|'.

    By default, the export is a folder of part files, each with a header. `single_file` writes one file
    instead, which sends all rows through a single task and so only suits spreadsheet-sized exports.
    """
    spark = postings.sparkSession
    flattened_df = conform_to_schema(postings, PROCESSED_POSTING_SCHEMA).withColumns(
        {name: join_keywords(name) for name in KEYWORD_LIST_COLUMNS}
    )
    with outputs.replacing(spark, path) as staging_path:
        output_df, output_dir = (
            (flattened_df.repartition(1), f"{staging_path}.parts")
            if single_file
            else (flattened_df, staging_path)
        )
        output_df.write.options(**_CSV_OPTIONS).csv(output_dir, quoteAll=True)
        if single_file:
            (part_file,) = storage.glob_paths(
                spark, f"{storage.escape_glob(output_dir)}/part-*"
            )
            storage.move(spark, part_file, staging_path)
    log.info("The CSV export is in %s", path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export. CSV cannot distinguish empty strings from nulls, so both are read as null."""
    storage.require_path(spark, path, "CSV export")
    reader = spark.read.schema(CSV_POSTING_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(storage.escape_glob(path), multiLine=True, mode="FAILFAST")


@dataclass(frozen=True)
class ProcessedFolder:
    """Output folder of the transform job. Each run overwrites the previous output."""

    spark: SparkSession
    path: str
    single_csv_file: bool = False

    @property
    def parquet_path(self) -> str:
        return f"{self.path}/jobs.parquet"

    @property
    def csv_path(self) -> str:
        return f"{self.path}/jobs.csv"

    def publish(self, postings: DataFrame) -> DataFrame:
        """Write the Parquet and CSV outputs and return the stored rows. Neither is replaced until both are written."""
        with outputs.replacing(self.spark, self.parquet_path) as staging_path:
            postings.write.parquet(staging_path)
            write_csv(
                outputs.read_parquet_like(postings, staging_path),
                self.csv_path,
                self.single_csv_file,
            )
        return outputs.read_parquet_like(postings, self.parquet_path)
