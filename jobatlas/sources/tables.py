"""Read input tables from a folder, each stored as `<name>.parquet` (a single file or a folder of files)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobatlas.functions.skills import Skill, SkillProfile
from jobatlas.schemas import TABLE_SCHEMAS, build_schema
from jobatlas.sources import storage
from jobatlas.sources.snapshot_files import LandingFolder, PackedFiles


@dataclass(frozen=True)
class TableReader:
    """Reads tables using the schemas declared in `schemas.TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        storage.require_path(self.spark, self.path(name), f"{name} table")
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            storage.escape_glob(self.path(name))
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files instead of the declared schema."""
        storage.require_path(self.spark, self.path(name), f"{name} table")
        return self.spark.read.parquet(storage.escape_glob(self.path(name)))

    def read_untrimmed(self, name: str) -> DataFrame:
        """Read a table's declared columns, followed by any extra columns found in its files."""
        declared_columns = {column.lower() for column in TABLE_SCHEMAS[name].names}
        extra_fields = [
            field
            for field in self.read_as_stored(name).schema
            if field.name.lower() not in declared_columns
        ]
        return self.spark.read.schema(
            build_schema(TABLE_SCHEMAS[name], extra_fields)
        ).parquet(storage.escape_glob(self.path(name)))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough parallelism for expensive per-row work, such as scanning or parsing text.

        A table with fewer partitions than half the core count is repartitioned across all cores.
        Larger tables are read without a shuffle.
        """
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores)
            if df.rdd.getNumPartitions() < num_cores / 2
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, including files that are added later."""
        storage.require_path(self.spark, self.path(name), f"{name} table")
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **storage.build_stream_options(files_per_batch)
        )
        # The streaming file source only accepts a single file when it is matched by a glob pattern.
        return reader.parquet(
            f"{storage.escape_glob(str(self.folder))}/{{{name}.parquet}}"
        )

    def snapshot_files(self) -> PackedFiles:
        """Return the snapshot documents packed in the snapshot_files table."""
        return PackedFiles(self.read_spread("snapshot_files"))

    def landing_folder(self) -> LandingFolder:
        """Unpack the snapshot documents as JSON files into a new work folder."""
        return self.snapshot_files().unpack(
            storage.new_work_path(self.spark, "landing")
        )

    def profile(self, name: str) -> SkillProfile:
        """Load the named skill profile, sorted by skill_id. The profile is empty if no rows match."""
        rows = self.read("skill_profiles").filter(col("profile") == name).collect()
        skills = (
            Skill(row.skill_id, row.keyword, tuple(filter(None, row.aliases or ())))
            for row in rows
        )
        return SkillProfile(tuple(sorted(skills, key=lambda skill: skill.skill_id)))
