"""Incrementally deduplicate lines across documents, using only DataFrame functions.

A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. The 128-bit
hashes of all keys seen so far are stored in sorted runs, which are bucketed Parquet tables. Each batch
is checked against every run with a bucketed sort-merge anti join, so the history is never shuffled or
sorted again. The remaining hashes are new and are written as that batch's run. Leveled compaction
keeps the number of runs logarithmic in the number of batches.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from jobatlas.errors import JobError
from jobatlas.llm.columns import ASCII_WHITESPACE, ascii_lower, row_key, text_or_empty
from jobatlas.session import get_shuffle_partitions, using_settings
from jobatlas.sources import storage

MIN_KEY_LENGTH = 10

_HASH_COLUMNS = ["high", "low"]
_SORTED_BUCKET_SCAN_CONF = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


@dataclass(frozen=True)
class SortedRun:
    """The hashes added by batches `first` through `last`, each with the id of the document that retains the line."""

    first: int
    last: int
    level: int
    buckets: int
    path: str

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class LineHashStore:
    """Line hashes stored as sorted runs under `path`. Concurrent writers are not supported.

    Level 0 has one run per recent batch. Once it has `fanout` runs, they are compacted into level 1.
    Every other level has one run, which is merged into the next level when it covers `fanout` times
    the previous level's batch limit. `buckets` is fixed by the first run, so size it for the full
    history; it defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    path: str
    fanout: int = 3
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("A compaction must merge at least two runs")
        if storage.escape_glob(self.path) != self.path:
            raise JobError(f"The catalog would read signs of {self.path} as wildcards")

    def live(self) -> list[SortedRun]:
        """Return the active runs, oldest first. Their hashes are disjoint."""
        runs = []
        for run in sorted(self._written(), key=lambda run: (run.first, -run.last)):
            if not runs or run.first > runs[-1].last:
                runs.append(run)
        return runs

    def superseded(self) -> list[str]:
        """Return the paths of runs replaced by compaction. They can be deleted once the batch results are saved."""
        return sorted(run.path for run in set(self._written()) - set(self.live()))

    def admit(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's new hashes and return the run that contains them. Idempotent for a given `batch_id`."""
        runs = self.live()
        for run in runs:
            if run.first <= batch_id <= run.last:
                return self._read(run)
        if runs and batch_id != runs[-1].last + 1:
            raise JobError(
                f"Batch {batch_id} does not follow batch {runs[-1].last} of the runs at {self.path}"
            )

        num_buckets = (
            runs[0].buckets
            if runs
            else self.buckets or get_shuffle_partitions(self.spark)
        )
        new_run = self._write(
            self.unseen(lines, num_buckets), batch_id, batch_id, 0, num_buckets
        )
        self._compact([*runs, new_run])
        return self._read(new_run)

    def unseen(self, lines: DataFrame, num_buckets: int) -> DataFrame:
        """Return the line hashes that are not in any run, each with the lowest doc_id that contains it."""
        # Aggregate the hash columns so Spark cannot push the join below the groupBy, where hot keys would cause skew.
        agg_exprs = [F.min(name).alias(name) for name in _HASH_COLUMNS] + [
            F.min("row.doc_id").alias("owner")
        ]
        grouped = lines.groupBy(
            *[col(name).alias(f"by_{name}") for name in _HASH_COLUMNS]
        ).agg(*agg_exprs)
        new_hashes = grouped.select(*_HASH_COLUMNS, "owner").repartition(
            num_buckets, *_HASH_COLUMNS
        )
        for run in self.live():
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        return new_hashes

    def _compact(self, runs: list[SortedRun]) -> None:
        runs_to_merge, level = [run for run in runs if run.level == 0], 0
        while sum(run.batches for run in runs_to_merge) >= self.fanout ** (level + 1):
            level += 1
            runs_to_merge += [run for run in runs if run.level == level]
        if level:
            hashes = reduce(DataFrame.union, map(self._read, runs_to_merge))
            self._write(
                hashes,
                min(run.first for run in runs_to_merge),
                runs[-1].last,
                level,
                runs[-1].buckets,
            )

    def _written(self) -> list[SortedRun]:
        names = storage.list_complete_folders(self.spark, self.path, "run-")
        return [
            SortedRun(*map(int, name.split("-")[1:5]), f"{self.path}/{name}")
            for name in names
        ]

    def _write(
        self, hashes: DataFrame, first: int, last: int, level: int, num_buckets: int
    ) -> SortedRun:
        with storage.fresh_folder(
            self.spark, self.path, f"run-{first}-{last}-{level}-{num_buckets}-"
        ) as name:
            run_path = f"{self.path}/{name}"
            with self._table_name() as table, using_settings(
                self.spark, _SORTED_BUCKET_SCAN_CONF
            ):
                writer = hashes.write.bucketBy(num_buckets, *_HASH_COLUMNS).sortBy(
                    *_HASH_COLUMNS
                )
                writer.saveAsTable(
                    table, "parquet", path=storage.qualify_path(self.spark, run_path)
                )
            storage.mark_complete(self.spark, run_path)
        return SortedRun(first, last, level, num_buckets, run_path)

    def _read(self, run: SortedRun) -> DataFrame:
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (high long, low long, owner long) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS "
                f"LOCATION {storage.format_sql_location(self.spark, run.path)}"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires the catalog. Dropping the external table keeps its files."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedupe_batch(
    docs: DataFrame,
    store: LineHashStore,
    batch_id: int,
    min_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Deduplicate one batch as `dedupe_lines` does, also dropping lines seen in earlier batches.

    Batch ids must be consecutive in arrival order, like those of Structured Streaming's `foreachBatch`.
    """
    lines = storage.materialize(_hash_lines(docs, min_length))
    return _remove_lines(
        docs, _find_duplicate_lines(lines, store.admit(lines, batch_id))
    )


def dedupe_lines(
    docs: DataFrame,
    store: LineHashStore,
    num_batches: int = 4,
    min_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Deduplicate lines whose key has at least `min_length` code points, keeping them only in the lowest doc_id.

    The corpus is added to the store in `num_batches` ascending id ranges; the number of batches does not
    affect the result. Lines already in the store are dropped from every document.

    Returns doc_id, the remaining text, n_lines and n_dropped, one row per row of `docs`.
    A null or empty text counts as one empty line. Rows that share an id are treated as one document and
    are not deduplicated against each other. The same applies to null ids, which sort last. Other columns
    are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    quantiles = [i / num_batches for i in range(1, num_batches)] or [1.0]
    bounds = (
        docs.agg(approx_percentile(col("doc_id").cast("long"), quantiles)).first()[0]
        or []
    )
    bounds = sorted(set(bounds[: num_batches - 1]))
    partition = sum(
        (
            coalesce(col("row.doc_id") > bound, lit(True)).cast("int")
            for bound in bounds
        ),
        lit(0),
    )

    hashed = _hash_lines(docs, min_length).withColumn("part", partition)
    path = storage.new_work_path(spark, "lines")
    hashed.write.partitionBy("part").parquet(path)
    staged = spark.read.schema(hashed.schema).parquet(storage.escape_glob(path))

    next_batch_id = max((run.last + 1 for run in store.live()), default=0)
    duplicates = []
    for partition_id in range(len(bounds) + 1):
        lines = staged.filter(col("part") == partition_id)
        duplicates.append(
            _find_duplicate_lines(
                lines, store.admit(lines, next_batch_id + partition_id)
            )
        )
    return _remove_lines(docs, reduce(DataFrame.union, duplicates))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed = docs.select(
        row_key().alias("row"), _split_lines(text_or_empty()).alias("lines")
    )
    lines = keyed.select("row", posexplode("lines").alias("place", "line"))
    trimmed = lines.select(
        "row", "place", btrim("line", lit(ASCII_WHITESPACE)).alias("key")
    )
    keys = trimmed.filter(length("key") >= min_length).withColumn(
        "key", ascii_lower(col("key"))
    )
    return keys.select(
        "row",
        "place",
        xxhash64("key").alias("high"),
        xxhash64(lit(1), "key").alias("low"),
    )


def _find_duplicate_lines(lines: DataFrame, run: DataFrame) -> DataFrame:
    """Return the lines not owned by their document. Including doc_id in the join key avoids skew from common lines."""
    join_condition = [lines[name] == run[name] for name in _HASH_COLUMNS] + [
        lines["row.doc_id"].eqNullSafe(run["owner"])
    ]
    return lines.join(run, join_condition, "left_anti").select("row", "place")


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    # Materialize the positions so this side of the join is a plain scan, which lets Spark split skewed partitions.
    positions = storage.materialize(
        duplicates.groupBy("row").agg(collect_set("place").alias("dropped"))
    )
    joined = docs.select(
        "doc_id", row_key().alias("row"), text_or_empty().alias("text")
    ).join(positions, "row", "left")
    lines, dropped = col("lines"), col("dropped")
    retained = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda pos: lines[pos]
    )
    return joined.withColumn("lines", _split_lines(col("text"))).select(
        "doc_id",
        when(dropped.isNull(), col("text"))
        .otherwise(array_join(retained, "\n"))
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
    )
