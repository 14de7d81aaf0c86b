"""Corpus table readers and production settings shared by the queries and the pipeline."""

import logging
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32

from jobatlas.llm import mixing, token_shards, toxicity
from jobatlas.llm.vocabulary import get_tokenizer_path
from jobatlas.sources import storage

log = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS, MAX_COPIES = (1, 2, 3), 3

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` table from `data_dir`."""
    path = f"{data_dir}/{name}.parquet"
    storage.require_path(spark, path, f"{name} table")
    return spark.read.parquet(storage.escape_glob(path))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items. The table has no separate answer column, so the full text is used as the question."""
    return read_table(spark, data_dir, "benchmark").select(
        "item_id", col("text").alias("question")
    )


def is_held_out() -> Column:
    """Return true for the 20% of documents whose labels are held out for evaluation, and false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs` using the labels in `data_dir`, excluding the held-out split."""
    return toxicity.fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MAX_COPIES
    )


def export_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token shards to `path` or a new work directory; read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    path = path or storage.new_work_path(spark, "tokens")
    with storage.appearing_whole(
        spark, storage.qualify_path(spark, path)
    ) as staging_path:
        token_shards.write_token_shards(
            docs, staging_path, get_tokenizer_path(TOKENIZER), END_ID
        )
    log.info("The token shards are in %s", path)
    return compute_token_checksums(spark, path)


def compute_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return doc_id, start, n_tokens and ids_crc32 for each document in the shards at `path`."""
    shards_df = token_shards.read_token_shards(spark, path)
    return shards_df.select(
        "doc_id", "start", "n_tokens", _checksum(col("ids")).alias("ids_crc32")
    )


def _checksum(ids: Column) -> Column:
    """Compute the CRC-32 of an array of token ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_numpy()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return compute_checksums(ids)
