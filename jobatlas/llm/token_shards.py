"""Store a corpus as token ids in ORC files, sorted by ascending doc_id.

`<path>/shards` contains one file per doc_id range and one row per document. ORC stores each stripe's
token ids in a single run-length encoded integer stream, and Spark reads stripes in parallel. Row indexes
and Bloom filters on doc_id let a lookup skip all but one row group. `<path>/manifest` is written last
and records each shard's global token offset, so no task has to wait for the previous one.
"""

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import invert

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.models import BPE

from jobatlas.llm.batches import lengths_to_offsets, iter_text_slices, valid_text
from jobatlas.llm.vocabulary import (
    WordCache,
    supports_word_normalization,
    broadcast_tokenizer,
    normalize_words,
    supports_per_word_tokenization,
)
from jobatlas.operators.groups import join_lookup
from jobatlas.sources import storage
from jobatlas.workers import ship_library

SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
MANIFEST_SCHEMA = "shard int, documents long, first_doc_id long, last_doc_id long, tokens long, start long"

# Batch size for encoding uncached words, and the rare word used as a delimiter after each one.
_WORDS_PER_CALL, _MARK = 64, "~"


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
) -> None:
    """Tokenize each full text without adding special tokens, append `end_id`, and write to a new directory.

    Null or empty texts produce only `end_id`. Every row is treated as a document: rows that share an id
    are adjacent and ordered by text hash, and null ids sort last. Other columns are ignored, and empty
    input produces a directory with no documents. Fails if the directory already contains shards.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_json.value)
        tokens_written = 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            encoded = encoder.encode_all(chunk["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": _to_list_array(ids, offsets),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "shard": chunk["shard"], **columns}
            )
            tokens_written += len(ids)

    options = {
        "compression": "zstd",
        # This format version uses RLE v2, which encodes integers more compactly.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.create.index": "true",
        "orc.row.index.stride": 1000,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    _sort_by_range(docs).mapInArrow(encode_partition, SHARD_SCHEMA).write.options(
        **options
    ).orc(f"{path}/shards")
    _build_manifest(_read(spark, path, "shards", SHARD_SCHEMA)).write.orc(
        f"{path}/manifest"
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's doc_id, global token offset `start`, n_tokens and ids. Filters on doc_id are pushed down."""
    offsets_df = read_manifest(spark, path).select("shard", "start")
    docs = join_lookup(_read(spark, path, "shards", SHARD_SCHEMA), offsets_df, "shard")
    return docs.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per shard with its document count, doc_id range, token count and global start offset."""
    return _read(spark, path, "manifest", MANIFEST_SCHEMA)


def _read(spark: SparkSession, path: str, subdir: str, schema: str) -> DataFrame:
    storage.require_path(
        spark, f"{path}/{subdir}", f"{subdir} folder of a tokenized corpus"
    )
    return spark.read.schema(schema).orc(storage.escape_glob(f"{path}/{subdir}"))


def _sort_by_range(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the texts. This runs before encoding so that range sampling does not recompute it."""
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_text().alias("text")
    )
    # Salt with the source partition id so that large groups of identical rows can span multiple shards.
    keyed_df = texts_df.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = col("doc_id").asc_nulls_last(), "digest"
    sorted_df = keyed_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.select("doc_id", "text", spark_partition_id().alias("shard"))


def _build_manifest(docs: DataFrame) -> DataFrame:
    shard_stats_df = docs.groupBy("shard").agg(
        count("*").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("tokens"),
    )
    return shard_stats_df.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    )


def _to_list_array(ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


class Encoder:
    """Batch encoder backed by `tokenizers`. Caches encodings per word when that does not change the token ids.

    `encode_all` returns a list of token ids for each text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._encode(_MARK)
        self.encode_all = self._encode_texts
        if supports_per_word_tokenization(tokenizer_json) and len(self._mark) == 1:
            if isinstance(self._tokenizer.model, BPE):
                # Disable the library's own cache, which would fill up but rarely be hit.
                self._tokenizer.model._resize_cache(0)
            self.encode_all = base_encoder = _make_wordwise_encoder(self._encode_words)
            if supports_word_normalization(tokenizer_json):
                self.encode_all = _make_wordwise_encoder(
                    lambda words: base_encoder(normalize_words(words)),
                    max_bytes=8 * 2**20,
                )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode, texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode like `_encode_texts`, in batches. Fall back to per-word calls if a word yields the delimiter id."""
        texts, (delimiter_id,), ids = (
            words.to_numpy(zero_copy_only=False),
            self._mark,
            array("i"),
        )
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            batch_ids = self._encode(f" {_MARK} ".join([*batch, ""]))
            if batch_ids.count(delimiter_id) != len(batch):
                # Bitwise-invert each word's token ids to distinguish them from the delimiters.
                batch_ids = [
                    token_id
                    for word in batch
                    for token_id in (*map(invert, self._encode(word)), delimiter_id)
                ]
            ids.fromlist(batch_ids)
        ids = np.array(ids, np.int32)
        token_ids = ids[ids != delimiter_id]
        end_offsets = np.flatnonzero(ids == delimiter_id) - np.arange(len(texts))
        return _to_list_array(
            np.maximum(token_ids, ~token_ids), np.append(0, end_offsets)
        )


def _make_wordwise_encoder(
    encode_words: Callable[[pa.Array], pa.Array], **cache_options: int
) -> Callable[[pa.Array], pa.Array]:
    cache = WordCache(encode_words, **cache_options)

    def encode_texts(texts: pa.Array) -> pa.Array:
        id_lists, word_offsets = cache.per_word(texts)
        return _to_list_array(
            id_lists.values, id_lists.offsets.to_numpy()[word_offsets]
        )

    return encode_texts


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)
