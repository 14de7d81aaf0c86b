"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64
from xxhash import xxh64_intdigest

from jobatlas.llm.batches import map_text_batches
from jobatlas.llm.columns import row_key
from jobatlas.llm.vantage_trees import find_spanning_edges
from jobatlas.operators.components import find_component_roots
from jobatlas.operators.groups import join_salted, with_group_aggregates
from jobatlas.operators.ranking import first_per_key
from jobatlas.sources.storage import materialize

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    The text is lowercased (A to Z only) and split on ASCII whitespace. Duplicate shingles all count.
    A text with fewer than `shingle_words` words forms one shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of `docs`.

    Fingerprints within a Hamming distance of `max_distance` are connected, and component_id is the
    minimum doc_id in the connected component. Duplicate fingerprints are searched only once. Null and
    empty texts have fingerprint 0 and are matched like any other; long texts are not truncated. Rows
    that share an id are still matched by text only. component_id is null only if every id in the
    component is null. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    clusters_df = materialize(_cluster_fingerprints(fingerprints_df, max_distance))
    components_df = with_group_aggregates(
        clusters_df, "root", "fingerprint", component_id=(F.min, "first.row.doc_id")
    )
    joined_df = join_salted(
        fingerprints_df,
        components_df.select("fingerprint", "component_id"),
        "fingerprint",
        "row",
    )
    return joined_df.select("row.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum doc_id in each `group_near_duplicates` group, with all its columns.

    Ties on doc_id are broken by row content, so the result is deterministic across reruns.
    """
    clusters_df = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys_df = (
        clusters_df.groupBy("root")
        .agg(F.min("first")["row"].alias("row"))
        .select("row")
    )
    keyed_df = docs.select(row_key().alias("row"), struct("*").alias("document"))
    deduped_df = first_per_key(
        keyed_df, ["row"], [xxhash64(col("document").cast("string"))]
    )
    return deduped_df.join(canonical_keys_df, "row", "left_semi").select("document.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                fingerprint_of,
                texts.cast(pa.binary()).to_pylist(),
                repeat(shingle_words),
            ),
            pa.int64(),
        )

    fingerprint = map_text_batches(docs.sparkSession, fingerprint_batch, "long")
    return materialize(
        docs.select(row_key().alias("row"), fingerprint.alias("fingerprint"))
    )


def _cluster_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its `first` document and the `root` fingerprint of its component."""
    first_doc = F.min(struct(col("row.doc_id").isNull().alias("unnamed"), "row")).alias(
        "first"
    )
    roots_df = find_component_roots(
        find_spanning_edges(df, max_distance), "one", "other", "shard"
    )
    clusters_df = (
        df.groupBy("fingerprint")
        .agg(first_doc)
        .join(roots_df.toDF("fingerprint", "root"), "fingerprint", "left")
    )
    return clusters_df.withColumn("root", coalesce("root", "fingerprint"))
