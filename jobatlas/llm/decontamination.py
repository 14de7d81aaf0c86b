"""Detect benchmark items that have leaked into training documents.

Questions are stored in a BM25 index of word bigrams, ignoring case and punctuation. Each passage of a
document is used as a query, and each retrieved item is verified by the n-gram overlap of its question
and answer with a single window of about twice the item's length.
Passages overlap by the largest window size, so a leak is always fully contained in one passage.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from jobatlas.llm.batches import (
    Words,
    lengths_to_offsets,
    expand_run_lengths,
    map_text_batches,
    splitmix64,
)
from jobatlas.llm.bm25 import Bm25Index
from jobatlas.llm.columns import row_key
from jobatlas.sources.storage import materialize

# Approximate amount of benchmark text per index. Larger benchmarks are sharded, with one corpus scan per shard.
MAX_INDEX_BYTES = 16 * 2**20

# Extra words per window to allow for text between a question and its answer.
_GAP_WORDS = 16

_LEAK_METRICS = ("bm25", "question_overlap", "answer_overlap")
_LEAKS_TYPE = f"array<struct<item_id: long, {', '.join(f'{name}: double' for name in _LEAK_METRICS)}>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), **dict.fromkeys(_LEAK_METRICS, pa.float64())})
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for leak detection.

    `bm25` is the minimum normalized score for retrieving an item. An overlap is the fraction of question
    or answer words covered by n-grams of length `run_words` that also occur in one window; shorter
    questions and answers must match in full. Set `answer_overlap` to 0 to match on the question alone.
    """

    bm25: float = 0.3
    question_overlap: float = 0.6
    answer_overlap: float = 0.6
    run_words: int = 4


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: Thresholds = Thresholds(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add a `leaks` column with each leaked item's item_id, bm25, question_overlap and answer_overlap, sorted by id.

    `items` has item_id, question and an optional answer column. Items without an answer are matched on
    the question and get a null answer_overlap. Questions that are null or shorter than two words never
    match, and duplicate items count once. Each document is evaluated independently, so duplicate rows
    and null ids are preserved. `leaks` is empty if the text is null or empty, or if there are no items.
    Long texts are searched without truncation. An existing `leaks` column is replaced.
    """
    scanned = _scan_for_leaks(
        docs, _build_search_columns(items, thresholds, index_bytes)
    )
    return scanned.select(
        col("document").withField("leaks", col("leaks")).alias("document")
    ).select("document.*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Drop the rows in which `with_leaks` would find a leak, preserving all input columns."""
    scanned = _scan_for_leaks(
        docs, _build_search_columns(items, thresholds, MAX_INDEX_BYTES)
    )
    return scanned.filter(size("leaks") == 0).select("document.*")


def _scan_for_leaks(docs: DataFrame, search_columns: list[Column]) -> DataFrame:
    """Return each row as `document`, with its `leaks`. Each index gets its own scan, so a task loads only one."""
    document = struct("*").alias("document")
    if len(search_columns) == 1:
        return docs.select(document, sort_array(search_columns[0]).alias("leaks"))
    scans = [
        docs.select(row_key().alias("row"), explode(column).alias("leak"))
        for column in search_columns
    ]
    leaks = (
        reduce(DataFrame.union, scans)
        .groupBy("row")
        .agg(sort_array(collect_set("leak")).alias("leaks"))
    )
    joined = docs.select(row_key().alias("row"), document).join(
        materialize(leaks), "row", "left"
    )
    return joined.select("document", coalesce("leaks", array()).alias("leaks"))


def _build_search_columns(
    items: DataFrame, thresholds: Thresholds, index_bytes: int
) -> list[Column]:
    """Build one column per benchmark shard, listing the shard's items found in each text."""
    spark = items.sparkSession

    def clean_text(name: str) -> Column:
        column = col(name) if name in items.columns else lit(None)
        return make_valid_utf8(coalesce(column.cast("string"), lit(""))).alias(name)

    df = items.dropna(subset="question").select(
        col("item_id").cast("long"), clean_text("question"), clean_text("answer")
    )
    df = df.distinct()
    num_shards = (
        df.agg(F.sum(octet_length(concat("question", "answer")))).first()[0] or 0
    ) // index_bytes + 1

    def build_shard_column(shard: int) -> Column:
        shard_items = df.filter(pmod(xxhash64(*df.columns), lit(num_shards)) == shard)
        broadcast_index = spark.sparkContext.broadcast(
            BenchmarkIndex(shard_items.toArrow(), thresholds)
        )
        return map_text_batches(
            spark, lambda texts: broadcast_index.value.leaks_in(texts), _LEAKS_TYPE
        )

    return list(map(build_shard_column, range(num_shards)))


class BenchmarkIndex:
    """A shard of benchmark items and its BM25 index, broadcast to the executors."""

    def __init__(self, items: pa.Table, thresholds: Thresholds):
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        questions, answers = (
            Words.of(items[name].combine_chunks()) for name in ("question", "answer")
        )
        self._ids = items["item_id"].to_pylist()
        self._thresholds = thresholds
        self._parts = [(words.hashes(), words.bounds) for words in (questions, answers)]
        self._widths = 2 * np.diff(questions.bounds + answers.bounds) + _GAP_WORDS
        self._stride = int(self._widths.max(initial=_GAP_WORDS))
        positions, terms = _hash_bigrams(*self._parts[0])
        self._index = Bm25Index(
            np.searchsorted(questions.bounds, positions, "right") - 1, terms
        )

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items in each text, with the metrics of each item's best-matching passage."""
        words = Words.of(texts)
        hashes, bounds = words.hashes(), words.bounds
        positions, terms = _hash_bigrams(hashes, bounds)
        matched, term_ids = self._index.find_terms(terms)

        # Passages start at every stride and span two strides, so each term also belongs to the previous passage.
        passage_counts = np.diff(bounds) // self._stride + 1
        text_ids, index_in_text = expand_run_lengths(passage_counts)
        starts = bounds[text_ids] + index_in_text * self._stride
        current = np.searchsorted(starts, positions[matched], "right") - 1
        passage_ids = np.append(
            current,
            np.maximum(
                current - 1, lengths_to_offsets(passage_counts)[text_ids[current]]
            ),
        )

        leaks = [{} for _ in range(len(texts))]
        for passage_id, item, score in self._index.search(
            passage_ids, np.tile(term_ids, 2), self._thresholds.bm25
        ):
            text_id = text_ids[passage_id]
            start = starts[passage_id]
            overlaps = self._verify(
                item,
                hashes[
                    start : min(start + 2 * self._stride + 1, bounds[text_id + 1])
                ].tolist(),
            )
            if overlaps:
                metrics = (score, *overlaps)
                leaks[text_id][item] = max(
                    metrics, leaks[text_id].get(item, metrics), key=_closeness
                )
        return pa.array(
            [
                [(self._ids[item], *best) for item, best in hits.items()]
                for hits in leaks
            ],
            _LEAKS_ARROW_TYPE,
        )

    def _verify(
        self, item: int, passage: list[int]
    ) -> tuple[float, float | None] | None:
        """Return the question and answer overlaps of the best window that meets both thresholds, or None."""
        thresholds = self._thresholds
        width = int(self._widths[item])
        words = [
            hashes[bounds[item] : bounds[item + 1]].tolist()
            for hashes, bounds in self._parts
        ]
        question, answer = (
            _compute_window_overlaps(part, passage, width, thresholds.run_words)
            for part in words
        )
        matching_windows = np.flatnonzero(
            (question >= thresholds.question_overlap)
            & (answer >= thresholds.answer_overlap)
        )
        if not len(matching_windows):
            return None
        best_window = matching_windows[(question + answer)[matching_windows].argmax()]
        return question[best_window], answer[best_window] if words[1] else None


def _closeness(metrics: tuple[float, float, float | None]) -> tuple[float, float]:
    bm25, question_overlap, answer_overlap = metrics
    return question_overlap + (answer_overlap or 0), bm25


def _hash_bigrams(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each word bigram. Bigrams never cross text boundaries."""
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[bounds] = True
    positions = np.flatnonzero(~is_boundary[1:])
    return positions, splitmix64(hashes[positions]) + hashes[positions + 1]


def _compute_window_overlaps(
    words: list[int], passage: list[int], width: int, ngram_size: int
) -> np.ndarray:
    """Return the fraction of `words` covered by shared n-grams in each sliding window, or 1 if `words` is empty."""
    if not words:
        return np.ones(len(passage))
    n = min(ngram_size, len(words))
    covered_by = defaultdict(set)
    for start, ngram in enumerate(_iter_ngrams(words, n)):
        covered_by[ngram].update(range(start, start + n))

    # Count an n-gram's words in every window that contains it, unless an earlier n-gram already covered them.
    deltas = [0] * (len(passage) + 1)
    counted_until = [0] * len(words)
    for pos, ngram in enumerate(_iter_ngrams(passage, n)):
        for word_index in covered_by.get(ngram, ()):
            deltas[max(pos + n - width, counted_until[word_index])] += 1
            deltas[pos + 1] -= 1
            counted_until[word_index] = pos + 1
    return np.cumsum(deltas[:-1]) / len(words)


def _iter_ngrams(words: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(n)))
