"""Match scores from word embeddings that are learned from the listings themselves.

A word's vector is its pointwise mutual information (PMI) with the other words in its listings, following
Levy and Goldberg, "Linguistic Regularities in Sparse and Explicit Word Representations" (2014). The
contexts are hashed to a fixed number of dimensions, so every word has a vector however rare it is.
Long listings are split into passages, so all words are used and the cost is linear in listing length.

Negative PMI values are kept. A listing rarely uses two names for one skill, so synonyms seldom
co-occur but share the same contexts, which is what makes their vectors similar.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    ceil,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    regexp_count,
    sequence,
    transform,
    try_divide,
    xxhash64,
)

from jobatlas.functions.skills import SkillProfile
from jobatlas.functions.terms import tokens
from jobatlas.functions.text import posting_text, sentences
from jobatlas.operators.dedupe import dedupe_listings
from jobatlas.operators.groups import join_lookup
from jobatlas.session import get_shuffle_partitions
from jobatlas.sources.storage import materialize
from jobatlas.workers import ship_library

DIMENSIONS = 8192

# Maximum number of distinct words, in order of first occurrence, in one passage (context window).
PASSAGE_WORDS = 256

# Additive smoothing for observed and expected counts, to suppress spurious associations for rare words.
SMOOTHING = 2

# English and Polish negation words. Two in a sentence cancel out, as in "not without Python".
_NEGATION_PATTERN = r"(?iU)\b(?:no|not|never|cannot|without|nie|bez)\b|n['’]t\b"

# Number of most frequent words whose embeddings are broadcast. All others are looked up with a join.
SHARED_WORDS = 50_000

_WORDS_PER_BATCH = 256
_BYTES_PER_BATCH = 16 * 2**20

# (word, listing count, context buckets, co-occurrence count per bucket)
_ContextCounts = tuple[str, int, np.ndarray, np.ndarray]
_CONTEXT_COUNTS_SCHEMA = (
    "word string, listings long, contexts array<short>, counts array<long>"
)
_EMBEDDING_SCHEMA = "word string, listings long, length double, closeness array<double>"
_PHRASE_SCORES_SCHEMA = "listing_id long, shared array<double>, phrases array<struct<one:string,other:string>>"


def tokenize_listings(listings: DataFrame, profile: SkillProfile) -> DataFrame:
    """Materialize each listing's `listing_id`, distinct `words` and tokenized non-negated sentences (`affirmed`)."""
    texts = listings.select("listing_id", posting_text().alias("text"))
    # Raw text is cheaper to shuffle than tokens, but tokenizing is slow, so the partitions must not be coalesced.
    texts = dedupe_listings(
        texts.repartition(get_shuffle_partitions(listings.sparkSession), "listing_id")
    )
    non_negated = F.filter(
        sentences("text"),
        lambda sentence: regexp_count(sentence, lit(_NEGATION_PATTERN)) % 2 == 0,
    )
    affirmed = transform(non_negated, lambda sentence: tokens(sentence, profile.terms))
    words = array_distinct(tokens("text", profile.terms))
    return materialize(
        texts.select("listing_id", words.alias("words"), affirmed.alias("affirmed"))
    )


def split_passages(tokenized: DataFrame) -> DataFrame:
    """Split `words` evenly into passages of at most `PASSAGE_WORDS`. An empty listing yields one empty passage."""
    word_count = greatest(array_size("words"), lit(1))
    length = ceil(word_count / ceil(word_count / PASSAGE_WORDS)).cast("int")
    passages = transform(
        sequence(lit(1), word_count, length),
        lambda start: F.slice("words", start, length),
    )
    return tokenized.select(explode(passages).alias("words"))


def learn_embeddings(tokenized: DataFrame, profile: SkillProfile) -> DataFrame:
    """Return each `word` with its `listings` count, norm (`length`) and 0-1 cosine similarity to skills (`closeness`).

    A skill's vector is the sum of its terms' vectors. Only those terms and one total per dimension reach the driver.
    """
    spark = tokenized.sparkSession
    ship_library(spark)
    passages = split_passages(tokenized)
    hashed = passages.select(
        "words", transform("words", _context_bucket).alias("contexts")
    )
    partial_counts = (
        hashed.mapInArrow(_count_contexts, _CONTEXT_COUNTS_SCHEMA)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    context_counts = materialize(
        partial_counts.mapInArrow(
            _sum_context_counts, _CONTEXT_COUNTS_SCHEMA
        ).withColumn("own", _context_bucket(col("word")))
    )

    totals = context_counts.groupBy("own").agg(F.sum("listings")).toArrow()
    context_freqs = np.bincount(
        *(column.to_numpy() for column in totals.columns), DIMENSIONS
    ) / max(passages.count(), 1)
    skill_vectors = np.zeros((len(profile), DIMENSIONS))
    for chunk, vectors in _iter_word_vectors(
        context_counts.filter(col("word").isin(profile.terms)).toArrow().to_batches(),
        context_freqs,
    ):
        words = chunk["word"].to_pylist()
        term_masks = [
            np.isin(words, [term.lower() for term in skill.terms])
            for skill in profile.skills
        ]
        skill_vectors += np.array(term_masks) @ vectors
    skill_unit_vectors = spark.sparkContext.broadcast(_normalize_rows(skill_vectors).T)

    def compute_similarities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, vectors in _iter_word_vectors(batches, context_freqs):
            similarities = np.clip(
                _normalize_rows(vectors) @ skill_unit_vectors.value, 0, 1
            ).round(6)
            columns = {
                "length": np.linalg.norm(vectors, axis=1),
                "closeness": list(similarities),
            }
            yield pa.record_batch(
                {"word": chunk["word"], "listings": chunk["listings"], **columns}
            )

    return materialize(
        context_counts.mapInArrow(compute_similarities, _EMBEDDING_SCHEMA)
    )


def compute_embedding_scores(
    tokenized: DataFrame, profile: SkillProfile, embeddings: DataFrame
) -> DataFrame:
    """Compute each listing's `skill_closeness` values in profile order, and their mean as a 0-100 `embedding_score`.

    A listing's similarity to a skill is the maximum over its phrases, so paraphrases get partial
    credit, boilerplate does not dilute the score, and negated mentions are ignored. A phrase is a
    profile term or a bigram of other words, and an isolated word is paired with itself. The words
    in a phrase are weighted by their vector norms.
    """
    spark = tokenized.sparkSession
    ship_library(spark)
    frequent_embeddings = (
        embeddings.orderBy(desc("listings"), "word").limit(SHARED_WORDS).toArrow()
    )
    score_batches = partial(
        _score_phrases,
        spark.sparkContext.broadcast(frequent_embeddings),
        profile.terms,
        len(profile),
    )
    scored = materialize(
        tokenized.select(col("listing_id").cast("long"), "affirmed").mapInArrow(
            score_batches, _PHRASE_SCORES_SCHEMA
        )
    )

    phrases = scored.select("listing_id", inline("phrases"))
    for side in ("one", "other"):
        lookup = embeddings.select("word", "length", "closeness").toDF(
            side, f"{side}_length", f"{side}_closeness"
        )
        phrases = join_lookup(phrases, lookup, side, spread_by="listing_id")

    def max_similarity(slot: int) -> Column:
        weighted = [
            col(f"{side}_length") * col(f"{side}_closeness")[slot]
            for side in ("one", "other")
        ]
        return F.max(
            try_divide(
                weighted[0] + weighted[1], col("one_length") + col("other_length")
            )
        )

    slots = range(len(profile))
    max_scores = phrases.groupBy("listing_id").agg(
        array(*map(max_similarity, slots)).cast("array<double>").alias("best")
    )
    skill_scores = [
        F.round(greatest(col("shared")[slot], col("best")[slot]), 6) for slot in slots
    ]
    return scored.join(max_scores.hint("merge"), "listing_id", "left").select(
        "listing_id",
        try_divide(100 * sum(skill_scores, lit(0.0)), lit(len(profile))).alias(
            "embedding_score"
        ),
        array(*skill_scores).cast("array<double>").alias("skill_closeness"),
    )


def _context_bucket(word: Column) -> Column:
    return pmod(xxhash64(word), lit(DIMENSIONS)).cast("short")


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate context counts per word for each batch of passages, to avoid emitting a row per word pair."""

    def count_by_word(passages: pa.Table) -> Iterator[_ContextCounts]:
        words, contexts = (
            passages[name].combine_chunks() for name in ("words", "contexts")
        )
        occurrences = pa.table(
            {"word": words.flatten(), "passage": pc.list_parent_indices(words)}
        )
        by_word = occurrences.group_by("word", use_threads=False).aggregate(
            [("passage", "list")]
        )
        for word, passage_idx in zip(
            by_word["word"].to_pylist(), by_word["passage_list"]
        ):
            yield _to_sparse_counts(
                word,
                len(passage_idx),
                np.bincount(contexts.take(passage_idx.values).values.to_numpy()),
            )

    for passages in _coalesce_batches(batches):
        yield from _to_record_batches(count_by_word(passages))


def _sum_context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial context counts for each word. Rows for the same word must be contiguous."""

    def unpack_batch(batch: pa.RecordBatch) -> Iterator[_ContextCounts]:
        offsets = np.cumsum(batch["counts"].value_lengths())[:-1]
        list_columns = [
            np.split(batch[name].flatten().to_numpy(), offsets)
            for name in ("contexts", "counts")
        ]
        return zip(
            batch["word"].to_pylist(), batch["listings"].to_pylist(), *list_columns
        )

    def merge_counts(
        word: str, partial_counts: Iterable[_ContextCounts]
    ) -> _ContextCounts:
        total_listings = 0
        cooccurrences = np.zeros(DIMENSIONS, np.int64)
        for _, listings, contexts, counts in partial_counts:
            total_listings += listings
            cooccurrences[contexts] += counts
        return _to_sparse_counts(word, total_listings, cooccurrences)

    by_word = groupby(
        (row for batch in batches for row in unpack_batch(batch)), itemgetter(0)
    )
    return _to_record_batches(
        merge_counts(word, partial_counts) for word, partial_counts in by_word
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about `_BYTES_PER_BATCH` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_sparse_counts(
    word: str, listings: int, cooccurrences: np.ndarray
) -> _ContextCounts:
    contexts = np.flatnonzero(cooccurrences > 0)
    return word, listings, contexts.astype(np.int16), cooccurrences[contexts]


def _to_record_batches(
    context_counts: Iterator[_ContextCounts],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(context_counts, _WORDS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)],
            ["word", "listings", "contexts", "counts"],
        )


def _iter_word_vectors(
    batches: Iterator[pa.RecordBatch], context_freqs: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of words with their PMI vectors. Frequent contexts are less noisy, so they get more weight."""
    for chunk in (
        batch.slice(offset, _WORDS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), _WORDS_PER_BATCH)
    ):
        contexts = chunk["contexts"]
        listings = chunk["listings"].to_numpy()
        row_idx = np.arange(len(chunk))
        counts = np.zeros((len(chunk), DIMENSIONS))
        counts[np.repeat(row_idx, contexts.value_lengths()), contexts.flatten()] = (
            chunk["counts"].flatten()
        )
        # Exclude each word's co-occurrence with itself.
        counts[row_idx, chunk["own"]] -= listings
        yield chunk, np.log(
            (counts + SMOOTHING) / (np.outer(listings, context_freqs) + SMOOTHING)
        ) * np.sqrt(context_freqs)


def _score_phrases(
    frequent_embeddings: Broadcast,
    terms: list[str],
    skills: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each listing's skill similarities from the broadcast embeddings (`shared`) and its unscored `phrases`."""
    vocab, norm_array, similarities = (
        frequent_embeddings.value[name].combine_chunks()
        for name in ("word", "length", "closeness")
    )
    norms = norm_array.to_numpy()
    weighted_similarities = np.ascontiguousarray(
        similarities.flatten().to_numpy().reshape(len(vocab), skills).T * norms
    )
    for batch in batches:
        sentence_tokens = batch["affirmed"].flatten()
        words = sentence_tokens.flatten()
        sentence_idx = pc.list_parent_indices(sentence_tokens).to_numpy()
        listing_idx = pc.list_parent_indices(batch["affirmed"]).to_numpy()[sentence_idx]
        neighbor_idx = _find_neighbor_indices(
            sentence_idx, np.asarray(pc.is_in(words, pa.array(terms, pa.string())))
        )
        vocab_idx = pc.index_in(words, vocab).fill_null(-1).to_numpy()
        in_vocab = (vocab_idx >= 0) & (vocab_idx[neighbor_idx] >= 0)

        word_ids = vocab_idx[in_vocab]
        neighbor_ids = vocab_idx[neighbor_idx[in_vocab]]
        row_idx = listing_idx[in_vocab]
        norm_sums = norms[word_ids] + norms[neighbor_ids]
        row_starts = np.flatnonzero(np.diff(row_idx, prepend=-1))
        norm_sums[norm_sums == 0] = 1
        max_scores = np.zeros((len(batch), skills))
        for slot, weighted in enumerate(weighted_similarities):
            max_scores[row_idx[row_starts], slot] = np.maximum.reduceat(
                (weighted[word_ids] + weighted[neighbor_ids]) / norm_sums, row_starts
            )

        unscored_idx = np.flatnonzero(~in_vocab)
        offsets = np.arange(len(batch) + 1)
        pairs = pa.StructArray.from_arrays(
            [words.take(unscored_idx), words.take(neighbor_idx[unscored_idx])],
            ["one", "other"],
        )
        scores = pa.ListArray.from_arrays(offsets * skills, max_scores.ravel())
        phrases = pa.ListArray.from_arrays(
            np.searchsorted(listing_idx[unscored_idx], offsets), pairs
        )
        yield pa.record_batch(
            {"listing_id": batch["listing_id"], "shared": scores, "phrases": phrases}
        )


def _find_neighbor_indices(sentence_idx: np.ndarray, is_term: np.ndarray) -> np.ndarray:
    """Return each word's neighbor index: the next in its sentence, else the previous. Terms pair with themselves."""
    neighbor_idx = np.arange(len(sentence_idx))
    bigram_starts = np.flatnonzero(
        (sentence_idx[:-1] == sentence_idx[1:]) & ~is_term[:-1] & ~is_term[1:]
    )
    neighbor_idx[bigram_starts + 1] = bigram_starts
    neighbor_idx[bigram_starts] = bigram_starts + 1
    return neighbor_idx


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
