"""Score toxicity by comparing zstandard compression under a toxic and a non-toxic dictionary.

A toxic document is mostly ordinary text with a few discriminative words, and the few bytes those save
would be lost in the noise of random character matches. Texts are therefore first encoded as symbols that
only match in full: a short one for each word's stem and a long one for the word. Both dictionaries start
with their class-specific symbols and end with the symbols that are frequent in all text.

Each window of a text is compressed with both dictionaries. Windows where the toxic dictionary saves at
least a threshold number of bytes feed a logistic regression that maps the savings to a probability. The
threshold, coefficients and minimum symbol frequency ratio are tuned by cross-validation on held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from jobatlas.llm.batches import (
    Words,
    expand_run_lengths,
    hash_spans,
    map_text_batches,
    splitmix64,
    iter_text_slices,
    valid_text,
)
from jobatlas.operators.groups import join_lookup
from jobatlas.operators.ranking import first_per_key, top_per_key
from jobatlas.sources.storage import materialize
from jobatlas.workers import ship_library

MAX_EXAMPLES_PER_CLASS = 3000
WINDOW_WORDS, STEM_BYTES = 64, 4

# Maximum number of shared and class-specific symbols per dictionary.
_SHARED_SYMBOLS, _OWN_SYMBOLS = 512, 8192
# G-test critical value (p = 0.0001) that a symbol must reach to be class-specific.
_MIN_EVIDENCE = 15.14

# Cross-validation tunes the minimum frequency ratio of class-specific symbols and the minimum bytes saved per window.
_FOLDS = 3
_RATIOS = (8, 32)
_WINDOW_THRESHOLDS = (2, 4, 6, 8, 12, 16)

# Assumed fraction of wrong labels, so that a few mislabelled examples cannot flatten the logistic curve.
_LABEL_NOISE = 0.01

_SYMBOL_BYTES_PER_WORD = 24
# The compressor does not search for matches in the last bytes of its input.
_PADDING = bytes(24)


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the non-toxic and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and the bytes the toxic dictionary saves over the non-toxic one."""
        words = Words.of(texts)
        encoded = _symbols_to_bytes(_words_to_symbols(words).ravel())
        text_idx, window_idx = expand_run_lengths(
            -(-np.diff(words.bounds) // WINDOW_WORDS)
        )
        starts = words.bounds[text_idx] + window_idx * WINDOW_WORDS
        spans = _SYMBOL_BYTES_PER_WORD * np.stack(
            [starts, np.minimum(starts + WINDOW_WORDS, words.bounds[text_idx + 1])]
        )
        windows = [encoded[start:end] + _PADDING for start, end in spans.T.tolist()]
        return text_idx, _compressed_lengths(
            windows, self.ordinary
        ) - _compressed_lengths(windows, self.toxic)

    def features(self, texts: pa.Array, thresholds: tuple[int, ...]) -> np.ndarray:
        """Return log-scaled total and per-window savings by text and threshold, zeroing savings below the threshold."""
        text_idx, bytes_saved = self.savings(texts)
        totals = np.stack(
            [
                np.bincount(
                    text_idx, bytes_saved * (bytes_saved >= threshold), len(texts)
                )
                for threshold in thresholds
            ],
            axis=1,
        )
        window_counts = np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
        return np.log1p(np.stack([totals, totals / window_counts[:, None]], axis=2))


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, minimum bytes saved per window and logistic coefficients. The default model scores every text 0."""

    dictionaries: Dictionaries = Dictionaries(_PADDING, _PADDING)
    window_threshold: int = 1
    intercept: float = -np.inf
    slopes: tuple[float, float] = (0.0, 0.0)

    def scores(self, texts: pa.Array) -> pa.Array:
        features = self.dictionaries.features(texts, (self.window_threshold,))[:, 0]
        return pa.array(_sigmoid(self.intercept + (features * self.slopes).sum(axis=1)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Train on up to `max_per_class` documents per class, labelled 0 or 1 in `labels` (doc_id, toxic).

    Documents are sampled by id hash and reweighted to the true class proportions. Null ids, null
    labels and ids with conflicting labels are ignored, and rows are deduplicated by id. If either
    class has no examples, return the default model, which scores every text 0.
    """
    ship_library(docs.sparkSession)
    examples, class_sizes = _sample_examples(docs, labels, max_per_class)
    if len(class_sizes) < 2:
        return ToxicityModel()
    examples = materialize(examples)
    symbols = _select_symbols(examples)
    fold_dictionaries = [
        [_build_dictionaries(symbols, fold, ratio) for ratio in _RATIOS]
        for fold in range(_FOLDS)
    ]
    toxic, features = _cross_validate(examples, fold_dictionaries)
    weights = (np.array([class_sizes[0], class_sizes[1]]) / np.bincount(toxic))[toxic]
    fits = [
        _fit_logistic_regression(candidate_features, toxic, weights / weights.mean())
        for candidate_features in features.swapaxes(0, 1)
    ]
    (_, (intercept, *slopes)), (ratio, threshold) = min(
        zip(fits, product(_RATIOS, _WINDOW_THRESHOLDS))
    )
    return ToxicityModel(
        _build_dictionaries(symbols, _FOLDS, ratio), threshold, intercept, tuple(slopes)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a document is toxic, based only on its full text.

    Rows are scored independently, without a shuffle, so duplicate rows and null ids pass through. Null or
    empty text scores the same as text where no window reaches the threshold. An existing `score` is replaced.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return map_text_batches(docs.sparkSession, model.scores, "double")


def _words_to_symbols(words: Words) -> np.ndarray:
    """Return a stem symbol (even) and a full-word symbol (odd) for each word."""
    stem_hashes = hash_spans(
        words.data, words.starts, np.minimum(words.lengths, STEM_BYTES)
    )
    return np.stack([stem_hashes << 1, words.hashes() | 1], axis=1).astype("<i8")


def _symbols_to_bytes(symbols: np.ndarray) -> bytes:
    """Serialize stem symbols to 8 bytes and word symbols to 16, since a full word is stronger evidence."""
    halves = np.stack([symbols, ~symbols], axis=1)
    return halves[
        np.stack([np.ones(len(symbols), bool), symbols & 1 == 1], axis=1)
    ].tobytes()


def _compressed_lengths(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the sampled examples (text, toxic, fold) and the total number of labelled documents per class."""
    toxic = col("toxic").cast("int")
    label_ranges = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(toxic).alias("toxic"), F.max(toxic).alias("top"))
    )
    consistent_labels = label_ranges.filter(col("toxic") == col("top")).drop("top")
    labelled = materialize(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    id_hash = xxhash64("doc_id")
    negatives, positives = (
        labelled.filter(toxic == label).orderBy(id_hash, "doc_id").limit(max_per_class)
        for label in (0, 1)
    )
    texts = join_lookup(
        docs.select("doc_id", valid_text().alias("text")),
        negatives.union(positives),
        "doc_id",
    )
    examples = first_per_key(texts, ["doc_id"], [xxhash64("text")])
    return (
        examples.select(
            "text", "toxic", pmod(id_hash, lit(_FOLDS)).cast("int").alias("fold")
        ),
        class_sizes,
    )


def _symbol_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield every symbol occurrence in the examples, with a context hash of the adjacent words."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        words = Words.of(chunk["text"])
        text_idx, word_idx = expand_run_lengths(np.diff(words.bounds))
        hashes = words.hashes()
        context_hashes = splitmix64(np.roll(hashes, 1) * (word_idx > 0)) + np.roll(
            hashes * (word_idx > 0), -1
        )
        columns = {name: chunk[name].to_numpy()[text_idx] for name in ("toxic", "fold")}
        for symbols in _words_to_symbols(words).T:
            yield pa.record_batch(
                {
                    "symbol": symbols,
                    **columns,
                    "context": context_hashes.astype(np.int32),
                }
            )


def _select_symbols(examples: DataFrame) -> list[Row]:
    """Select the dictionary symbols for each held-out fold (`without`). Fold `_FOLDS` uses all examples.

    A symbol is counted once per distinct context, so duplicate texts cannot make their words look discriminative.
    """
    occurrences = examples.mapInArrow(
        _symbol_occurrences, "symbol long, toxic int, fold int, context int"
    )
    contexts = occurrences.groupBy("symbol", "toxic", "context").agg(
        expr("bit_or(shiftleft(1, fold))").alias("folds")
    )

    def count_excluding_fold(fold: int) -> Column:
        in_training_set = col("folds") != 1 << fold
        counts = [
            count_if(in_training_set & (col("toxic") == label)).alias(f"in_{label}")
            for label in (0, 1)
        ]
        return struct(lit(fold).alias("without"), *counts)

    per_symbol = contexts.groupBy("symbol").agg(
        array(*map(count_excluding_fold, range(_FOLDS + 1))).alias("counts")
    )
    counts = materialize(per_symbol).select("symbol", inline("counts"))
    totals = counts.groupBy("without").agg(
        *[(F.sum(f"in_{label}") + 1.0).alias(f"all_{label}") for label in (0, 1)]
    )
    candidates = _score_candidate_symbols(join_lookup(counts, totals, "without"))
    ranked = top_per_key(
        candidates, ["without", "part"], [desc("merit"), "symbol"], _OWN_SYMBOLS
    )
    return ranked.filter(
        (col("part") != "shared") | (col("position") <= _SHARED_SYMBOLS)
    ).collect()


def _build_dictionaries(
    symbols: list[Row], held_out_fold: int, min_ratio: float
) -> Dictionaries:
    """Build both dictionaries. Shared symbols go last, where references are cheapest, so they cost the same in both."""

    def encode_section(name: str, ratio_threshold: float) -> bytes:
        rows = [
            row
            for row in symbols
            if (row.without, row.part) == (held_out_fold, name)
            and row.ratio >= ratio_threshold
        ]
        return _symbols_to_bytes(
            np.array(
                [row.symbol for row in sorted(rows, key=lambda row: -row.position)],
                "<i8",
            )
        )

    shared = encode_section("shared", 0) + _PADDING
    return Dictionaries(
        *(
            _PADDING + encode_section(class_name, min_ratio) + shared
            for class_name in ("ordinary", "toxic")
        )
    )


def _score_candidate_symbols(counts: DataFrame) -> DataFrame:
    """Assign each recurring symbol a dictionary section (`part`) and a ranking score within it (`merit`)."""
    observed, totals = (
        [col(f"{prefix}_{label}") for label in (0, 1)] for prefix in ("in", "all")
    )
    rates = [observed[label] / totals[label] for label in (0, 1)]
    combined_count = observed[0] + observed[1]
    log_ratios = [
        log(rates[label] * (totals[0] + totals[1]) / combined_count) for label in (0, 1)
    ]
    g_statistic = 2 * sum(
        coalesce(observed[label] * log_ratios[label], lit(0.0)) for label in (0, 1)
    )
    ratio = coalesce(try_divide(greatest(*rates), least(*rates)), lit(np.inf))
    is_discriminative = (g_statistic >= _MIN_EVIDENCE) & (ratio >= min(_RATIOS))
    section = (
        when(~is_discriminative, "shared")
        .when(rates[1] > rates[0], "toxic")
        .otherwise("ordinary")
    )
    score = when(is_discriminative, g_statistic).otherwise(combined_count)
    recurring = counts.filter(combined_count > 1)
    return recurring.select(
        "without",
        "symbol",
        section.alias("part"),
        ratio.alias("ratio"),
        score.alias("merit"),
    )


def _cross_validate(
    examples: DataFrame, fold_dictionaries: list[list[Dictionaries]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples' labels and their out-of-fold features for each ratio and threshold."""

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            for fold, dictionaries_by_ratio in enumerate(fold_dictionaries):
                held_out = chunk.filter(chunk["fold"].to_numpy() == fold)
                features = np.hstack(
                    [
                        dictionaries.features(held_out["text"], _WINDOW_THRESHOLDS)
                        for dictionaries in dictionaries_by_ratio
                    ]
                ).tolist()
                feature_array = pa.array(features, pa.list_(pa.list_(pa.float64())))
                yield pa.record_batch(
                    {"toxic": held_out["toxic"], "features": feature_array}
                )

    toxic, features = zip(
        *sorted(
            examples.mapInArrow(
                compute_features, "toxic int, features array<array<double>>"
            ).collect()
        )
    )
    return np.array(toxic), np.array(features)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, list[float]]:
    """Fit a lightly L2-regularised logistic regression on noisy labels and return its loss and coefficients."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    l2_penalty = 0.1

    def label_likelihood(coefficients: np.ndarray) -> np.ndarray:
        return _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * _sigmoid(
            design_matrix @ coefficients * (2 * labels - 1)
        )

    def loss(coefficients: np.ndarray) -> float:
        return float(
            l2_penalty / 2 * coefficients @ coefficients
            - weights @ np.log(label_likelihood(coefficients))
        )

    best_coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        # Take a Newton step toward the posterior probability that each example is toxic, given its label.
        predicted = _sigmoid(design_matrix @ best_coefficients)
        posterior = (
            predicted
            * np.abs(labels - _LABEL_NOISE)
            / label_likelihood(best_coefficients)
        )
        hessian = (
            design_matrix.T * weights * predicted * (1 - predicted)
        ) @ design_matrix + l2_penalty * np.eye(len(best_coefficients))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (posterior - predicted))
            - l2_penalty * best_coefficients,
        )
        best_coefficients = min(
            (best_coefficients + step / 4**backtrack for backtrack in range(4)),
            key=loss,
        )
    return loss(best_coefficients), best_coefficients.tolist()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
