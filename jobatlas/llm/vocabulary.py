"""Tokenizer file helpers and a per-worker cache that avoids tokenizing the same word twice."""

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from jobatlas.errors import MissingInputError
from jobatlas.llm.batches import get_utf8_buffers, hash_spans
from jobatlas.sources import storage

# Split pattern used by word-level BPE vocabularies. Matches never contain whitespace.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_REGEX_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _REGEX_PRE_TOKENIZER,
)
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Latin letters except U+0130, whose lowercase form ends in a combining mark that would merge with the punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ž]*[.,]?$"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{directory}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON to the executors. A path without a scheme is local to the driver."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    storage.require_path(spark, uri, "tokenizer")
    return spark.sparkContext.broadcast(storage.read_text(spark, uri))


def supports_per_word_tokenization(tokenizer_json: str) -> bool:
    """Return whether tokenizing each whitespace-separated word is known to match tokenizing the full text."""
    config = json.loads(tokenizer_json)
    first_step, *remaining_steps = _get_stage_steps(
        config, "pre_tokenizer", "pretokenizers"
    ) or [None]
    return (
        first_step in _SPACE_DROPPING_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in _get_stage_steps(config, "normalizer", "normalizers")
        )
        and not any(
            char.isspace()
            for token in config["added_tokens"]
            for char in token["content"]
        )
        and not config["model"].get("dropout")
    )


def supports_word_normalization(tokenizer_json: str) -> bool:
    """Return whether `normalize_words` is known to leave a per-word tokenizer's output unchanged."""
    config = json.loads(tokenizer_json)
    return (
        _REGEX_PRE_TOKENIZER
        in _get_stage_steps(config, "pre_tokenizer", "pretokenizers")
        and {"type": "Lowercase"}
        in _get_stage_steps(config, "normalizer", "normalizers")
        and not any(
            re.match(_PLAIN_WORD_PATTERN, token["content"])
            for token in config["added_tokens"]
        )
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase plain words and split off a trailing period or comma, so 'Word,' can reuse the cached 'word'."""
    normalized = pc.ascii_lower(words)
    for punctuation in ".,":
        normalized = pc.replace_substring(normalized, punctuation, f" {punctuation}")
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


def _get_stage_steps(config: dict, stage: str, sequence_key: str) -> list[dict]:
    return config[stage].get(sequence_key, [config[stage]]) if config.get(stage) else []


class WordCache:
    """Memoizes an expensive per-word function, storing the results in flat arrays.

    Lookups go by hash and then compare the stored word, so hash collisions never return a wrong
    value. The cache is cleared once it exceeds `max_bytes`.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 64 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._clear()

    def per_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value for every word in `texts` and each text's offsets into those values."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        return (
            self._values_of(words.dictionary).take(words.indices),
            word_lists.offsets.to_numpy(),
        )

    def _values_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._clear()
        data, offsets = get_utf8_buffers(words)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) % len(self._rows)
        rows = self._rows[slots]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        uncached_words = words.filter(is_miss)
        self._rows[slots[is_miss]] = rows[is_miss] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._values.take(rows)

    def _clear(self) -> None:
        self._words = pa.array([""])
        self._values = self._compute(self._words)
        self._rows = np.zeros(max(self._max_bytes // 8, 1), np.int32)
