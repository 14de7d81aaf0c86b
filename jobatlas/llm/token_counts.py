"""Count byte-pair encoding (BPE) tokens by applying merges with a heap and a linked list, without emitting ids."""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from jobatlas.errors import JobError
from jobatlas.llm.batches import lengths_to_offsets, map_text_batches
from jobatlas.llm.vocabulary import (
    WordCache,
    broadcast_tokenizer,
    supports_per_word_tokenization,
)

Ranks = dict[tuple[str, str], int]

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an `n_tokens` column that matches the `tokenizers` library's count for this BPE vocabulary.

    No tokens are added or truncated, and a special token in the text counts as one. Rows are processed
    independently, without a shuffle, so duplicate rows and null ids are preserved. Null or empty texts have
    zero tokens, long texts are counted in full, and an existing `n_tokens` column is overwritten.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _check_supported(json.loads(tokenizer_json.value))
    counts = map_text_batches(
        docs.sparkSession,
        lambda texts: _get_token_counter(tokenizer_json.value).count_all(texts),
        "long",
    )
    return docs.withColumn("n_tokens", counts)


def count_merges(symbols: list[str], ranks: Ranks) -> int:
    """Count the BPE merges applied to `symbols`, in O(n log n).

    The heap orders adjacent pairs by rank, then position. A merged symbol replaces its left node and the
    right node is unlinked, so a heap entry is stale once the pair at its position has a different rank.
    """
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list and is never merged.
    nodes = [*symbols, None]
    prev_indices = list(range(-1, len(symbols)))
    next_indices = list(range(1, len(nodes)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        predecessor = prev_indices[left]
        successor = next_indices[right]
        next_indices[left], prev_indices[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((nodes[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Count tokens by pre-tokenizing each text and subtracting each piece's merges from its symbol count."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._known = frozenset(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._words = (
            WordCache(self._count_each)
            if supports_per_word_tokenization(tokenizer_json)
            else None
        )
        self._piece_count = (
            self._count_piece if self._words else lru_cache(2**18)(self._count_piece)
        )

    def count_all(self, texts: pa.Array) -> pa.Array:
        if not self._words:
            return self._count_each(texts)
        counts, word_offsets = self._words.per_word(texts)
        token_offsets = lengths_to_offsets(counts.to_numpy())
        return pa.array(
            token_offsets[word_offsets[1:]] - token_offsets[word_offsets[:-1]]
        )

    def _count_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count, texts.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def _count(self, text: str) -> int:
        segments = self._special.split(text)
        count = len(segments) - 1
        for segment in filter(None, segments):
            for piece, _ in self._split(self._normalize(segment)):
                count += self._piece_count(piece)
        return count

    def _count_piece(self, piece: str) -> int:
        symbols = list(
            filter(self._known.__contains__, [*piece[:-1], piece[-1:] + self._word_end])
        )
        return len(symbols) - count_merges(symbols, self._ranks)


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def _check_supported(config: dict) -> None:
    unsupported = [
        name for name in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(name)
    ]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in config["added_tokens"])
    ]
    if config["model"]["type"] != "BPE" or not config.get("pre_tokenizer"):
        raise JobError(
            "Tokens can only be counted for a BPE vocabulary with a pre-tokenizer"
        )
    if unsupported:
        raise JobError(
            f"Tokens cannot be counted for a vocabulary that uses {', '.join(unsupported)}"
        )
