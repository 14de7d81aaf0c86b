"""Array helpers for operators that process Arrow batches of text on the executors."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from jobatlas.llm.columns import text_or_empty
from jobatlas.workers import ship_library

# Texts are processed in slices of about this size to limit the memory used by intermediate arrays.
SLICE_BYTES = 2 * 2**20

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


def valid_text() -> Column:
    """Return the `text` column with nulls and invalid UTF-8 replaced, so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def map_text_batches(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply `batch_fn` to slices of the `text` column in an Arrow UDF. It must return one value per text."""
    ship_library(spark)

    @arrow_udf(data_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return process_batch(valid_text())


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `SLICE_BYTES` each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets into those bytes."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one 64-bit hash per span, computed over all of its bytes."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_spans = np.flatnonzero(lengths > 8)
    run_ids, positions = expand_run_lengths((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[run_ids]
    offsets = 8 * (positions + 1)
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_ids,
        splitmix64(tail_chunks + splitmix64(offsets.astype(np.uint64))),
    )
    return splitmix64(hashes)


@dataclass(frozen=True)
class Words:
    """Lowercased tokens of a batch of texts: runs of letters, marks and digits, or single ideographs.

    The tokens of text `i` are at indices `bounds[i]` up to, but excluding, `bounds[i + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = get_utf8_buffers(pc.utf8_lower(texts))
        in_word, ideograph_bounds = _classify_word_bytes(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = continues_word[ideograph_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data, starts, ends + 1 - starts, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def _classify_word_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the word bytes in lowercased UTF-8, and the start and end offsets of ideographs."""
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = data[lead_offsets] & (0x7F >> widths)
    for byte_index in (1, 2, 3):
        has_byte = widths > byte_index
        code_points[has_byte] = (
            code_points[has_byte] << 6
            | data[lead_offsets[has_byte] + byte_index] & 0x3F
        )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.fromiter(
        map(_classify_code_point, unique_code_points.tolist()), np.int8
    )[inverse]
    char_ids, byte_offsets = expand_run_lengths(widths)
    in_word[lead_offsets[char_ids] + byte_offsets] = (
        char_classes[char_ids] != _SEPARATOR
    )
    is_ideograph = char_classes == _IDEOGRAPH
    return in_word, np.concatenate(
        [lead_offsets[is_ideograph], (lead_offsets + widths)[is_ideograph]]
    )


@cache
def _classify_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))
    if category == "Lo" and unicodedata.name(chr(code_point), "").startswith("CJK"):
        return _IDEOGRAPH
    return _LETTER if category[0] in "LMN" else _SEPARATOR
