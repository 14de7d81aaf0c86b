"""A BM25 inverted index that retrieves all items above a threshold using block-max WAND (Ding and Suel, 2011).

Blocks are ranges of item ids shared by all terms. This lets block upper bounds be summed for many
queries at once, so the WAND cursors only traverse the few blocks that remain after pruning.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from jobatlas.llm.batches import expand_run_lengths

K1, B = 1.2, 0.75

# Tolerance for threshold comparisons, so that floating-point summation order never drops a result.
_SCORE_TOLERANCE = 1e-9
_BOUNDS_PER_BATCH = 2**17


class Bm25Index:
    """An inverted index built from the item id and 64-bit term hash of each term occurrence.

    A score is an item's BM25 for a query's distinct terms, normalized by the item's BM25 for its own
    terms. Scores range from 0 to 1, so one threshold works for both short and long items.
    """

    def __init__(self, items: np.ndarray, terms: np.ndarray, block_size: int = 16):
        lengths = np.bincount(items, minlength=1)
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        postings, term_freq = np.unique(
            term_ids * len(lengths) + items, return_counts=True
        )
        posting_terms, self._items = np.divmod(postings, len(lengths))

        num_indexed = max(np.count_nonzero(lengths), 1)
        doc_freq = np.bincount(posting_terms)[posting_terms]
        idf = np.log1p((num_indexed - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths[self._items] * num_indexed / max(len(items), 1)
        weights = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )
        self._impacts = weights / np.bincount(self._items, weights)[self._items]

        # An entry is the segment of a term's posting list that falls within one block.
        self._blocks = (len(lengths) - 1) // block_size + 1
        entries, starts = np.unique(
            posting_terms * self._blocks + self._items // block_size, return_index=True
        )
        self._entry_block = entries % self._blocks
        self._entry_postings = np.append(starts, len(postings))
        self._entry_max = np.maximum.reduceat(self._impacts, starts)
        self._term_entries = np.searchsorted(
            entries, np.arange(len(self._terms) + 1) * self._blocks
        )

    def find_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the terms that exist in the index."""
        term_ids = np.searchsorted(self._terms, terms)
        positions = np.flatnonzero(term_ids < len(self._terms))
        positions = positions[self._terms[term_ids[positions]] == terms[positions]]
        return positions, term_ids[positions]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, item, score) that meets `threshold`, given parallel arrays of query and term ids."""
        query_ids, term_ids = np.divmod(
            _sorted_unique(query_ids * len(self._terms) + term_ids),
            max(len(self._terms), 1),
        )
        batch_size = _BOUNDS_PER_BATCH // self._blocks + 1
        for first_query in range(0, query_ids.max(initial=-1) + 1, batch_size):
            batch = slice(
                *np.searchsorted(query_ids, [first_query, first_query + batch_size])
            )
            starts = self._term_entries[term_ids[batch]]
            run_ids, offsets = expand_run_lengths(
                self._term_entries[term_ids[batch] + 1] - starts
            )
            entries = starts[run_ids] + offsets
            keys = (
                query_ids[batch][run_ids] - first_query
            ) * self._blocks + self._entry_block[entries]
            candidates = np.flatnonzero(
                np.bincount(keys, self._entry_max[entries])[keys]
                >= threshold - _SCORE_TOLERANCE
            )
            candidates = candidates[np.argsort(keys[candidates], kind="stable")]
            candidate_keys, group_starts = np.unique(
                keys[candidates], return_index=True
            )
            for key, block_entries in zip(
                candidate_keys.tolist(), np.split(entries[candidates], group_starts[1:])
            ):
                for item, score in self._walk(
                    block_entries, threshold - _SCORE_TOLERANCE
                ):
                    yield first_query + key // self._blocks, item, score

    def _walk(
        self, entries: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND within one block. The pivot is the first item whose cumulative upper bound meets the threshold."""
        starts = self._entry_postings[entries]
        ends = self._entry_postings[entries + 1]
        cursors = list(
            zip(
                *(
                    arr.tolist()
                    for arr in (
                        self._items[starts],
                        starts,
                        ends,
                        self._entry_max[entries],
                    )
                )
            )
        )
        while True:
            cursors.sort()
            pivot_index = bisect_left(
                list(accumulate(max_score for *_, max_score in cursors)), threshold
            )
            if pivot_index == len(cursors):
                return
            pivot = cursors[pivot_index][0]
            if cursors[0][0] == pivot:
                score = float(
                    sum(
                        self._impacts[pos]
                        for item, pos, _, _ in cursors
                        if item == pivot
                    )
                )
                if score >= threshold:
                    yield pivot, min(score, 1.0)
                pivot += 1
            advanced = (
                (bisect_left(self._items, pivot, pos, end), end, max_score)
                for _, pos, end, max_score in cursors
            )
            cursors = [
                (int(self._items[pos]), pos, end, max_score)
                for pos, end, max_score in advanced
                if pos < end
            ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]
