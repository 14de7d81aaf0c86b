"""Tests for SimHash fingerprints and exact Hamming distance search."""

import numpy as np
import pytest

from jobatlas.llm.simhash import (
    drop_near_duplicates,
    fingerprint_of,
    group_near_duplicates,
)
from jobatlas.llm.vantage_trees import Search, find_near_pairs, find_spanning_edges
from tests.helpers import frame, rows
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def generate_clustered_fingerprints(
    seed: int, n_clusters: int, cluster_size: int
) -> list[int]:
    """Generate each cluster as a random walk from a random fingerprint, flipping up to four bits per step."""
    rng = np.random.default_rng(seed)
    flips = np.left_shift(
        1, rng.integers(0, 64, (n_clusters, cluster_size, 4))
    ) * rng.integers(0, 2, (n_clusters, cluster_size, 4))
    walks = np.bitwise_xor.accumulate(np.bitwise_xor.reduce(flips, axis=2), axis=1)
    return (walks ^ rng.integers(-(2**63), 2**63, (n_clusters, 1))).ravel().tolist()


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c d", "a a a a a b", prose(1, 70_000)], ids=len
)
def test_fingerprints_match_reference(text):
    assert fingerprint_of(text.encode()) % 2**64 == plain.fingerprint(text)


@pytest.mark.parametrize("max_distance", range(6))
def test_vantage_point_tree_search_matches_brute_force(max_distance):
    even_bit_values = [
        sum((number >> bit & 1) << 2 * bit for bit in range(9)) for number in range(512)
    ]
    points = np.unique(generate_clustered_fingerprints(1, 300, 10) + even_bit_values)
    actual = set()
    for search in Search.covering(max_distance):
        left, right = search.all_pairs(points.view(np.uint64))
        actual |= set(zip(points[left].tolist(), points[right].tolist()))
    assert actual == plain.near_pairs(points, max_distance)


def test_finds_pairs_across_shard_boundaries(spark):
    values = generate_clustered_fingerprints(2, 400, 12)
    fingerprints_df = frame(spark, "fingerprint long", zip([*values, None]))
    expected = plain.near_pairs(values, 3)
    assert rows(
        find_near_pairs(fingerprints_df, 3, shard_rows=200), "one", "other"
    ) == sorted(expected)
    edges = rows(find_spanning_edges(fingerprints_df, 3, shard_rows=200))
    assert len({shard for *_, shard in edges}) > 40
    assert plain.groups(values, [edge[:2] for edge in edges]) == plain.groups(
        values, expected
    )


def test_dense_cluster_has_fewer_spanning_edges_than_points():
    left, right = Search.covering(3)[0].spanning_pairs(
        np.arange(2**13, dtype=np.uint64)
    )
    assert len(left) == 2**13 - 1 and not right.any()


def test_near_duplicate_groups_match_brute_force(spark):
    edited_texts = [prose(1, 900).replace("the", "a", count) for count in range(25)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *[prose(2)] * 200,
        prose(2).upper(),
        *map(prose, range(3, 30)),
    ]
    groups = rows(group_near_duplicates(documents(spark, texts)))
    actual = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert actual == plain.find_components(list(enumerate(texts)))
    assert len({row[2] for row in actual}) < len({row[1] for row in actual})


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = map(prose, range(3))
    records = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [*records, (1, None), (2, "")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df, "doc_id", "text") == [
        (None, text_c),
        (1, None),
        *sorted([(7, text_a), (7, text_b)]),
    ]
    assert set(rows(group_near_duplicates(docs), "doc_id", "component_id")) >= {
        (None, 7),
        (None, None),
        (9, 7),
        (2, 1),
    }
    assert group_near_duplicates(docs.limit(0)).collect() == []
