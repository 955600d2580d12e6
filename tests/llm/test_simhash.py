"""Test SimHash near-duplicate grouping against brute-force shingle hashing and pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from clickwake.llm import queries
from clickwake.llm.hamming import find_hamming_edges
from clickwake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_documents
from tests.support import collect_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (70, generate_text(9, 3_000)),
    (71, f"{generate_text(9, 3_000)} and more"),
    (72, "two\nwords"),
]


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_dedup(rows) -> Counter:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    member_ids = {
        fp: [
            doc_id
            for doc_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and doc_id is not None
        ]
        for fp in fingerprints
    }
    return Counter(
        (doc_id, fp, min(member_ids[fp], default=None))
        for doc_id, fp in doc_fingerprints
    )


@pytest.mark.parametrize(
    "distance, bucket_limit", [(0, 2048), (1, 2048), (3, 2048), (3, 40), (5, 2048)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for bits in [range(64)] * 6 + [range(32), range(50, 64), range(3)]:
        value = rng.getrandbits(64)
        for _ in range(120):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    bits, min(len(bits), rng.randint(1, distance + 2))
                )
            )
            fingerprints.add(value - 2**63)
    df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    edges = collect_sorted_rows(find_hamming_edges(df, distance, bucket_limit))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_close_pairs(spark):
    edges = collect_sorted_rows(
        find_hamming_edges(
            spark.range(1024).selectExpr("id AS fingerprint"), 3
        ).distinct()
    )
    assert len(find_connected_components(range(1024), edges)[0]) == 1024
    assert len(edges) < len(find_close_pairs(range(1024), 3)) / 10


def test_edge_cases_match_brute_force(documents):
    groups = find_near_duplicate_groups(documents(ROWS)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == brute_force_dedup(ROWS)
    assert {row.doc_id: row.group_size for row in groups}[71] == 2


def test_keeps_one_row_per_group_with_all_columns(documents):
    df = documents(ROWS)
    deduped_rows = collect_sorted_rows(drop_near_duplicates(df))
    assert set(deduped_rows) <= set(collect_sorted_rows(df))
    assert [row.doc_id for row in deduped_rows] == [
        -2,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        50,
        50,
        70,
        None,
    ]


def test_corpus_sized_tables_are_not_broadcast(documents, plans_of):
    plans = plans_of(find_near_duplicate_groups(documents(ROWS)))
    assert "signature" in plans
    assert "Broadcast" not in plans


def test_empty_input(documents):
    assert drop_near_duplicates(documents([])).collect() == []


def test_query_matches_brute_force(spark, sample_data):
    expected = sorted(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_dedup(read_documents(sample_data))
    )
    assert [
        row[:3]
        for row in collect_sorted_rows(queries.near_duplicates(spark, sample_data))
    ] == expected
