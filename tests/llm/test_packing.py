"""Test the cutting-stock solver against known optima, and check that sequence packing is lossless."""

import subprocess
import sys
import zlib
from collections import Counter
from itertools import accumulate, groupby, product
from pathlib import Path

import numpy as np
import pytest

from clickwake.llm import queries
from clickwake.llm.cutting_stock import find_best_patterns, plan_patterns
from clickwake.llm.packing import pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_documents


def test_pricing_finds_best_pattern_for_each_size():
    sizes = np.array([3, 5, 7, 11])
    rng = np.random.default_rng(0)
    feasible = np.array(
        [counts for counts in product(range(8), repeat=4) if counts @ sizes <= 23]
    )
    for prices in rng.uniform(-0.1, 0.6, (50, 4)):
        for index, pattern in enumerate(find_best_patterns(sizes, prices, 23)):
            assert pattern @ sizes <= 23
            assert pattern @ prices == pytest.approx(
                (feasible[feasible[:, index] > 0] @ prices).max()
            )


def test_column_generation_improves_on_greedy_solution():
    # Johnson's example: first-fit decreasing uses 11 bins, while the optimum is 9.
    plan = plan_patterns(
        np.array([23, 26, 27, 51]), np.array([12, 6, 6, 6]) * 10**9, 100
    )
    assert sum(bins for _, bins in plan) == pytest.approx(9 * 10**9, abs=4)


@pytest.mark.parametrize("seed", range(12))
def test_plan_meets_demand_exactly(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 130))
    sizes = np.unique(rng.integers(1, capacity + 1, 40))
    demand = rng.integers(1, 10 ** (1 + seed), len(sizes))
    plan = plan_patterns(sizes, demand, capacity)
    assert np.array_equal(sum(pattern * bins for pattern, bins in plan), demand)
    assert all(
        0 < pattern @ sizes <= capacity and pattern.min() >= 0 and bins > 0
        for pattern, bins in plan
    )


def test_solver_does_not_hang_after_fork():
    script = """
import subprocess, numpy as np
from clickwake.llm.cutting_stock import plan_patterns
subprocess.run(["true"], preexec_fn=int)
plan_patterns(np.arange(1, 513), np.full(512, 9), 512)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )


@pytest.mark.parametrize("capacity, size_classes", [(256, 512), (250, 60)])
def test_packs_every_token_of_edge_cases_exactly_once(
    documents, ids_of, capacity, size_classes
):
    rows = [*EDGE_CASE_ROWS, *((100 + i, generate_text(i, i % 90)) for i in range(400))]
    packing = pack_documents(
        documents(rows), end_id=1, capacity=capacity, size_classes=size_classes
    )
    sequences = packing.sequences(pad_id=70_000).sort("sequence_id").collect()

    chunk_counts = Counter()
    for row in sequences:
        *chunks, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        assert len(row.ids) == 4 * capacity and (padding == 70_000).all()
        chunk_counts.update(
            (doc_id, tuple(chunk.tolist()))
            for doc_id, chunk in zip(row.doc_ids, chunks)
        )
    tokenized_docs = [(doc_id, (*ids_of(text), 1)) for doc_id, text in rows]
    assert chunk_counts == Counter(
        (doc_id, ids[i : i + capacity])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), capacity)
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))


def test_empty_input(documents):
    assert pack_documents(documents([]), end_id=1).sequences().collect() == []


def test_query_packs_all_chunks_contiguously_with_low_padding(
    spark, sample_data, ids_of
):
    packed_chunks = (
        queries.packed_pieces(spark, sample_data)
        .sort("sequence_id", "offset")
        .collect()
    )
    expected = []
    for doc_id, text in sorted(read_documents(sample_data)):
        ids = np.array([*ids_of(text), 1], "<u4")
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert sorted(row[:5] for row in packed_chunks) == expected

    sequences = [
        list(rows) for _, rows in groupby(packed_chunks, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= 2048
    assert sum(row.length for row in packed_chunks) > 0.99 * 2048 * len(sequences)
