"""Test the pipeline end to end, and each stage on edge-case and empty input. The low-quality text is synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickwake.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_documents
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = " ".join(f"answer{number}" for number in range(12))
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    high_quality_rows = [
        (doc_id, generate_text(doc_id, 2_000 if doc_id == 7 else 150))
        for doc_id in range(40)
    ]
    low_quality_rows = [
        (doc_id, generate_text(doc_id).upper().replace(" ", "$$$ "))
        for doc_id in range(40, 60)
    ]
    injected_rows = enumerate(
        [
            generate_text(3, 150).replace(" ", "\n", 1),
            f"{generate_text(7, 2_000)} more",
            f"{generate_text(70)} {BENCHMARK_ITEM}",
        ],
        100,
    )
    write_documents(
        corpus_dir / "documents.parquet",
        [*high_quality_rows, *low_quality_rows, *injected_rows],
    )
    pq.write_table(
        pa.table({"doc_id": range(60), "quality": [1] * 40 + [0] * 20}),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir, ids_of):
    token_counts = dict(
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
        )
    )
    assert list(token_counts) == [*range(40), 102]
    assert token_counts[102] == len(ids_of(generate_text(70))) + 1


@pytest.mark.parametrize("stage", STAGES)
@pytest.mark.parametrize("size", [0, len(EDGE_CASE_ROWS)])
def test_stage_handles_edge_cases_and_empty_input(
    spark, documents, data_dir, side_by_side, stage, size
):
    def check(stage, size):
        df = documents(EDGE_CASE_ROWS[:size])
        result_df = STAGES[stage](spark, df, data_dir)
        rows = collect_sorted_rows(result_df)
        assert bool(rows) == bool(size)
        if stage == "packing":
            assert sum(row.start == 0 for row in rows) == size
        else:
            assert result_df.dtypes == df.dtypes
            assert set(rows) <= set(collect_sorted_rows(df))

    side_by_side(check)


def test_fingerprint_variants_are_not_broadcast(spark, documents, data_dir, plans_of):
    plans = plans_of(
        corpus_pipeline.drop_near_copies(spark, documents(EDGE_CASE_ROWS), data_dir)
    )
    assert set(re.findall(r"(\w+Join) .*signature", plans)) == {"SortMergeJoin"}


@pytest.mark.parametrize(
    "query",
    [
        queries.maximal_conversations,
        queries.secret_findings,
        queries.exact_duplicates,
        queries.license_findings,
    ],
)
def test_native_operators_avoid_python_udfs_and_cartesian_products(
    spark, data_root, capsys, query
):
    query(spark, str(data_root / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert not any(
        name in plan
        for name in (
            "Python",
            "Pandas",
            "Arrow",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
