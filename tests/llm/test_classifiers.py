"""Tests for the quality and toxicity classifiers. The junk text and insults are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwake.llm import queries
from clickwake.llm.attention import Bags, Network
from clickwake.llm.labels import sample_labelled_texts
from clickwake.llm.quality import fit_quality_model
from clickwake.llm.toxicity import score_toxicity
from tests.brute_force import roc_auc
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import read_table, collect_sorted_rows

JUNK_TEXT = "BUY!!! $$$ 4 U ### " * 40
INSULTS = ["blockhead", "nincompoop", "dunderhead"]


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame(list(rows), "doc_id bigint, label int")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(layer.astype(np.float64) for layer in Network.untrained(5, rng))
    )
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    y_true = np.array([1.0, 0.0, 1.0])

    def compute_loss(layer: str, delta: np.ndarray) -> float:
        score = (
            network._replace(**{layer: getattr(network, layer) + delta})
            .forward(bags)
            .score
        )
        return -np.mean(y_true * np.log(score) + (1 - y_true) * np.log(1 - score))

    for layer, gradient in network.gradient(bags, y_true)._asdict().items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        assert compute_loss(layer, delta) - compute_loss(
            layer, -delta
        ) == pytest.approx(2 * np.sum(gradient * delta), rel=1e-4)


def test_sampling_respects_limits_and_ignores_invalid_labels(documents, labels):
    docs_df = documents(
        [
            (0, "same"),
            (1, "same"),
            (2, "disputed"),
            (3, "unknown"),
            (4, None),
            (5, "x" * 300),
        ]
    )
    labels_df = labels(
        [
            (0, 1),
            (0, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (3, 7),
            (4, 0),
            (5, 1),
            (None, 1),
            (9, 1),
        ]
    )
    assert collect_sorted_rows(
        sample_labelled_texts(docs_df, labels_df, 10, 1_000).select("text", "label")
    ) == [("", 0), ("same", 1)]

    docs_df, labels_df = documents((n, f"{n:010}") for n in range(50)), labels(
        (n, 1) for n in range(50)
    )
    count_limited, size_limited = (
        collect_sorted_rows(sample_labelled_texts(docs_df, labels_df, *limits))
        for limits in [(7, 1_000), (50, 79)]
    )
    assert count_limited == size_limited and len(size_limited) == 7


def test_attention_locates_low_quality_passage_from_document_level_labels(
    documents, labels
):
    rows = [
        (n, generate_text(n, 200) + JUNK_TEXT * (n % 2) + generate_text(-n, 200))
        for n in range(80)
    ]
    model = fit_quality_model(
        documents(rows), labels((n, 1 - n % 2) for n in range(80)), steps=300
    )
    test_df = documents(
        [
            (1, generate_text(500, 900)),
            (2, JUNK_TEXT + generate_text(501, 900)),
            *((9, text) for _, text in EDGE_CASE_ROWS),
        ]
    )
    clean_doc, junk_doc, *edge_cases = collect_sorted_rows(
        test_df.select(
            "doc_id", model.score().alias("score"), model.attention().alias("weights")
        )
    )

    assert clean_doc.score > 0.9 > 0.1 > junk_doc.score
    assert sum(junk_doc.weights[:2]) > 0.5
    assert all(
        0 <= row.score <= 1 and sum(row.weights) == pytest.approx(1)
        for row in edge_cases
    )
    assert len(edge_cases) == len(EDGE_CASE_ROWS)


def test_detects_toxic_passage_in_long_text(documents, labels):
    def make_text(n):
        return generate_text(
            n, 20 + n
        ) + f" {INSULTS[n % 3]} {generate_text(-n, 9)} {INSULTS[n % 2]}!" * (n % 5 == 0)

    long_toxic_text = f"{generate_text(900, 5_000)} you BLOCKHEAD, you dunderheads"
    docs_df = documents(
        [
            *((n, make_text(n)) for n in range(100, 400)),
            (1_000, long_toxic_text),
            (1_001, generate_text(901, 5_000)),
            *EDGE_CASE_ROWS,
        ]
    )
    scores_df, model = score_toxicity(
        docs_df, labels((n, int(n % 5 == 0)) for n in range(100, 400))
    )

    assert scores_df.count() == docs_df.count()
    assert collect_sorted_rows(scores_df.filter("score >= 0.3").select("doc_id")) == [
        (n,) for n in [*range(100, 400, 5), 1_000]
    ]
    assert collect_sorted_rows(
        docs_df.select("doc_id", model.score())
    ) == collect_sorted_rows(scores_df)
    assert set(model.dictionaries.toxic.split()[-3:]) == {
        insult.encode() for insult in INSULTS
    }


@pytest.mark.parametrize(
    "verdicts, quality", [([], 1), ([(5, 1), (6, 1)], 1), ([(5, 0)], 0)]
)
def test_scores_are_constant_without_both_classes(documents, labels, verdicts, quality):
    docs_df = documents(EDGE_CASE_ROWS[:10])
    assert collect_sorted_rows(
        docs_df.select(
            F.round(fit_quality_model(docs_df, labels(verdicts)).score())
        ).distinct()
    ) == [(quality,)]


def test_handles_empty_tables(documents, labels):
    empty_df = documents([])
    assert (
        empty_df.select(fit_quality_model(empty_df, labels([(1, 1)])).score()).collect()
        == []
    )
    assert score_toxicity(empty_df, labels([(1, 1)])).scores.collect() == []
    assert score_toxicity(documents([(1, "a")]), labels([])).scores.first().score < 0.01


@pytest.mark.parametrize(
    "query, column, threshold, least_auc, least_accuracy",
    [
        (queries.quality_scores, "quality", 0.7, 0.97, 0.98),
        (queries.toxicity_scores, "toxic", 0.3, 0.93, 0.96),
    ],
)
def test_held_out_accuracy(
    spark, large_data, query, column, threshold, least_auc, least_accuracy
):
    true_labels = {
        row["doc_id"]: row[column] for row in read_table(large_data, "labels")
    }
    rows = collect_sorted_rows(query(spark, large_data))
    assert [row.doc_id for row in rows] == sorted(
        row["doc_id"] for row in read_table(large_data, "documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )

    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        roc_auc([(row.score, true_labels[row.doc_id]) for row in held_out]) >= least_auc
    )
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out])
        >= least_accuracy
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    original_dir = str(data_root / "sf0.001")
    queries.load(spark, original_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = {
        name: F.col(name).bitwiseXOR(queries.is_held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    queries.load(spark, original_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.quality_scores, queries.toxicity_scores):
        assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
            query(spark, original_dir)
        )
