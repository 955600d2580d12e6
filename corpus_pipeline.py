"""From raw documents to packed training sequences, in five stages of ``clickwake.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with ``documents``,
``labels`` and ``benchmark``. All but the last return the columns that they were given, whatever their
names. A null text counts as empty, nulls elsewhere are carried along, and no rows in give no rows out.
"""

from pyspark.sql import DataFrame, SparkSession

from clickwake.llm.decontamination import decontaminate, index_benchmark
from clickwake.llm.exact_dedup import drop_exact_duplicates
from clickwake.llm.queries import (
    QUALITY_THRESHOLD,
    load,
    compute_piece_placements,
    quality_model,
)
from clickwake.llm.simhash import drop_near_duplicates
from clickwake.scratch import temporary_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier trained on ``sf_dir``. Duplicate texts get the same score."""
    return docs.filter(quality_model(spark, sf_dir).score() >= QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop rows that consist mostly of them. Uncontaminated rows are unchanged."""
    return decontaminate(docs, index_benchmark(load(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2,048-token sequence."""
    return compute_piece_placements(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and read by the next stage. Only the
    final output is retained after the run.
    """
    docs = load(spark, sf_dir)
    with temporary_tables(spark) as retain_result:
        for _, stage in STAGES[:-1]:
            with temporary_tables(spark) as retain_stage_output:
                docs = retain_stage_output(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return retain_result(last_stage(spark, docs, sf_dir))
