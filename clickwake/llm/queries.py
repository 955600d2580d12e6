"""Queries that run each operator with production settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``conversations`` as ``NAME.parquet``.
Long values are replaced with digests so that the results of two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.llm.chat import format_conversations
from clickwake.llm.decontamination import find_contamination, index_benchmark
from clickwake.llm.exact_dedup import deduplicate_stream
from clickwake.llm.licenses import scan_licenses
from clickwake.llm.packing import pack_documents
from clickwake.llm.quality import QualityModel, fit_quality_model
from clickwake.llm.secret_scan import RULES, scan_secrets
from clickwake.llm.simhash import find_near_duplicate_groups
from clickwake.llm.token_files import read_token_files, write_token_files
from clickwake.llm.toxicity import score_toxicity
from clickwake.scratch import new_table_path
from clickwake.sources.tables import get_table_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
FILE_END_ID = 2
PACKING_END_ID = 1


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether a row is in the 25% of ids whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by a benchmark 10-gram or by an entire shorter item."""
    contamination = find_contamination(
        load(spark, data_dir), index_benchmark(load(spark, data_dir, "benchmark"))
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, excluding held-out labels from training."""
    scores, _ = score_toxicity(
        load(spark, data_dir), _load_training_labels(spark, data_dir, "toxic")
    )
    return _apply_threshold(scores, TOXICITY_THRESHOLD)


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged conversations that are not a prefix of another, rendered for training."""
    rendered = format_conversations(load(spark, data_dir, "conversations"))
    return rendered.withColumn(
        "assistant_spans", _format_spans(F.col("assistant_spans"), "start", "end")
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier for a data directory, excluding held-out labels."""
    return fit_quality_model(
        load(spark, data_dir), _load_training_labels(spark, data_dir, "quality")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, excluding held-out labels from training."""
    score = quality_model(spark, data_dir).score()
    return _apply_threshold(
        load(spark, data_dir).select("doc_id", score.alias("score")), QUALITY_THRESHOLD
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule spans, and all rule and entropy spans.

    An assignment's span starts at its keyword. In ``value_spans`` it starts at the assigned value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    rule_spans = filter_spans(*(rule.kind for rule in RULES))
    return scan_secrets(load(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(_format_spans(rule_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        _format_spans(F.col("spans"), "kind", "secret_start", "end").alias(
            "value_spans"
        ),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the minimum id and size of its exact-duplicate group."""
    dedup_results = deduplicate_stream(
        spark, get_table_path(data_dir, "documents"), new_table_path(spark)
    )
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through token files and return each one's offset, token count and checksum."""
    output_dir = new_table_path(spark)
    write_token_files(load(spark, data_dir), output_dir, FILE_END_ID)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the known licenses detected at document, paragraph or line level."""
    return scan_licenses(load(spark, data_dir)).withColumn(
        "licenses", F.array_join("licenses", ",")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return compute_piece_placements(load(spark, data_dir)).drop("ids")


def compute_piece_placements(documents: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece with its position, checksum and token ``ids``."""
    pieces, layout, _ = pack_documents(documents, PACKING_END_ID)
    placements = pieces.withColumn("ids_crc32", F.crc32("ids")).join(
        layout.hint("shuffle_hash"), "piece_id"
    )
    return placements.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(load(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        load(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialize spans to a string, separating fields with colons and spans with commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
