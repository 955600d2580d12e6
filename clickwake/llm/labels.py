"""Classifier labels and size-bounded sampling of labelled texts.

A labels table has ``doc_id`` and ``label`` columns. Labels that are null or not 0 or 1 are ignored,
and a document with conflicting labels is treated as unlabelled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwake.llm.expressions import sanitize_text
from clickwake.scratch import materialize

_SAMPLING_HASH_RANGE = 1 << 53


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` by joining on ``doc_id``, dropping rows without a valid, consistent label."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.min("label").alias("least")
    )
    return df.join(label_bounds.filter("label = least").drop("least"), "doc_id")


def sampling_hash(text: Column | str = "text") -> Column:
    """Hash the text to a deterministic pseudorandom value in [0, 1)."""
    return (
        F.pmod(F.xxhash64(sanitize_text(text)), _SAMPLING_HASH_RANGE)
        / _SAMPLING_HASH_RANGE
    )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    fraction: float = 1.0,
) -> DataFrame:
    """Return a materialized sample of distinct labelled texts: ``draw``, ``text`` and the majority ``label``.

    Texts whose :func:`sampling_hash` is below ``fraction`` are selected in hash order until either limit is
    reached, so the sample does not depend on how the documents are partitioned. Texts larger than a quarter
    of ``max_bytes`` are skipped. Only the sampled texts are shuffled.
    """
    sizes = documents.select(
        "doc_id",
        sampling_hash().alias("draw"),
        F.octet_length(sanitize_text()).alias("bytes"),
    )
    labelled = (
        join_labels(sizes, labels)
        .groupBy("draw", "bytes")
        .agg(F.round(F.avg("label")).cast("int").alias("label"))
    )
    candidates = (
        labelled.orderBy("draw")
        .limit(max_documents)
        .filter(F.col("draw") < fraction)
        .filter(f"bytes * 4L <= {max_bytes}")
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy(F.floor("draw")).orderBy("draw")
    )
    selected = materialize(
        candidates.withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
        .select("draw", "label")
    )
    hashed_texts = documents.select(
        sampling_hash().alias("draw"), sanitize_text().alias("text")
    )
    return materialize(hashed_texts.join(F.broadcast(selected), "draw").distinct())
