"""Exact deduplication of a stream of Parquet files, using only built-in Spark functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
For each digest, Spark's state store (RocksDB, on disk) holds the id and locator of the first row seen.
There is no watermark, so state is never evicted. A later row with the same digest is a candidate
duplicate: both texts are fetched by locator and compared in full, so a hash collision never drops a row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.llm.expressions import sanitize_text
from clickwake.llm.stored import LOCATOR_TYPE, StoredRows, locator
from clickwake.operators.running import (
    with_salted_chunks,
    salted_join,
    least,
    row_count,
    with_group_aggregates,
)
from clickwake.scratch import materialize, materialize_with_metric, new_table_path
from clickwake.sources.feeds import TableFeed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP

_ENTRY_COLUMNS = ("doc_id", "locator", "digest")


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of whitespace to one space. The regex skips single spaces, which saves most of the work."""
    return F.regexp_replace(
        sanitize_text(text), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = 10_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Ingest new files from ``source`` and return a deduplication decision for every row seen so far.

    Checkpoints and decisions are written to ``output``. Rerunning with the same directory resumes the job
    after new files arrive or after a failure. Files already ingested must not be moved or deleted.

    Returns ``doc_id``, ``locator``, ``digest``, ``group_size``, ``keep_id`` (the id of the retained row)
    and ``kept`` (whether this row is retained). Each duplicate group retains its smallest id, regardless of
    arrival order. Null ids sort last, and ties are broken by locator. Null texts are treated as empty.
    """
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    documents = StoredRows(spark, source, schema)
    entry_schema = f"doc_id {schema['doc_id'].dataType.simpleString()}, locator {LOCATOR_TYPE}, digest binary"

    # Read and hash each text once into a ledger table, so the stateful stream shuffles only ledger entries.
    feed = TableFeed(source, schema.toDDL(), batch_limit=files_per_batch)
    hash_job = StreamJob(spark, feed, f"{output}/hashing", CATCH_UP)
    input_df = hash_job.input()
    hash_job.copy(
        "ledger",
        input_df.select(
            "doc_id", locator(input_df), digest(normalize_whitespace())
        ).toDF(*_ENTRY_COLUMNS),
    )
    hash_job.run()

    dedup_job = StreamJob(
        spark,
        TableFeed(hash_job.path("ledger"), entry_schema, batch_limit=files_per_batch),
        output,
        CATCH_UP,
    )
    decisions = dedup_job.table("decisions", f"{entry_schema}, variant string")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decisions.append(_verify_duplicates(batch, documents, digest), batch_id)

    dedup_job.each_batch(
        "originals", _with_state_updates(dedup_job.input()), process_batch, updates=True
    )
    dedup_job.run()
    return _resolve_duplicate_groups(decisions.read())


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate a batch DataFrame with :func:`deduplicate_stream`, preserving all columns."""
    spark = documents.sparkSession
    stored = StoredRows.of(documents)
    return stored.without(
        deduplicate_stream(spark, stored.path, new_table_path(spark)).filter("NOT kept")
    )


def _with_state_updates(entries: DataFrame) -> DataFrame:
    """Union each batch's entries with one state row per digest, holding the first-seen locator as ``original``."""
    timestamped = entries.withColumn("seen_at", F.current_timestamp())
    state = timestamped.groupBy("digest").agg(
        F.min(F.struct("seen_at", "doc_id", "locator")).alias("first")
    )
    return entries.unionByName(
        state.selectExpr("digest", "first.locator AS original"),
        allowMissingColumns=True,
    )


def _verify_duplicates(
    batch: DataFrame, documents: StoredRows, digest: Callable[[Column], Column]
) -> DataFrame:
    """Check a batch's entries for hash collisions.

    ``variant`` is the entry's full normalized text if it differs from the original's, and null otherwise.
    """
    originals = batch.filter("original IS NOT NULL").select("digest", "original")
    entries = batch.filter("original IS NULL").drop("original")
    candidates = materialize(
        salted_join(entries, originals, ["digest"], "locator").filter(
            "locator != original"
        )
    )

    # distinct() compares texts byte for byte, and partial aggregation shuffles only one copy of a text per task.
    distinct_texts = (
        _load_normalized_texts(candidates, documents)
        .select(digest(F.col("text")).alias("digest"), "text")
        .distinct()
    )
    collisions, collision_count = materialize_with_metric(
        distinct_texts.groupBy("digest").count().filter("count > 1"), F.count("*")
    )
    if not collision_count:
        return entries.withColumn("variant", F.lit(None).cast("string"))

    candidates = materialize(
        salted_join(candidates, collisions, ["digest"], "locator").select(
            "locator", "original"
        )
    )
    texts = materialize(_load_normalized_texts(candidates, documents))
    original_texts = texts.toDF("original", "expected")
    text_pairs = salted_join(
        candidates.join(texts, "locator"),
        original_texts,
        ["original"],
        "locator",
        key_rows=candidates,
    )
    return entries.join(
        text_pairs.filter("text != expected").selectExpr("locator", "text AS variant"),
        "locator",
        "left",
    )


def _load_normalized_texts(candidates: DataFrame, documents: StoredRows) -> DataFrame:
    """Fetch the ``locator`` and normalized ``text`` of the candidate duplicates and their originals."""
    locators = candidates.select(
        F.explode(F.array("locator", "original")).alias("locator")
    )
    return documents.fetch(locators).select(
        "locator", normalize_whitespace("content.text").alias("text")
    )


def _resolve_duplicate_groups(decisions: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "locator")
    salted = with_salted_chunks(
        decisions.withColumn("text", F.struct("digest", "variant")), "locator"
    )
    return with_group_aggregates(
        salted, ["text"], keeper=least(sort_key), group_size=row_count()
    ).selectExpr(
        *_ENTRY_COLUMNS,
        "group_size",
        "keeper.doc_id AS keep_id",
        "locator = keeper.locator AS kept",
    )
