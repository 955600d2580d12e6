"""Token files: a corpus's token ids in ``doc_id`` order, entropy-coded in independently decodable blocks.

A directory contains two Parquet tables, which Spark commits safely even if executors are lost.
``blocks`` has one row per block of whole documents:

=========================  ======================================================================
``shard``, ``start``       The task that wrote the block, and its token offset within that shard
``doc_ids``, ``sizes``     The block's document ids, and the token count of each document
``frequencies``            The static frequency table, shared with adjacent blocks and stored once
``n_tokens`` to ``crc32``  The fields of :class:`clickwake.llm.rans.EncodedBlock`
=========================  ======================================================================

``shards`` holds each shard's global token offset. It is written last and marks the output as complete.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake.llm import rans
from clickwake.llm.expressions import sanitize_text
from clickwake.llm.texts import sizes_to_offsets
from clickwake.llm.tokens import (
    TokenizedBatch,
    ids_to_binary,
    broadcast_tokenizer,
    tokenize,
)
from clickwake.llm.workers import map_partition_batches

_BLOCK_DDL = (
    "n_tokens bigint, lanes bigint, checkpoints binary, words binary, crc32 bigint"
)
# Rows are large and already compressed, so the writer must check its buffer sizes frequently.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_tokens: int = 1 << 20,
    blocks_per_table: int = 4,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new directory.

    Texts are sorted in a single shuffle and tokenized once. A block is closed at about ``block_tokens``
    tokens, and each frequency table is built from all tokens of the ``blocks_per_table`` blocks that
    share it. A null or empty text yields only ``end_id``. Duplicate rows are preserved, rows with the
    same ``doc_id`` are ordered by text hash, and rows with a null ``doc_id`` come first.
    """
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_iter = _group_into_blocks(
            tokenize(batches, definition.value, end_id), block_tokens
        )
        start = 0
        while blocks := list(islice(block_iter, blocks_per_table)):
            n_symbols = max(int(block.ids.max()) for block in blocks) + 1
            table = rans.FrequencyTable.from_counts(
                sum(np.bincount(block.ids, minlength=n_symbols) for block in blocks)
            )
            shared_fields = {"frequencies": table.to_bytes()}
            for block in blocks:
                fields = (
                    {"start": start}
                    | shared_fields
                    | rans.encode(block.ids, table)._asdict()
                )
                arrays = {"doc_ids": block.doc_ids, "sizes": pa.array(block.sizes)}
                arrays = {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in arrays.items()
                }
                yield pa.record_batch(
                    arrays | {name: [value] for name, value in fields.items()}
                )
                start += len(block.ids)

    # The last two sort keys spread rows with the same doc_id, even exact duplicates, across tasks.
    keyed_df = documents.select(
        "doc_id", sanitize_text().alias("text"), F.spark_partition_id().alias("origin")
    )
    sorted_df = keyed_df.sort("doc_id", F.xxhash64("text"), "origin").drop("origin")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, sizes array<bigint>, start bigint, frequencies binary, {_BLOCK_DDL}"
    blocks = map_partition_batches(sorted_df, encode_partition, schema).withColumn(
        "shard", F.spark_partition_id()
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/blocks")

    totals = (
        spark.read.parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    totals.select(
        "shard", (running_total - F.col("n_tokens")).alias("shard_start")
    ).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files in parallel. A corrupt block fails the job instead of returning wrong ids.

    Returns each document's ``doc_id``, its global token offset ``start``, ``n_tokens``, and its
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    # The shards table has only one row per write task, so it is safe to broadcast.
    blocks = spark.read.parquet(f"{path}/blocks").join(
        F.broadcast(spark.read.parquet(f"{path}/shards")), "shard"
    )
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return map_partition_batches(
        blocks,
        _decode_blocks,
        f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary",
    )


def _group_into_blocks(
    batches: Iterable[TokenizedBatch], block_tokens: int
) -> Iterator[TokenizedBatch]:
    """Regroup whole documents into blocks, closing each block once it reaches ``block_tokens``."""
    buffer, remaining = [], block_tokens
    for doc_ids, ids, sizes in batches:
        while len(ids) >= remaining:
            n_docs = int(np.searchsorted(np.cumsum(sizes), remaining)) + 1
            n_tokens = sizes[:n_docs].sum()
            yield _concat_batches(
                [
                    *buffer,
                    TokenizedBatch(doc_ids[:n_docs], ids[:n_tokens], sizes[:n_docs]),
                ]
            )
            doc_ids = doc_ids[n_docs:]
            ids = ids[n_tokens:]
            sizes = sizes[n_docs:]
            buffer = []
            remaining = block_tokens
        buffer.append(TokenizedBatch(doc_ids, ids, sizes))
        remaining -= len(ids)
    if remaining < block_tokens:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[TokenizedBatch]) -> TokenizedBatch:
    doc_ids, ids, sizes = zip(*batches)
    return TokenizedBatch(
        pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(sizes)
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    load_table = lru_cache(maxsize=1)(rans.FrequencyTable.from_bytes)
    for batch in batches:
        for row in batch.to_struct_array():
            block = rans.EncodedBlock(
                *(row[name].as_py() for name in rans.EncodedBlock._fields)
            )
            ids = rans.decode(block, load_table(row["frequencies"].as_py()))
            sizes = row["sizes"].values.to_numpy()
            if sizes.sum() != len(ids):
                raise rans.CorruptBlockError(
                    "the documents' sizes do not add up to the block's"
                )
            starts = (
                row["shard_start"].as_py()
                + row["start"].as_py()
                + sizes_to_offsets(sizes)[:-1]
            )
            columns = [row["doc_ids"].values, starts, sizes, ids_to_binary(ids, sizes)]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
