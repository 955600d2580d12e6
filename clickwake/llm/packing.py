"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is only split where it fills a whole sequence. The remainders are packed as a cutting-stock
problem: the solver receives only the length histogram, regardless of corpus size, and each piece is
assigned to a slot in the solver's patterns by its rank among pieces of the same length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake.llm.cutting_stock import plan_patterns
from clickwake.llm.expressions import sanitize_text
from clickwake.llm.texts import owners, concat_ranges
from clickwake.llm.tokens import (
    TOKEN_ID_DTYPE,
    ids_to_binary,
    broadcast_tokenizer,
    tokenize,
)
from clickwake.llm.workers import map_partition_batches
from clickwake.operators.running import (
    with_ordered_chunks,
    row_count,
    with_preceding_aggregates,
)
from clickwake.scratch import temporary_tables

_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


class PackingResult(NamedTuple):
    """Materialized document pieces and their sequence positions. Both tables have one row per ``piece_id``.

    Attributes:
        pieces: ``doc_id``, the piece's ``start`` in its document, its ``length``, the document's
            ``doc_tokens``, and the token ``ids`` as little-endian unsigned 32-bit integers.
        layout: The zero-based ``sequence_id`` and the ``offset`` within it. Pieces are contiguous.
        capacity: The maximum number of tokens per sequence.
    """

    pieces: DataFrame
    layout: DataFrame
    capacity: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per ``sequence_id``, with ``ids`` padded to capacity and its pieces' ``doc_ids`` and ``lengths``."""
        by_sequence = self.pieces.join(self.layout, "piece_id").groupBy("sequence_id")
        collected = by_sequence.agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
            ).alias("pieces")
        )
        token_ids = F.aggregate(
            "pieces.ids",
            F.lit(b""),
            lambda acc, piece_tokens: F.concat(acc, piece_tokens),
        )
        padded_ids = F.rpad(
            token_ids,
            self.capacity * TOKEN_ID_DTYPE.itemsize,
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        )
        doc_ids = F.col("pieces.doc_id")
        lengths = F.col("pieces.length")
        return collected.select(
            "sequence_id",
            padded_ids.alias("ids"),
            doc_ids.alias("doc_ids"),
            lengths.alias("lengths"),
        )


def pack_documents(
    documents: DataFrame,
    end_id: int,
    capacity: int = 2048,
    tokenizer: str | None = None,
    size_classes: int = 512,
) -> PackingResult:
    """Tokenize the documents, append ``end_id`` to each, and assign every token to exactly one sequence.

    For the solver, lengths are rounded up to one of at most ``size_classes`` sizes, which by default adds
    1.5 padding tokens per piece on average. Token ids are written once and are not shuffled. A null or empty
    text yields a piece containing only ``end_id``. Duplicate rows and rows with a null id are all packed.
    """
    spark = documents.sparkSession
    class_width = -(-capacity // size_classes)
    size_class = F.least(
        F.ceil(F.col("length") / class_width), F.lit(capacity // class_width)
    )
    with temporary_tables(spark) as materialize_output:
        pieces = _tokenize_and_split(documents, end_id, capacity, tokenizer)
        pieces = materialize_output(
            pieces.withColumn("piece_id", F.monotonically_increasing_id())
        )
        piece_sizes = pieces.drop("ids").withColumn("size", size_class)
        slots = _plan_slots(
            spark,
            piece_sizes.groupBy("size").count().toArrow().sort_by("size"),
            capacity // class_width,
        )

        chunks = with_ordered_chunks(
            piece_sizes, ["size"], ["doc_id", "start", "piece_id"]
        )
        ranked = with_preceding_aggregates(chunks, ["size"], rank=row_count())
        assigned = ranked.join(F.broadcast(slots), "size").filter(
            "rank >= first_rank AND rank < end_rank"
        )
        assigned = assigned.withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        end_offset = F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
        )
        layout = materialize_output(
            assigned.select(
                "piece_id",
                "sequence_id",
                (end_offset - F.col("length")).alias("offset"),
            )
        )
    return PackingResult(pieces, layout, capacity)


def _tokenize_and_split(
    documents: DataFrame, end_id: int, capacity: int, tokenizer: str | None
) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, token_counts in tokenize(
            batches, tokenizer_broadcast.value, end_id
        ):
            piece_counts = -(-token_counts // capacity)
            doc_indices = owners(piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(capacity, token_counts[doc_indices] - starts)
            columns = [
                doc_ids.take(doc_indices),
                starts,
                lengths,
                token_counts[doc_indices],
                ids_to_binary(token_ids, lengths),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return map_partition_batches(
        documents.select("doc_id", sanitize_text().alias("text")),
        split_into_pieces,
        schema,
    )


def _plan_slots(spark: SparkSession, histogram: pa.Table, capacity: int) -> DataFrame:
    """Return one row per pattern and size, with its assigned rank range and the pattern's first sequence id.

    There are at most about two patterns per size, so this table does not grow with the corpus.
    """
    sizes = histogram["size"].to_numpy()
    demand = histogram["count"].to_numpy()
    slots, start_ranks, next_sequence_id = [], np.zeros(len(sizes), np.int64), 0
    for pattern, sequence_count in plan_patterns(sizes, demand, capacity):
        end_ranks = start_ranks + pattern * sequence_count
        slots += [
            (sizes[i], start_ranks[i], end_ranks[i], pattern[i], next_sequence_id)
            for i in np.flatnonzero(pattern)
        ]
        start_ranks, next_sequence_id = end_ranks, next_sequence_id + sequence_count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))
