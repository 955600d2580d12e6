"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints a small Hamming distance apart."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickwake.llm.hamming import find_hamming_edges
from clickwake.llm.stored import StoredRows
from clickwake.llm.texts import (
    NON_WHITESPACE,
    Texts,
    owners,
    concat_ranges,
    join_with_spaces,
)
from clickwake.llm.workers import map_text_batches
from clickwake.operators.graph import connected_components
from clickwake.operators.running import (
    with_salted_chunks,
    salted_join,
    least,
    total,
    with_group_aggregates,
)
from clickwake.scratch import materialize, temporary_tables

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 18
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, A-Z is lowercased, and every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return map_text_batches(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` of every row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. Each group is a
    connected component, identified by its minimum ``doc_id``. Blank texts form one group, duplicate rows
    are preserved, and a group's id is null only if all of its ids are null. Fingerprints are
    deduplicated before the search, so exact duplicates add nothing to its cost.
    """
    grouped = _with_duplicate_groups(
        documents.select("doc_id", "text"), shingle_words, max_distance
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the minimum ``doc_id`` is kept, with nulls ordered last. If rows tie on id, only one is kept.
    """
    stored_rows = StoredRows.of(documents)
    df = stored_rows.read().select("content.doc_id", "content.text", "locator")
    return stored_rows.without(
        _with_duplicate_groups(df, shingle_words, max_distance).filter(
            "row != first.row"
        )
    )


def _with_duplicate_groups(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with ``fingerprint``, a unique ``row`` id, ``group_size`` and the group's ``first`` row."""
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")
    with temporary_tables(df.sparkSession) as materialize_output:
        fingerprints = df.withColumn(
            "fingerprint", fingerprint("text", shingle_words)
        ).drop("text")
        fingerprints = materialize_output(
            fingerprints.withColumn("row", F.monotonically_increasing_id())
        )
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("rank"), F.count("*").alias("rows")
            )
        )
        components = connected_components(
            find_hamming_edges(distinct.select("fingerprint"), max_distance)
        )
        assignments = distinct.join(
            components.withColumnRenamed("node", "fingerprint").hint("merge"),
            "fingerprint",
            "left",
        )
        assignments = with_salted_chunks(
            assignments.withColumn("component", F.coalesce("component", "fingerprint")),
            "fingerprint",
        )
        groups = with_group_aggregates(
            assignments, ["component"], first=least("rank"), group_size=total("rows")
        )
        groups = materialize_output(groups.select("fingerprint", "first", "group_size"))
    return salted_join(fingerprints, groups, ["fingerprint"], "row")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Texts.of(texts).lower().words(NON_WHITESPACE)
    joined, space_offsets = join_with_spaces(words)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = owners(shingle_counts)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = space_offsets[first_words] + 1
    ends = space_offsets[
        np.minimum(first_words + shingle_words, words.offsets[text_indices + 1])
    ]

    # Count set bits one hash byte at a time: build a histogram of byte values, then multiply by each value's bits.
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        hashes = [
            xxh64_intdigest(joined[start:end], _SEED)
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        bin_offsets = text_indices[batch] * 256
        for byte_index, values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            bit_counts[:, byte_index] += (
                np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(
                    -1, 256
                )
                @ _BYTE_TO_BITS
            )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None, None]).view("<i8")
    )
