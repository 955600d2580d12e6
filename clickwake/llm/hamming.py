"""Link 64-bit fingerprints within a small Hamming distance, using deletion-variant signatures.

When split into ``k // 2 + 1`` segments, two fingerprints within distance ``k`` differ by at most one bit
in some segment. That segment is either equal or becomes equal once the bit is masked. For ``k = 3`` this
gives two 32-bit segments, which produce far fewer false positives than four exact-match 16-bit segments.
See Zhang et al., "HmSearch" (2013).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.texts import slice_by_size, sizes_to_offsets
from clickwake.llm.workers import map_partition_batches
from clickwake.operators.running import (
    MergeableAggregate,
    with_salted_chunks,
    salted_join,
    least,
    row_count,
    with_group_aggregates,
)
from clickwake.scratch import materialize, materialize_with_metric

_FINGERPRINTS_PER_BATCH = 1 << 18


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 2048
) -> DataFrame:
    """Return edges (``src``, ``dst``) linking distinct ``fingerprint`` values into near-duplicate clusters.

    The connected components are the same as for the graph of all pairs within ``max_distance``.
    Candidates are bucketed, verified by exact Hamming distance and reduced to a spanning forest, so a dense
    cluster yields about as many edges as it has members. Buckets larger than ``bucket_limit`` are split
    repeatedly on the bits that still vary among their members, without losing any matching pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    members = _assign_signature_buckets(fingerprints, max_distance // 2 + 1)
    edges = None
    # If at most max_distance bits vary, every pair in the bucket matches and splitting would never terminate.
    is_clique = F.bit_count("varying") <= max_distance
    needs_split = (F.col("size") > bucket_limit) & ~is_clique
    while True:
        members, split_row_count = materialize_with_metric(
            _with_bucket_stats(members), F.count_if(needs_split)
        )
        star_edges = members.filter(is_clique).selectExpr(
            "fingerprint AS src", "lowest AS dst"
        )
        new_edges = star_edges.union(
            _verify_candidates(members.filter(~needs_split & ~is_clique), max_distance)
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        if not split_row_count:
            return edges
        members = _split_buckets(members.filter(needs_split), max_distance)


def _assign_signature_buckets(fingerprints: DataFrame, segment_count: int) -> DataFrame:
    """Assign each ``fingerprint`` to every ``bucket`` that may contain a near duplicate.

    Variants are generated from each segment's distinct values, so a signature occurs at most twice no matter
    how many fingerprints share a value. A signature only becomes a bucket if two values share it.
    """
    boundaries = [64 * index // segment_count for index in range(segment_count + 1)]
    segment_structs = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(high).alias("high"),
            _mask_bit_range(low, high).alias("value"),
        )
        for low, high in zip(boundaries, boundaries[1:])
    ]
    segments = fingerprints.select("fingerprint", F.inline(F.array(*segment_structs)))
    variants = (
        segments.select("low", "high", "value")
        .distinct()
        .selectExpr("low", "value", "explode(sequence(low, high - 1)) AS bit")
        .selectExpr(
            "low",
            "bit",
            "value & ~shiftleft(1L, bit) AS signature",
            "getbit(value, bit) AS is_set",
        )
    )
    # Force a sort-merge join: Spark estimates exploded rows at their input's size and would broadcast them.
    set_bit_variants = variants.filter("is_set = 1").drop("low").hint("merge")
    shared_signatures = variants.filter("is_set = 0").join(
        set_bit_variants, ["bit", "signature"]
    )
    explode_values_sql = (
        "explode(array(signature, signature | shiftleft(1L, bit))) AS value"
    )
    variant_buckets = materialize(
        shared_signatures.selectExpr(
            "low", explode_values_sql, "xxhash64('variant', bit, signature) AS bucket"
        )
    )
    variant_members = salted_join(
        segments, variant_buckets, ["low", "value"], "fingerprint"
    ).select("bucket", "fingerprint")
    return segments.selectExpr(
        "xxhash64('equal', low, value) AS bucket", "fingerprint"
    ).union(materialize(variant_members))


def _mask_bit_range(low: int, high: int) -> Column:
    mask = np.uint64((1 << high) - (1 << low)).astype(np.int64)
    return F.col("fingerprint").bitwiseAND(F.lit(int(mask)).cast("bigint"))


def _with_bucket_stats(members: DataFrame) -> DataFrame:
    """Add each bucket's ``size``, ``lowest`` fingerprint and ``varying`` bit mask, and drop singleton buckets."""
    bit_aggregates = {
        "ones": _bit_or_aggregate(F.col("fingerprint")),
        "zeros": _bit_or_aggregate(F.bitwise_not("fingerprint")),
    }
    salted = with_salted_chunks(members, "fingerprint")
    stats = with_group_aggregates(
        salted,
        ["bucket"],
        size=row_count(),
        lowest=least("fingerprint"),
        **bit_aggregates,
    )
    return stats.filter("size > 1").selectExpr(
        "bucket", "fingerprint", "size", "lowest", "ones & zeros AS varying"
    )


def _bit_or_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        value,
        F.bit_or,
        F.bit_or(value),
        lambda later, earlier: later.bitwiseOR(earlier),
    )


def _split_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets by distributing their varying bits round-robin over ``max_distance + 1`` parts.

    By the pigeonhole principle, a pair within ``max_distance`` is identical in at least one part.
    """
    varying_bits_sql = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    part_bits_sql = (
        f"filter({varying_bits_sql}, (bit, place) -> place % {max_distance + 1} = part)"
    )
    mask_sql = (
        f"aggregate({part_bits_sql}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    )
    parts = members.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    )
    return parts.selectExpr(
        f"xxhash64(bucket, part, fingerprint & {mask_sql}) AS bucket", "fingerprint"
    )


def _verify_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = batch["members"].value_lengths().to_numpy()
            for chunk in slice_by_size(bucket_sizes, _FINGERPRINTS_PER_BATCH):
                forest = _build_spanning_forest(
                    batch["members"][chunk].flatten().to_numpy(),
                    bucket_sizes[chunk],
                    max_distance,
                )
                yield pa.record_batch(list(forest), ["src", "dst"])

    buckets = members.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return map_partition_batches(
        buckets.select("members"), generate_edges, "src bigint, dst bigint"
    )


def _build_spanning_forest(
    members: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs in each bucket and link each fingerprint to its component's minimum, using union-find."""
    values, nodes = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(values))
    bucket_ends = np.repeat(sizes_to_offsets(bucket_sizes)[1:], bucket_sizes)
    left = np.arange(len(members))
    for offset in range(1, bucket_sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        matched = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        pairs = np.stack([nodes[matched], nodes[matched + offset]])
        while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
            np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    has_parent = roots != np.arange(len(values))
    return values[has_parent], values[roots[has_parent]]
