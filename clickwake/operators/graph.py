"""Graph algorithms implemented as iterative joins over an edge table with ``src`` and ``dst`` columns.

Intermediate results are materialized to shared storage, which keeps query plans short and limits the
cost of a lost executor to its running tasks. There is no iteration limit: each algorithm runs to convergence.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.operators.running import with_salted_chunks, least, with_group_aggregates
from clickwake.scratch import materialize, materialize_with_metric, temporary_tables

_LEVELS_PER_UNION = 32
_LINKS_PER_PIECE = 10_000
_EDGE_SALT_SQL = "pmod(xxhash64(dst), pieces) AS piece"
_ALL_SALTS_SQL = "explode(sequence(0L, pieces - 1)) AS piece"
_ITERATIONS_PER_CHECK = 6
_TELEPORT_NODE = ""


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to a smaller node to its ``component``, identified by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and a chain converges in a number
    of steps that is logarithmic in its length.
    """
    with temporary_tables(edges.sparkSession) as retain:
        oriented_edges = edges.select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        )
        links, num_changes = materialize_with_metric(
            oriented_edges.filter("src != dst").distinct(), F.count("*")
        )
        while num_changes:
            links, large_star_changes = materialize_with_metric(
                _large_star(links), F.count_if("moved")
            )
            links, small_star_changes = materialize_with_metric(
                _small_star(links), F.count_if("moved")
            )
            num_changes = large_star_changes + small_star_changes
        return retain(links.selectExpr("src AS node", "dst AS component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(links)).filter(
        "dst > src"
    )
    return _deduplicate_edges(
        larger_neighbours.selectExpr(
            "dst AS src", "least(src, low) AS dst", "low < src AS moved"
        )
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = _with_min_neighbour(links.select("src", "dst"))
    return _deduplicate_edges(
        smaller_neighbours.selectExpr(
            "if(dst = low, src, dst) AS src", "low AS dst", "dst != low AS moved"
        )
    )


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return with_group_aggregates(
        with_salted_chunks(links, "dst"), ["src"], low=least("dst")
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return links.groupBy("src", "dst").agg(F.bool_or("moved").alias("moved"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over undirected edges from ``sources`` (one column, ``node``).

    Returns each reachable ``node``, its distance in ``hops`` and the smallest ``source`` at that distance.
    Edges are partitioned once, with high-degree nodes salted to limit skew; after that, only the
    frontier is shuffled.
    """
    with temporary_tables(edges.sparkSession) as retain:
        links = materialize(_symmetrize_edges(edges.distinct()))
        hubs, hub_count = materialize_with_metric(
            links.groupBy("src")
            .agg(_salt_bucket_count(F.count("*")))
            .filter("pieces > 1"),
            F.count("*"),
        )

        def with_bucket_count(df: DataFrame) -> DataFrame:
            if not hub_count:
                return df.withColumn("pieces", F.lit(1))
            return df.join(hubs, "src", "left").fillna(1, ["pieces"])

        with _cache_partitioned_edges(
            with_bucket_count(links).selectExpr("src", "dst", _EDGE_SALT_SQL)
        ) as cached_edges:

            def get_neighbours(frontier: DataFrame) -> DataFrame:
                src_nodes = with_bucket_count(frontier.withColumnRenamed("node", "src"))
                frontier_edges = cached_edges.join(
                    src_nodes.selectExpr("src", "source", _ALL_SALTS_SQL),
                    ["src", "piece"],
                )
                return frontier_edges.selectExpr("dst AS node", "source")

            return retain(_breadth_first_search(sources, get_neighbours))


def _breadth_first_search(
    sources: DataFrame, get_neighbours: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    frontier = materialize(
        sources.distinct().selectExpr("node", "node AS source", "0 AS hops")
    )
    visited = previous_frontier = frontier
    for hops in count(1):
        # In an undirected graph, any neighbour that was already visited is in one of the last two levels.
        candidates = (
            get_neighbours(frontier)
            .withColumn("hops", F.lit(hops))
            .union(frontier)
            .union(previous_frontier)
        )
        nearest = candidates.groupBy("node").agg(
            F.min("source").alias("source"), F.min("hops").alias("hops")
        )
        previous_frontier = frontier
        frontier, frontier_size = materialize_with_metric(
            nearest.filter(F.col("hops") == hops), F.count("*")
        )
        if not frontier_size:
            return visited
        visited = visited.union(frontier)
        if hops % _LEVELS_PER_UNION == 0:
            visited = materialize(visited)


def _salt_bucket_count(links: Column) -> Column:
    """Return the number of salt buckets (``pieces``) for a node whose edge count is ``links``."""
    return (F.floor(links / _LINKS_PER_PIECE) + 1).alias("pieces")


@contextmanager
def _cache_partitioned_edges(links: DataFrame) -> Iterator[DataFrame]:
    """Cache materialized edges, partitioned and sorted by ``src`` and ``piece`` so joins do not reshuffle them."""
    cached_edges = (
        links.repartition("src", "piece").sortWithinPartitions("src", "piece").persist()
    )
    try:
        yield cached_edges
    finally:
        cached_edges.unpersist()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight`` column.

    Nodes must be non-empty strings. Scores sum to 1, and each has a relative error of at most
    ``tolerance``. During iteration, ranks are scaled so that every node receives ``1 - damping`` from
    teleportation. If no rank changes by more than a given fraction of that amount, the same fraction
    bounds each rank's relative error; normalizing the ranks to sum to 1 at most doubles the error.
    """
    convergence_threshold = (1 - damping) * tolerance / (2 + tolerance)
    max_delta_expr = F.max(
        F.when(F.col("node") != _TELEPORT_NODE, F.abs(F.col("rank") - F.col("before")))
    )
    with temporary_tables(edges.sparkSession) as retain:
        transition_edges = _build_transition_edges(edges)
        ranks = transition_edges.filter("pieces IS NOT NULL").selectExpr(
            "src AS node", "1D AS rank", "pieces"
        )
        with _cache_partitioned_edges(transition_edges) as links:
            while True:
                for _ in range(_ITERATIONS_PER_CHECK):
                    ranks = _page_rank_step(ranks, links, damping)
                ranks, max_delta = materialize_with_metric(ranks, max_delta_expr)
                if (max_delta or 0) <= convergence_threshold:
                    break
        ranks = ranks.filter(F.col("node") != _TELEPORT_NODE)
        return retain(
            ranks.select(
                "node",
                (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("score"),
            )
        )


def _build_transition_edges(edges: DataFrame) -> DataFrame:
    """Build the PageRank transition edges, each with its transition probability in ``share``.

    Dangling nodes link to a virtual teleport node that links to every node, so an iteration needs no
    global sum and several iterations fit in one query plan. Edges of high-degree nodes are salted.
    Every node also has a zero-weight self-loop, which keeps it in the result and carries its salt
    bucket count (``pieces``).
    """
    endpoints = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
    nodes, node_count = materialize_with_metric(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("outflow"), _salt_bucket_count(F.count("weight"))
        ),
        F.count("*"),
    )
    node = F.col("node")
    teleport_id = F.lit(_TELEPORT_NODE)
    teleport_bucket_count = F.lit(node_count // _LINKS_PER_PIECE + 1)
    teleport_node = edges.sparkSession.range(1).select(
        teleport_id.alias("node"), teleport_bucket_count.alias("pieces")
    )

    normalized_edges = edges.join(
        nodes.withColumnRenamed("node", "src"), "src"
    ).selectExpr("src", "dst", "weight / outflow AS share", _EDGE_SALT_SQL)
    dangling_edges = nodes.filter("outflow IS NULL").select(
        node, teleport_id, F.lit(1.0), F.lit(0)
    )
    teleport_edges = nodes.select(
        teleport_id,
        node,
        F.lit(1 / max(node_count, 1)),
        F.pmod(F.xxhash64(node), teleport_bucket_count),
    )
    self_loops = teleport_node.union(nodes.select("node", "pieces")).selectExpr(
        "node AS src", "node AS dst", "0D AS share", "0 AS piece", "pieces"
    )
    return materialize(
        normalized_edges.union(dangling_edges)
        .union(teleport_edges)
        .unionByName(self_loops, allowMissingColumns=True)
    )


def _page_rank_step(ranks: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    salted_ranks = ranks.selectExpr("node AS src", "rank", _ALL_SALTS_SQL)
    contributions_by_node = links.join(salted_ranks, ["src", "piece"]).groupBy(
        F.col("dst").alias("node")
    )
    return contributions_by_node.agg(
        (1 - damping + damping * F.expr("sum(rank * share)")).alias("rank"),
        F.expr("max(if(src = dst, rank, NULL)) AS before"),
        F.expr("max(pieces) AS pieces"),
    )
