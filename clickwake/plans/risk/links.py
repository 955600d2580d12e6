"""Graph analysis of the devices, members and IP addresses linked by hits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.identities import identifying_device, member_id
from clickwake.functions.scalars import non_empty
from clickwake.operators.graph import connected_components, find_nearest_sources
from clickwake.operators.running import (
    with_salted_chunks,
    least,
    row_count,
    total,
    with_group_aggregates,
)
from clickwake.scratch import materialize
from clickwake.sources.tables import load_archive, load_table


def member_clusters(archive: DataFrame) -> DataFrame:
    """Cluster members transitively connected by shared devices, using the smallest member id as the cluster id."""
    member_devices = archive.select(
        member_id(F.col("userid")).alias("userid"),
        identifying_device(F.col("guid")).alias("device"),
    )
    member_devices = materialize(member_devices.filter("userid IS NOT NULL").distinct())

    # Represent each device by its smallest member id (its owner). This links the device's members
    # with one edge each, and needs no edges for the many devices that have a single member.
    salted_pairs = with_salted_chunks(
        member_devices.filter("device IS NOT NULL"), "userid"
    )
    with_owner = materialize(
        with_group_aggregates(salted_pairs, ["device"], owner=least("userid"))
    )
    components = connected_components(
        with_owner.selectExpr("userid AS src", "owner AS dst")
    )

    owned_devices = with_owner.filter("userid = owner").selectExpr(
        "userid", "1 AS owns"
    )
    members = (
        owned_devices.union(member_devices.selectExpr("userid", "0"))
        .groupBy("userid")
        .agg(F.sum("owns").alias("owns"))
    )
    members = members.join(
        components.withColumnRenamed("node", "userid"), "userid", "left"
    )
    members = materialize(
        members.select(
            "userid", "owns", F.coalesce("component", "userid").alias("cluster_id")
        )
    )
    members = with_salted_chunks(members, "userid")
    clusters = with_group_aggregates(
        members, ["cluster_id"], members=row_count(), devices=total("owns")
    )
    return clusters.select("userid", "cluster_id", "members", "devices")


def compute_hops_from_abusive_ips(archive: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the nearest abusive IP and the hop count to it for each reachable IP, device and member."""
    device_node = _make_node_id("device", identifying_device(F.col("guid")))
    neighbour_nodes = F.array(
        _make_node_id("ip", non_empty(F.col("ip"))),
        _make_node_id("member", member_id(F.col("userid"))),
    )
    edges = archive.select(
        device_node.alias("src"), F.explode(neighbour_nodes).alias("dst")
    )
    source_nodes = verdicts.filter("abusive = 1").select(
        _make_node_id("ip", F.col("ip")).alias("node")
    )
    reachable_nodes = find_nearest_sources(edges.dropna(), source_nodes)
    return reachable_nodes.select(
        F.substring_index("node", ":", 1).alias("kind"),
        _strip_node_prefix("node").alias("id"),
        "hops",
        _strip_node_prefix("source").alias("source_ip"),
    )


def _make_node_id(node_type: str, identifier: Column) -> Column:
    """Prefix an id with its node type so that identical member and device ids do not collide."""
    return F.concat(F.lit(f"{node_type}:"), identifier)


def _strip_node_prefix(node_col: str) -> Column:
    return F.split(node_col, ":", 2)[1]


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster member accounts by shared devices to reveal households and account farms."""
    return member_clusters(load_archive(spark, data_dir))


def abuse_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every IP, device and member connected to an abusive IP, with its distance in hops."""
    return compute_hops_from_abusive_ips(
        load_archive(spark, data_dir), load_table(spark, data_dir, "ip_verdicts")
    )
