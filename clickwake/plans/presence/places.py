"""Geospatial analysis of member locations relative to stores."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.geo import (
    GEOFENCE_RADIUS_KM,
    clean_coordinate,
    is_within_geofence,
)
from clickwake.operators.hits import parse_hits
from clickwake.operators.members import (
    get_store_positions,
    with_profile,
    with_store_distance,
)
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.nearest import with_nearest_site
from clickwake.schemas import MESSAGE_ID_COLUMNS
from clickwake.scratch import materialize_with_metric
from clickwake.sources.tables import load_archive, load_lookups, load_messages


def own_store_distances(
    messages: DataFrame,
    profiles: DataFrame,
    stores: DataFrame,
    radius_km: float = GEOFENCE_RADIUS_KM,
) -> DataFrame:
    """Compute the distance to the member's assigned store and the in-store flag for each member event."""
    events = parse_tracker_events(messages, "member", optional=["position"])
    return with_store_distance(with_profile(events, profiles), stores).select(
        *MESSAGE_ID_COLUMNS,
        "userid",
        clean_coordinate(F.col("coordinate")).alias("coordinate"),
        "storeid",
        "km",
        is_within_geofence(F.col("km"), radius_km).cast("int").alias("isornot"),
    )


def hits_by_nearest_store(
    archive: DataFrame,
    profiles: DataFrame,
    stores: DataFrame,
    radius_km: float = GEOFENCE_RADIUS_KM,
) -> DataFrame:
    """Count each member's geolocated hits by nearest store, and flag whether it is their assigned store."""
    positions = parse_hits(archive, "member", "position").groupBy("userid", "position")
    matched = with_nearest_site(
        positions.agg(F.count("*").alias("hits")),
        get_store_positions(stores),
        "storeid",
    )
    totals = matched.groupBy("userid", "storeid").agg(
        F.sum("hits").alias("hits"),
        F.sum(
            F.when(is_within_geofence(F.col("km"), radius_km), F.col("hits")).otherwise(
                0
            )
        ).alias("hits_inside"),
        F.min("km").alias("min_km"),
    )
    assigned_stores = profiles.select("userid", "storeid", F.lit(True).alias("is_own"))
    return totals.join(assigned_stores, ["userid", "storeid"], "left").fillna(
        False, ["is_own"]
    )


def cluster_member_locations(
    archive: DataFrame, num_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster members' distinct positions with k-means, treating degrees as planar coordinates.

    Returns one row per non-empty cluster, numbered from south to north.
    """
    points = (
        parse_hits(archive, "member", "position")
        .select("userid", "position.*")
        .distinct()
    )
    points, num_points = materialize_with_metric(
        points.select("lat", "lng"), F.count("*")
    )
    centres = [[0.0, 0.0]]
    if num_points:
        kmeans = KMeans(k=num_clusters, seed=seed, initSteps=3, tol=1e-2)
        model = kmeans.fit(
            points.select(array_to_vector(F.array("lat", "lng")).alias("features"))
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]

    nearest_centre = F.array_min(F.transform(F.lit(centres), _distance_sort_key))
    counts = (
        points.withColumn("centre", nearest_centre)
        .groupBy("centre.latitude", "centre.longitude")
        .count()
    )
    # There are at most num_clusters rows, so it is safe to collect them into one array for numbering.
    ordered = counts.agg(
        F.sort_array(F.collect_list(F.struct("latitude", "longitude", "count"))).alias(
            "areas"
        )
    )
    return ordered.selectExpr("posexplode(areas) AS (index, area)").selectExpr(
        "index + 1 AS area_no",
        "area.latitude",
        "area.longitude",
        "area.count AS points",
    )


def _distance_sort_key(centre: Column) -> Column:
    """Return a struct that sorts cluster centres by squared distance from the row's point, then by coordinates."""
    delta_lat = F.col("lat") - centre[0]
    delta_lng = F.col("lng") - centre[1]
    return F.struct(
        delta_lat * delta_lat + delta_lng * delta_lng,
        centre[0].alias("latitude"),
        centre[1].alias("longitude"),
    )


def member_store_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member event's cleaned coordinate, distance to the assigned store and in-store flag."""
    return own_store_distances(
        load_messages(spark, data_dir), *load_lookups(spark, data_dir)
    )


def nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's geolocated hits by nearest store, for comparison with their assigned store."""
    return hits_by_nearest_store(
        load_archive(spark, data_dir), *load_lookups(spark, data_dir)
    )


def learn_member_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster member positions into at most 20 hotspots, for comparison with store locations."""
    return cluster_member_locations(load_archive(spark, data_dir))
