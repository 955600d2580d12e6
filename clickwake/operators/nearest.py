"""Exact geospatial nearest-neighbour join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.geo import EARTH_RADIUS_KM, distance_km
from clickwake.operators.running import with_salted_chunks, least, with_group_aggregates
from clickwake.scratch import materialize

# Grid cell sizes in degrees, from one cell for the whole globe down to about 3 km. They are powers
# of two so that cells nest exactly in floating-point arithmetic.
_CELL_DEGREES = (512.0, 16.0, 0.5, 0.03125)
_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def with_nearest_site(
    points_df: DataFrame, sites_df: DataFrame, site_id_col: str
) -> DataFrame:
    """Add the nearest site's ``site_id_col`` and distance ``km`` to each point, with no distance limit.

    Both inputs need a ``position`` column, and the rows of ``points_df`` must be distinct. Ties are
    broken by the smallest id. Points are indexed in a hierarchical grid, where each occupied cell keeps
    only those of its parent's candidate sites that can be nearest to some point in it. A point is compared
    only with the few candidates of its finest cell, so neither input has to be small. Only the coarsest
    cells, of which there are fewer than 300, are joined with every site.
    """
    points_df = materialize(
        points_df.withColumn("_cell", _grid_cell(F.col("position"), _CELL_DEGREES[-1]))
    )
    occupied_cells_df = materialize(points_df.select("_cell").distinct())

    site_position = F.col("position").alias("_site")
    candidates_df = sites_df.select(
        site_id_col,
        site_position,
        _grid_cell(site_position, _CELL_DEGREES[0]).alias("_cell"),
    )
    for parent_degrees, cell_degrees in zip(_CELL_DEGREES, _CELL_DEGREES[1:]):
        cells_df = occupied_cells_df.select(
            _grid_cell(F.col("_cell"), cell_degrees).alias("_cell")
        ).distinct()
        cells_df = cells_df.withColumn(
            "_parent", _grid_cell(F.col("_cell"), parent_degrees)
        )
        parent_candidates_df = cells_df.join(
            candidates_df.withColumnRenamed("_cell", "_parent"), "_parent"
        )
        candidates_df = materialize(
            _prune_candidate_sites(parent_candidates_df, site_id_col, cell_degrees)
        )

    point_columns = [name for name in points_df.columns if name != "_cell"]
    distance_and_id = F.struct(
        distance_km(F.col("position"), F.col("_site")).alias("km"), site_id_col
    )
    nearest_df = (
        points_df.join(candidates_df, "_cell")
        .groupBy(*point_columns)
        .agg(F.min(distance_and_id).alias("_nearest"))
    )
    return nearest_df.select(*point_columns, "_nearest.*")


def _grid_cell(position: Column, cell_degrees: float) -> Column:
    """Return the grid cell that contains a position, identified by its centre coordinates."""
    lat = (F.floor((position["lat"] + 90) / cell_degrees) + 0.5) * cell_degrees - 90
    lng = (F.floor((position["lng"] + 180) / cell_degrees) + 0.5) * cell_degrees - 180
    return F.struct(lat.alias("lat"), lng.alias("lng"))


def _prune_candidate_sites(
    candidates_df: DataFrame, site_id_col: str, cell_degrees: float
) -> DataFrame:
    """Drop sites that are further from every point in a cell than the site nearest to its centre.

    No point is further from the centre than half the diagonal, so by the triangle inequality a site
    whose distance to the centre exceeds the minimum by more than the diagonal is never the nearest.
    """
    diagonal_km = math.sqrt(2) * cell_degrees * _KM_PER_DEGREE * 1.001
    distances_df = candidates_df.withColumn(
        "_km", distance_km(F.col("_cell"), F.col("_site"))
    )
    with_min_distance_df = with_group_aggregates(
        with_salted_chunks(distances_df, site_id_col), ["_cell"], _best=least("_km")
    )
    return with_min_distance_df.filter(
        F.col("_km") <= F.col("_best") + diagonal_km
    ).select("_cell", site_id_col, "_site")
