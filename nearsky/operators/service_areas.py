"""Compute each station's service area as a spherical Voronoi cell."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from nearsky.functions.formatting import decimal_text
from nearsky.functions.geo import canonical_longitude, great_circle
from nearsky.kernels import polygons
from nearsky.kernels.sphere import vectors_to_lat_lon, unit_vectors
from nearsky.operators.nearest import SearchLimits, StationSearch, usable_stations
from nearsky.workspace import materialize

_NEIGHBOURS_PER_SEARCH = 16
_TOLERANCE_MILES = 1e-6
_OUTLINE_DECIMALS = 9
_SITE_COLUMNS = ["owner", "site_latitude", "site_longitude"]


def compute_service_areas(
    stations: DataFrame, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return one row per distinct station position with its Voronoi polygon.

    Each cell is first computed from its nearest neighbours only. Cells are convex, so a cell is exact
    once none of its vertices is closer to another site. Cells that fail this check are recomputed with
    the closer sites added as neighbours. Only cells at the edge of the network need many iterations.

    Returns:
        ``station`` (the lowest name at the position), ``latitude``, ``longitude``, ``area_sq_miles``,
        ``corner_count`` and ``outline``: a counter-clockwise WKT polygon with great-circle edges. If
        there is only one site, its cell covers the whole globe and its outline is null.
    """
    latitude, longitude = (
        F.round(name, _OUTLINE_DECIMALS) for name in ("latitude", "longitude")
    )
    position = [
        latitude.alias("latitude"),
        canonical_longitude(latitude, longitude).alias("longitude"),
    ]
    sites = materialize(
        usable_stations(stations)
        .groupBy(*position)
        .agg(F.min("station").alias("owner"))
    )
    # Two positions of the same station can be neighbours, so give each position a unique name for the search.
    named_sites = sites.select(
        concat_ws(" ", "latitude", "longitude").alias("station"),
        "latitude",
        "longitude",
    )

    search = StationSearch(named_sites, count=_NEIGHBOURS_PER_SEARCH, limits=limits)
    neighbours = transform(F.slice("matches", 2, _NEIGHBOURS_PER_SEARCH), _position_of)
    pending_cells = (
        search.with_matches(sites)
        .select("owner", "latitude", "longitude", neighbours)
        .toDF(*_SITE_COLUMNS, "rivals")
    )

    converged_cells = []
    while not converged_cells or not pending_cells.isEmpty():
        checked_cells = materialize(
            _with_missing_neighbours(_compute_voronoi_cells(pending_cells), search)
        )
        converged_cells.append(checked_cells.filter(size("intruders") == 0))
        expanded_neighbours = concat("rivals", "intruders").alias("rivals")
        pending_cells = checked_cells.filter(size("intruders") > 0).select(
            *_SITE_COLUMNS, expanded_neighbours
        )

    return reduce(DataFrame.unionByName, converged_cells).select(
        col("owner").alias("station"),
        col("site_latitude").alias("latitude"),
        col("site_longitude").alias("longitude"),
        col("area").alias("area_sq_miles"),
        size("corners").alias("corner_count"),
        _well_known_text(col("corners")).alias("outline"),
    )


def _position_of(match: Column) -> Column:
    return struct(
        match["station_latitude"].alias("latitude"),
        match["station_longitude"].alias("longitude"),
    )


def _compute_voronoi_cells(cells: DataFrame) -> DataFrame:
    @arrow_udf(
        "corners array<struct<latitude: double, longitude: double>>, area double"
    )
    def compute_cells(
        latitude: pa.Array, longitude: pa.Array, neighbours: pa.Array
    ) -> pa.Array:
        flat_neighbours = neighbours.flatten()
        vertices, vertex_counts, areas = polygons.voronoi_cells(
            unit_vectors(latitude.to_numpy(), longitude.to_numpy()),
            unit_vectors(
                flat_neighbours.field("latitude").to_numpy(),
                flat_neighbours.field("longitude").to_numpy(),
            ),
            neighbours.value_lengths().to_numpy(),
        )
        positions = pa.StructArray.from_arrays(
            vectors_to_lat_lon(vertices), ["latitude", "longitude"]
        )
        outlines = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(vertex_counts)).astype(np.int32), positions
        )
        return pa.StructArray.from_arrays([outlines, areas], ["corners", "area"])

    with_geometry = cells.withColumn(
        "cell", compute_cells("site_latitude", "site_longitude", "rivals")
    )
    return with_geometry.select(*cells.columns, "cell.*")


def _with_missing_neighbours(cells: DataFrame, search: StationSearch) -> DataFrame:
    """Add ``intruders``: sites closer to a cell vertex than the cell's own site, excluding known neighbours."""
    vertices = cells.select(
        "*", posexplode_outer("corners").alias("corner_no", "corner")
    )
    # Attach the cell struct to the first vertex only, to avoid duplicating it on every row.
    cell = when(coalesce("corner_no", lit(0)) == 0, struct("rivals", "corners", "area"))
    vertex_matches = search.with_matches(
        vertices.select(*_SITE_COLUMNS, cell.alias("cell"), "corner.*")
    )

    own_distance = great_circle(
        *map(col, ("latitude", "longitude", "site_latitude", "site_longitude"))
    )
    closer_matches = F.filter(
        "matches",
        lambda match: match["distance"] < col("own_distance") - _TOLERANCE_MILES,
    )
    checked_cells = (
        vertex_matches.withColumn("own_distance", own_distance)
        .groupBy(_SITE_COLUMNS)
        .agg(
            any_value("cell", True).alias("cell"),
            collect_list(transform(closer_matches, _position_of)).alias("found"),
        )
    )
    # Exclude the cell's own site: rounding error can make it appear as a closer match for a distant vertex.
    own_site = struct(
        col("site_latitude").alias("latitude"), col("site_longitude").alias("longitude")
    )
    known_sites = concat("cell.rivals", array(own_site))
    return checked_cells.select(
        *_SITE_COLUMNS,
        "cell.*",
        array_except(flatten("found"), known_sites).alias("intruders"),
    )


def _well_known_text(vertices: Column) -> Column:
    def format_degrees(value: Column) -> Column:
        return decimal_text(F.round(value, _OUTLINE_DECIMALS))

    closed_ring = concat(vertices, F.slice(vertices, 1, 1))
    coordinates = transform(
        closed_ring,
        lambda vertex: concat_ws(
            " ", format_degrees(vertex.longitude), format_degrees(vertex.latitude)
        ),
    )
    return when(
        size(vertices) > 0,
        concat(lit("POLYGON (("), array_join(coordinates, ", "), lit("))")),
    )
