"""The exact nearest-station join on the sphere, for any number of places and stations.

No plan forms the pairs of places and stations. The station list is measured first:

* A list within ``SearchLimits`` is indexed once and broadcast. Places are then matched where
  they lie, without a shuffle.
* A larger list, or one that differs from day to day, is cut into tiles of about equal population
  (see ``tiles``). Each place is shuffled to the few tiles that could hold its answer.

Both give the same rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    posexplode_outer,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType, DateType, DoubleType, StructField, StructType

from nearsky.functions.geo import unit_vector, valid_point
from nearsky.kernels import kdtree, matching
from nearsky.kernels.matching import LAYER, POINT_POSITION, STATION_POSITION
from nearsky.kernels.sphere import EARTH_RADIUS_MILES
from nearsky.operators import tiles
from nearsky.operators.joins import size_in_bytes
from nearsky.operators.tiles import Matcher, SearchRequest, SearchLimits


def usable_stations(stations: DataFrame) -> DataFrame:
    """The station rows that have a name and a valid point."""
    return stations.filter(col("station").isNotNull() & valid_point())


def join_nearest_station(
    points: DataFrame, stations: DataFrame, how: str = "inner", **options
) -> DataFrame:
    """Join each point to its nearest station. ``options`` are those of ``StationSearch``."""
    return StationSearch(stations, **options).join(points, how).drop("station_rank")


def thin_stations(stations: DataFrame, miles: float) -> DataFrame:
    """Keep so few usable rows that each dropped one still has a kept one within ``miles``.

    The area of the globe bounds the result, however long the list is.
    """
    cube_edge = miles / EARTH_RADIUS_MILES / 2
    cube = [
        floor(axis / cube_edge)
        for axis in unit_vector(col("latitude"), col("longitude"))
    ]
    kept = F.min(struct("station", "latitude", "longitude")).alias("kept")
    return usable_stations(stations).groupBy(*cube).agg(kept).select("kept.*")


class StationSearch:
    """A station list, prepared once so that any number of point tables can be joined to it.

    A name listed at several points counts once, at the point nearest the place. Ties go to the
    lowest name, then latitude, then longitude. There is no distance limit.

    Args:
        stations: ``station``, ``latitude``, ``longitude`` and any readings to carry to the points.
            They are measured before they are used, so materialize them if they are costly.
        count: How many different names to find for each point.
        within: A date or integer column of both sides. A point then only matches rows with its own value.
        slack: Accept a station up to this many times as far as the nearest, in return for less work.
        limits: The sizes at which the plan changes.
    """

    def __init__(
        self,
        stations: DataFrame,
        count: int = 1,
        within: str | None = None,
        slack: float = 1.0,
        limits: SearchLimits = SearchLimits(),
    ):
        if count < 1 or slack < 1:
            raise ValueError("count and slack must be at least 1")
        self._layer = _layer_number(stations, within)

        readings = [
            name
            for name in stations.columns
            if name not in ("station", "latitude", "longitude", within)
        ]
        usable = usable_stations(stations).filter(self._layer.isNotNull())
        position = map(
            Column.alias, [*_coordinate_columns(), self._layer], STATION_POSITION
        )
        sites = usable.select("station", *position, *readings)
        match = StructType(
            [StructField("distance", DoubleType()), *sites.drop(LAYER).schema]
        )
        request = SearchRequest(count, slack, limits, ArrayType(match.toNullable()))

        if within:
            self._match = tiles.build_layer_matcher(
                sites, request
            ) or tiles.build_spatial_matcher(sites, request)
        elif size_in_bytes(sites) <= limits.broadcast_bytes:
            self._match = _build_broadcast_matcher(sites, request)
        else:
            self._match = tiles.build_spatial_matcher(sites, request)

    def join(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """One row per point and station found; a ``left`` join also keeps the points that found none.

        ``points`` needs ``latitude`` and ``longitude``. It gains ``station_rank`` (from 1),
        ``distance`` in miles, ``station``, ``station_latitude``, ``station_longitude`` and the readings.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
        matched = self.with_matches(points)
        # Before an inner explode Spark tests for empty arrays, and it would run the search again to do so.
        rows = matched.select(
            *points.columns, posexplode_outer("matches").alias("_index", "_match")
        )
        if how == "inner":
            rows = rows.dropna(subset="_index")
        return rows.select(
            *points.columns, (col("_index") + 1).alias("station_rank"), "_match.*"
        )

    def with_matches(self, points: DataFrame) -> DataFrame:
        """Add ``matches`` to every point: an array of its stations, nearest first."""
        latitude, longitude = _coordinate_columns()
        searchable = valid_point() & self._layer.isNotNull()
        position = [
            when(searchable, latitude),
            when(searchable, longitude),
            coalesce(self._layer, lit(0)),
        ]
        return self._match(
            points.withColumns(dict(zip(POINT_POSITION, position)))
        ).drop(*POINT_POSITION)


def _coordinate_columns() -> list[Column]:
    return [col("latitude").cast("double"), col("longitude").cast("double")]


def _layer_number(stations: DataFrame, within: str | None) -> Column:
    if within is None:
        return lit(0)
    return (
        unix_date(within)
        if stations.schema[within].dataType == DateType()
        else col(within).cast("int")
    )


def _build_broadcast_matcher(sites: DataFrame, request: SearchRequest) -> Matcher:
    count, slack, _, match_type = request
    table = sites.toArrow().combine_chunks()
    # A plain tuple can be unpickled on executors that do not have this package.
    shared = sites.sparkSession.sparkContext.broadcast(
        (table, tuple(matching.index(table, count) or ()))
    )

    @arrow_udf(match_type)
    def nearest_stations(
        latitude: pa.Array, longitude: pa.Array, layer: pa.Array
    ) -> pa.Array:
        stations, arrays = shared.value
        tree = kdtree.Tree(*arrays) if arrays else None
        found = matching.find_nearest(
            tree, matching.points_from_columns(latitude, longitude, layer), count, slack
        )
        return matching.build_match_lists(stations, *found)

    return lambda points: points.withColumn(
        "matches", nearest_stations(*POINT_POSITION)
    )
