"""Station network coverage: distances, catchments, backup stations and site selection."""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from nearsky.functions.geo import (
    arc_length,
    canonical_longitude,
    great_circle,
    haversine,
    unit_vector,
    valid_point,
)
from nearsky.kernels.sphere import vectors_to_lat_lon
from nearsky.operators import joins
from nearsky.operators.clustering import k_means, nearest_centre
from nearsky.operators.joins import join_lookup
from nearsky.operators.nearest import (
    StationSearch,
    join_nearest_station,
    usable_stations,
)
from nearsky.operators.places import PLACE_POINT
from nearsky.operators.ranking import (
    median_of_numbered,
    number_within_groups,
    top_per_group,
)
from nearsky.operators.sampling import sample_exact
from nearsky.workspace import materialize, stage

_MATRIX_BLOCK_ROWS = 2_000
_SAMPLE_ROW_BYTES = 32
_MAX_DOUBLINGS = 64
_PICKS_PER_CHECKPOINT = 10


class BoundingBox(NamedTuple):
    """A latitude and longitude range with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def holds_point(self) -> Column:
        return col("latitude").between(self.south, self.north) & col(
            "longitude"
        ).between(self.west, self.east)


CONTINENT = BoundingBox(south=-44, north=-10, west=113, east=154)


def distance_matrix(
    places: DataFrame, stations: DataFrame, size: int, seed: int
) -> DataFrame:
    """Compute the ``distance`` from each valid place in a sample of ``size`` to each usable station row.

    The partition count is based on the number of output pairs. A small enough sample is broadcast;
    otherwise both sides are split into blocks, with as many partitions as block pairs.
    The nearest-station search does not use this matrix.
    """
    coord_cols = [
        "place_latitude",
        "place_longitude",
        "station_latitude",
        "station_longitude",
    ]
    sample = (
        sample_exact(places.select(PLACE_POINT), size, seed)
        .filter(valid_point())
        .toDF("place_id", *coord_cols[:2])
    )
    sites = (
        usable_stations(stations)
        .select("station", "latitude", "longitude")
        .toDF("station", *coord_cols[2:])
    )
    if size * _SAMPLE_ROW_BYTES <= joins.BROADCAST_BYTES:
        num_partitions = math.ceil(size * sites.count() / _MATRIX_BLOCK_ROWS**2)
        pairs = (
            sites.repartition(num_partitions) if num_partitions > 1 else sites
        ).crossJoin(broadcast(sample))
    else:
        pairs = _block_cross_join(materialize(sample), sites)
    return pairs.select(
        *sample.columns,
        *sites.columns,
        great_circle(*map(col, coord_cols)).alias("distance"),
    )


def _block_cross_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    row_blocks, col_blocks = (
        max(1, math.ceil(df.count() / _MATRIX_BLOCK_ROWS)) for df in (left_df, right_df)
    )

    def replicate_blocks(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        block_id = pmod(xxhash64(*df.columns), lit(num_blocks)).cast("int")
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        return df.withColumns(
            {block_col: block_id, replica_col: replica_id}
        ).repartition(row_blocks * col_blocks, "row", "column")

    left = replicate_blocks(left_df, "row", row_blocks, "column", col_blocks)
    right = replicate_blocks(right_df, "column", col_blocks, "row", row_blocks)
    return left.join(right.hint("shuffle_hash"), ["row", "column"])


def get_station_points(stations: DataFrame) -> DataFrame:
    """Return one usable point per station name, choosing the lowest latitude, then longitude."""
    min_point = F.min(struct("latitude", "longitude")).alias("point")
    return (
        usable_stations(stations)
        .groupBy("station")
        .agg(min_point)
        .select("station", "point.*")
    )


def diff_station_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the usable points added or removed per station name between two versions of the station list.

    ``change_kind`` is ``opened`` or ``closed`` for each point of a station present in only one version.
    A station with exactly one removed and one added point yields a single ``moved`` row with
    ``miles_moved``. All other changes are reported as ``point_removed`` or ``point_added``.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    point = struct(
        latitude, canonical_longitude(latitude, longitude).alias("longitude")
    ).alias("point")
    before, after = (
        usable_stations(snapshot).select("station", point) for snapshot in (old, new)
    )
    combined = before.withColumn("is_new", lit(False)).union(
        after.withColumn("is_new", lit(True))
    )
    points = combined.groupBy("station", "point").agg(
        when(~bool_or("is_new"), col("point")).alias("lost"),
        when(bool_and("is_new"), col("point")).alias("gained"),
    )
    num_removed = F.count("lost")
    num_added = F.count("gained")
    total = F.count("*")
    has_moved = (num_removed == 1) & (num_added == 1)
    station_changes = points.groupBy("station").agg(
        when(num_added == total, "opened")
        .when(num_removed == total, "closed")
        .when(has_moved, "moved")
        .alias("kind"),
        when(has_moved, F.max("gained")).alias("moved_to"),
    )
    is_change_row = col("lost").isNotNull() | (
        col("gained").isNotNull() & col("moved_to").isNull()
    )
    changes = join_lookup(points, station_changes, ["station"]).filter(is_change_row)
    sides = {"old": col("lost"), "new": coalesce("gained", "moved_to")}
    coord_cols = {
        f"{side}_{axis}": sides[side][axis]
        for side in sides
        for axis in ("latitude", "longitude")
    }
    kind = coalesce(
        "kind", when(col("lost").isNull(), "point_added").otherwise("point_removed")
    )
    miles = great_circle(*map(col, coord_cols)).alias("miles_moved")
    return changes.withColumns(coord_cols).select(
        "station", kind.alias("change_kind"), *coord_cols, miles
    )


def find_nearest_neighbours(stations: DataFrame) -> DataFrame:
    """Return each station's nearest ``neighbour`` and its ``distance``, or nulls if there is no other station."""
    points = usable_stations(stations).withColumnRenamed("station", "origin")
    # Fetch the two nearest station names, since at most one of them is a self-match.
    pairs = StationSearch(stations, count=2).join(points)
    candidate = when(
        col("station") != col("origin"),
        struct("distance", col("station").alias("neighbour")),
    )
    nearest = pairs.groupBy("origin").agg(F.min(candidate).alias("other"))
    return nearest.select(
        col("origin").alias("station"), "other.neighbour", "other.distance"
    )


def find_backup_regions(edges: DataFrame) -> DataFrame:
    """Return each station's connected component in the neighbour graph as ``region_name`` and ``region_size``.

    ``edges`` is the output of ``find_nearest_neighbours``. Distances never increase along a path of
    nearest neighbours, so every path ends in a mutual pair, which identifies the region. That pair
    is found by pointer jumping, which halves every path with each self-join.
    """

    def join_next_hop(df: DataFrame) -> DataFrame:
        return join_lookup(
            df, df.toDF("target", "next_target", "next_arrived"), ["target"]
        )

    target = coalesce("neighbour", "station").alias("target")
    pointers = materialize(edges.select("station", target, lit(False).alias("arrived")))
    is_mutual = col("next_target") == col("station")
    root_or_target = when(is_mutual, least("station", "target")).otherwise(
        col("target")
    )
    next_pointers = join_next_hop(pointers).select("station", root_or_target, is_mutual)

    for _ in range(_MAX_DOUBLINGS):
        # Stage rather than checkpoint: a checkpoint retains Spark's size estimate, which every self-join squares.
        pointers = stage(next_pointers.toDF(*pointers.columns), "regions")
        if pointers.filter(~col("arrived")).isEmpty():
            name = F.min("station").alias("region_name")
            size = F.count("*").alias("region_size")
            regions = pointers.groupBy("target").agg(name, size)
            return join_lookup(pointers, regions, ["target"]).select(
                "station", "region_name", "region_size"
            )
        next_pointers = join_next_hop(pointers).select(
            "station", "next_target", "next_arrived"
        )
    raise ValueError("the links run in a circle, so they are not nearest neighbours")


def summarize_catchments(places: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute place counts, state counts and distance statistics for the places assigned to each usable station."""
    assigned = join_nearest_station(places, stations).select(
        "station", "distance", "place_id", "state_code"
    )
    catchment_stats = (
        number_within_groups(assigned, ["station"], ["distance", "place_id"])
        .groupBy("station")
        .agg(
            F.count("*").alias("place_count"),
            count_distinct("state_code").alias("state_count"),
            avg("distance").alias("mean_distance"),
            median_of_numbered("distance").alias("median_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    station_names = usable_stations(stations).select("station").distinct()
    return station_names.join(catchment_stats, "station", "left").fillna(
        0, ["place_count", "state_count"]
    )


def find_remote_places(places: DataFrame, stations: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` places per state farthest from their nearest station, with their ``remote_rank``."""
    farthest_first = [desc("distance"), "place_id"]
    return top_per_group(
        join_nearest_station(places, stations),
        ["state_code"],
        farthest_first,
        count,
        "remote_rank",
    )


def propose_sites(
    places: DataFrame, stations: DataFrame, count: int, bounds: BoundingBox = CONTINENT
) -> DataFrame:
    """Select up to ``count`` places as new sites by greedy farthest-point sampling.

    Each iteration selects the place with the largest ``gap``, the distance to the nearest station or
    previously selected site. Stations are searched once; each iteration is then a single scan that
    returns one row without a shuffle.
    """
    point = col("latitude"), col("longitude")
    matched = join_nearest_station(
        places.filter(bounds.holds_point()).select(PLACE_POINT), stations
    )
    # Haversine values sort like distances and are cheaper to compute, so convert only the selected rows to miles.
    station_haversine = haversine(
        *point, col("station_latitude"), col("station_longitude")
    )
    candidates = materialize(
        matched.select(*PLACE_POINT, station_haversine.alias("gap"))
    )

    selected, gap = [], col("gap")
    for pick_no in range(1, count + 1):
        if selected and len(selected) % _PICKS_PER_CHECKPOINT == 0:
            candidates = materialize(candidates.withColumn("gap", gap))
            gap = col("gap")
        farthest = (
            candidates.withColumn("gap", gap).orderBy(desc("gap"), "place_id").first()
        )
        if farthest is None or farthest.gap == 0:
            break
        selected.append((pick_no, *farthest))
        gap = least(
            gap, haversine(*point, lit(farthest.latitude), lit(farthest.longitude))
        )

    schema = candidates.select(lit(0).alias("pick_no"), "*").schema
    columns = {
        name: [row[index] for row in selected]
        for index, name in enumerate(schema.names)
    }
    return places.sparkSession.createDataFrame(pa.table(columns), schema).withColumn(
        "gap", arc_length(col("gap"))
    )


def plan_network(places: DataFrame, sites: int, seed: int) -> DataFrame:
    """Choose ``sites`` locations using spherical k-means and assign each valid place to the nearest one."""
    latitude = col("latitude")
    longitude = col("longitude")
    vector = array(*unit_vector(latitude, canonical_longitude(latitude, longitude)))
    points = places.filter(valid_point()).select(*PLACE_POINT, vector.alias("vector"))

    centres = k_means(
        points.groupBy("vector").agg(F.count("*").alias("weight")),
        sites,
        seed,
        on_sphere=True,
    )
    # Round to ten decimals to remove floating-point error, so a site serving a single point matches it exactly.
    site_latitude, site_longitude = (
        get(lit(degrees.round(10).tolist()).cast("array<double>"), "site")
        for degrees in vectors_to_lat_lon(centres.reshape(-1, 3))
    )
    return points.withColumn("site", nearest_centre("vector", centres)).select(
        *PLACE_POINT,
        (col("site") + 1).alias("site_no"),
        site_latitude.alias("site_latitude"),
        site_longitude.alias("site_longitude"),
        great_circle(latitude, longitude, site_latitude, site_longitude).alias(
            "distance"
        ),
    )
