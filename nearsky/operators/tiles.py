"""The nearest-station search for station lists too large to broadcast: cut them into tiles and shuffle.

Each plan here is a ``Matcher``: it takes rows with the ``POINT_POSITION`` columns and adds ``matches``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from nearsky.kernels import kdtree, matching
from nearsky.kernels.matching import LAYER, POINT_POSITION, STATION_POSITION
from nearsky.operators.joins import BROADCAST_BYTES, join_lookup
from nearsky.operators.ranking import top_per_group
from nearsky.workspace import materialize

Matcher = Callable[[DataFrame], DataFrame]

# These two bound all that tiling collects and broadcasts: a row per tile, and a sample of positions.
MAX_TILES = 1 << 15
_MAX_SAMPLE = 1 << 20
# The larger the sample, the fewer points are sent to a second tile; at this size about one in six is.
_SAMPLE_PER_TILE = 256
# Beyond this, a partition takes several searches in turn.
_MAX_PARTITIONS = 100_000
_POINTS_PER_BATCH = 16_384


@dataclass(frozen=True)
class SearchLimits:
    """How much one broadcast and one task may hold. Limits choose the plan; they never change a result."""

    broadcast_bytes: int = BROADCAST_BYTES
    stations_per_task: int = 250_000
    points_per_task: int = 500_000


class SearchRequest(NamedTuple):
    """What to find for each point, and the type of the ``matches`` column."""

    names: int
    slack: float
    limits: SearchLimits
    match_type: ArrayType


def build_layer_matcher(sites: DataFrame, request: SearchRequest) -> Matcher | None:
    """Deal whole layers, such as days, out to tiles, so that each point needs one. None if a tile is too large."""
    # Any tile count divides the largest, so counting by that one gives the load under all of them.
    finest_tile, rows = _counts(sites, pmod(col(LAYER), lit(MAX_TILES)))
    tiles = _tile_count(sites, rows.sum(), request.limits)
    sizes = np.bincount(finest_tile % tiles, rows, minlength=tiles).astype(np.int64)
    if sizes.max() > request.limits.stations_per_task:
        return None
    tile = pmod(col(LAYER), lit(tiles))
    return lambda points: _search(
        points.withColumn("_tile", tile),
        sites.withColumn("_tile", tile),
        sizes,
        request,
    )


def build_spatial_matcher(sites: DataFrame, request: SearchRequest) -> Matcher:
    """Cut the stations along the medians of a sample, as a range partitioner does in one dimension.

    The sample also routes the points. A point's true answer is no farther than its answer among the
    sampled stations, so it can only lie in a tile whose bounding box comes that close. Each distinct
    position is searched once, however many places share it.
    """
    context = sites.sparkSession.sparkContext
    count = request.names
    sites = materialize(_limit_stations_per_position(sites, count))
    rows = sites.count()
    tiles = _tile_count(sites, rows, request.limits)
    wanted = min(tiles * _SAMPLE_PER_TILE, _MAX_SAMPLE)
    sampled = sites.sample(min(1.0, wanted / rows), seed=0).limit(2 * wanted)
    sample = sampled.select(
        xxhash64("station").alias("station"), *STATION_POSITION
    ).toArrow()

    stations, sizes, boxes = _assign_tiles(sites, sample, tiles)
    directory = context.broadcast((boxes, tuple(matching.index(sample, count))))

    @arrow_udf("array<int>")
    def tiles_in_reach(
        latitude: pa.Array, longitude: pa.Array, layer: pa.Array
    ) -> pa.Array:
        tile_boxes, tree = directory.value
        points = matching.points_from_columns(latitude, longitude, layer)
        _, miles = matching.find_nearest(kdtree.Tree(*tree), points, count, slack=1.0)
        who, tile = kdtree.leaves_within(tile_boxes, points.in_space(), miles[:, -1])
        return matching.to_list_array(
            pa.array(tile, pa.int32()), np.bincount(who, minlength=len(miles))
        )

    def match(points: DataFrame) -> DataFrame:
        positions = points.select(*POINT_POSITION).distinct()
        # A position with no tile in reach finds nothing in any, so the first will do.
        routed = positions.withColumn(
            "_tile", explode_outer(tiles_in_reach(*POINT_POSITION))
        ).fillna(0, "_tile")
        return join_lookup(
            points,
            _merge_tile_matches(_search(routed, stations, sizes, request), count),
            POINT_POSITION,
        )

    return match


def _counts(rows: DataFrame, tile: Column) -> list[np.ndarray]:
    return [
        column.to_numpy() for column in rows.groupBy(tile).count().toArrow().columns
    ]


def _tile_count(sites: DataFrame, rows: int, limits: SearchLimits) -> int:
    """A power of two that leaves tiles half full and gives every core some."""
    wanted = max(
        2 * rows / limits.stations_per_task,
        sites.sparkSession.sparkContext.defaultParallelism,
    )
    return min(1 << math.ceil(math.log2(wanted)), MAX_TILES)


def _limit_stations_per_position(sites: DataFrame, count: int) -> DataFrame:
    """The ``count`` lowest names at each position, so that no crowded position can overfill a tile."""
    if count > 1:
        sites = sites.dropDuplicates(["station", *STATION_POSITION])
    return top_per_group(sites, STATION_POSITION, ["station"], count, "_rank").drop(
        "_rank"
    )


def _assign_tiles(
    sites: DataFrame, sample: pa.Table, tiles: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The stations with their ``_tile``, their number per tile, and the tree of the tiles' bounding boxes."""
    spread = matching.points_from_columns(
        *sample.select(STATION_POSITION).columns
    ).in_space()
    groups = spread[kdtree.split(spread, tiles)]
    outline = sites.sparkSession.sparkContext.broadcast(
        kdtree.build_bounding_boxes(groups.min(axis=1), groups.max(axis=1))
    )

    @arrow_udf("tile int, x double, y double, z double")
    def home_tile(latitude: pa.Array, longitude: pa.Array, layer: pa.Array) -> pa.Array:
        position = matching.points_from_columns(latitude, longitude, layer).in_space()
        tile = kdtree.descend_to_leaf(outline.value, position).astype(np.int32)
        return pa.StructArray.from_arrays([tile, *position.T], ["tile", "x", "y", "z"])

    placed = materialize(sites.withColumn("_home", home_tile(*STATION_POSITION)))
    corners = [extreme(f"_home.{axis}") for extreme in (F.min, F.max) for axis in "xyz"]
    extents = np.array(
        placed.groupBy("_home.tile").agg(F.count("*"), *corners).collect()
    )

    # An empty tile keeps an inside-out box, which is out of every point's reach.
    sizes = np.zeros(tiles, np.int64)
    low = np.full((tiles, 3), np.inf)
    high = np.full((tiles, 3), -np.inf)
    used = extents[:, 0].astype(int)
    sizes[used], low[used], high[used] = extents[:, 1], extents[:, 2:5], extents[:, 5:]
    return (
        placed.withColumn("_tile", col("_home.tile")).drop("_home"),
        sizes,
        kdtree.build_bounding_boxes(low, high),
    )


def _search(
    points: DataFrame, stations: DataFrame, sizes: np.ndarray, request: SearchRequest
) -> DataFrame:
    """Match points with the stations of their ``_tile``; a tile above the station limit answers in several rows."""
    count, slack, limits, match_type = request
    schema = StructType(
        [*points.drop("_tile").schema, StructField("matches", match_type)]
    )
    points = materialize(
        points.withColumn("_spread", F.hash(monotonically_increasing_id()))
    )
    grids, tasks = _build_task_grids(points, sizes, limits)

    def by_task(rows: DataFrame, own: str, other: str) -> GroupedData:
        """Put each row in one shard of its own side, and send it to every shard of the other side."""
        placed = rows.join(grids, "_tile").withColumn(
            own, pmod(col("_spread"), col(f"{own}s"))
        )
        copied = placed.withColumn(
            other, explode(sequence(lit(0), col(f"{other}s") - 1))
        )
        task = expr(
            "_first_task + _point_shard * _station_shards + _station_shard"
        ).alias("_task")
        numbered = copied.select(*rows.drop("_tile", "_spread").columns, task)
        return numbered.repartitionById(
            min(max(tasks, 1), _MAX_PARTITIONS), "_task"
        ).groupBy("_task")

    def search_task(own_points: pa.Table, own_stations: pa.Table) -> pa.Table:
        table = own_stations.drop_columns("_task").combine_chunks()
        tree = matching.index(table, count)
        batches = own_points.select(POINT_POSITION).to_batches(
            max_chunksize=_POINTS_PER_BATCH
        )
        found = (
            matching.find_nearest(
                tree, matching.points_from_columns(*batch.columns), count, slack
            )
            for batch in batches
        )
        matches = pa.chunked_array(
            [matching.build_match_lists(table, *result) for result in found]
        )
        return own_points.drop_columns("_task").append_column("matches", matches)

    point_side = by_task(points, "_point_shard", "_station_shard")
    station_side = by_task(
        stations.withColumn("_spread", F.hash(*STATION_POSITION)),
        "_station_shard",
        "_point_shard",
    )
    return point_side.cogroup(station_side).applyInArrow(search_task, schema)


def _build_task_grids(
    points: DataFrame, sizes: np.ndarray, limits: SearchLimits
) -> tuple[DataFrame, int]:
    """Cut each tile's points and stations into shards within the limits, with a task for each pair of shards.

    Returns one row per tile, with its shard counts and its first task number, and the number of tasks.
    """
    tile, load = _counts(points, col("_tile"))
    point_shards = -(-load // limits.points_per_task)
    station_shards = np.maximum(-(-sizes[tile] // limits.stations_per_task), 1)
    tasks = point_shards * station_shards
    names = ["_tile", "_point_shards", "_station_shards", "_first_task"]
    table = pa.table(
        [tile, point_shards, station_shards, np.cumsum(tasks) - tasks], names
    )
    grids = points.sparkSession.createDataFrame(
        table, ", ".join(f"{name} int" for name in names)
    )
    return broadcast(grids), int(tasks.sum())


def _merge_tile_matches(answers: DataFrame, count: int) -> DataFrame:
    """Reduce the answers that a position got from its tiles to its ``count`` nearest names."""
    pooled = answers.groupBy(*POINT_POSITION).agg(
        sort_array(flatten(collect_list("matches"))).alias("found")
    )
    ranked = col("found")
    if count > 1:
        ranked = F.filter(
            ranked,
            lambda match, index: array_position("found.station", match.station)
            == index + 1,
        )
    return pooled.select(*POINT_POSITION, F.slice(ranked, 1, count).alias("matches"))
