"""Nearest-station matching and station network analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearsky.functions.geo import truncate_miles
from nearsky.operators import network
from nearsky.operators.nearest import StationSearch, join_nearest_station, thin_stations
from nearsky.operators.places import PLACE_POINT
from nearsky.operators.service_areas import compute_service_areas
from nearsky.plans.reports import SAMPLE_SIZE
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.tables import Tables

_MATCH_COLUMNS = [
    "place_id",
    "station",
    "station_latitude",
    "station_longitude",
    "distance",
]


def nearest_station_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each place with valid coordinates to its nearest station, with no distance limit."""
    tables = Tables(spark, data_dir)
    matched = join_nearest_station(
        tables["places"].select(PLACE_POINT), tables["stations"]
    )
    return matched.select(
        *_MATCH_COLUMNS, truncate_miles(col("distance")).alias("miles")
    )


def rank_stations(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Rank each place's nearest stations as candidate weather sources."""
    tables = Tables(spark, data_dir)
    ranked = StationSearch(tables["stations"], count).join(
        tables["places"].select(PLACE_POINT)
    )
    return ranked.select("place_id", "station_rank", "station", "distance")


def approx_nearest_station(
    spark: SparkSession, data_dir: str, *, factor: float = 1.1, extra_miles: float = 1.0
) -> DataFrame:
    """Find each place's approximate nearest station, for dense station lists where exact search is not worth the cost.

    The matched distance is at most ``factor`` times the nearest distance, plus ``extra_miles``. The additive
    tolerance allows downsampling the station list, and the factor allows each search to terminate early.
    """
    tables = Tables(spark, data_dir)
    thinned = thin_stations(tables["stations"], extra_miles / factor)
    return join_nearest_station(
        tables["places"].select(PLACE_POINT), thinned, slack=factor
    ).select(_MATCH_COLUMNS)


def distance_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = SAMPLE_SIZE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the distance, truncated to whole miles, from each place in the report sample to every station."""
    tables = Tables(spark, data_dir)
    pairs = network.distance_matrix(
        tables["places"], tables["stations"], size, settings.seed
    )
    return pairs.withColumn("miles", truncate_miles(col("distance"))).drop("distance")


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places assigned to each station and compute their mean, median and maximum distance."""
    tables = Tables(spark, data_dir)
    return network.summarize_catchments(
        tables["places"].select(*PLACE_POINT, "state_code"), tables["stations"]
    )


def remote_places(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """List the places in each state farthest from any station, where nearest-station weather is least reliable."""
    tables = Tables(spark, data_dir)
    remote = network.find_remote_places(
        tables["places"].drop("elevation"), tables["stations"], count
    )
    return remote.select(
        "state_code", "remote_rank", "place_id", "place_name", "station", "distance"
    )


def station_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations opened, closed or moved in the revised station list, for review before it is applied."""
    tables = Tables(spark, data_dir)
    return network.diff_station_lists(tables["stations"], tables["stations_revised"])


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's nearest neighbour, to use as a fallback when the station has no data."""
    return network.find_nearest_neighbours(Tables(spark, data_dir)["stations"])


def station_backup_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into regions containing every member's fallback, so each region can be gap-filled independently."""
    return network.find_backup_regions(station_neighbours(spark, data_dir))


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service area (spherical Voronoi cell) of each station position, as a polygon with its area."""
    return compute_service_areas(Tables(spark, data_dir)["stations"])


def propose_station_sites(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Propose new station sites by greedily selecting the place on the continent farthest from any station."""
    tables = Tables(spark, data_dir)
    return network.propose_sites(tables["places"], tables["stations"], count)


def plan_station_network(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: int = 49,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Plan a network of sites close to the places, for comparison with the existing stations."""
    return network.plan_network(Tables(spark, data_dir)["places"], sites, settings.seed)
