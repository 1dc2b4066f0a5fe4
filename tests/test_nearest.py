"""Tests comparing the broadcast and tiled nearest-station searches with a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from nearsky.kernels import kdtree, sphere
from nearsky.operators import tiles
from nearsky.operators.nearest import (
    SearchLimits,
    StationSearch,
    join_nearest_station,
    thin_stations,
)
from nearsky.plans import network
from tests.awkward import STATIONS
from tests.support import (
    add_input_files,
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    get_fixture_dir,
    great_circle_miles,
    run_sql,
    values,
)

POINTS_SCHEMA = "place_id bigint, latitude double, longitude double, layer int"
SITES_SCHEMA = "station string, latitude double, longitude double, layer int"
RANKS_SCHEMA = (
    "place_id bigint, station_rank int, "
    "station string, station_latitude double, station_longitude double, distance double"
)

BROADCAST_LIMITS = SearchLimits()
TILED_LIMITS = SearchLimits(
    broadcast_bytes=0, stations_per_task=200, points_per_task=40
)
SEARCH_PLANS = pytest.mark.parametrize(
    "limits", [BROADCAST_LIMITS, TILED_LIMITS], ids=["one_piece", "tiled"]
)


def _is_valid_point(latitude, longitude):
    return (
        latitude is not None
        and longitude is not None
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def brute_force_nearest(points, sites, count, layered):
    rows = []
    for place_id, latitude, longitude, layer in points:
        candidates = [
            (great_circle_miles((latitude, longitude), site[1:3]), *site[:3])
            for site in sites
            if _is_valid_point(latitude, longitude)
            and _is_valid_point(*site[1:3])
            and site[0] is not None
            if not layered or (layer is not None and site[3] == layer)
        ]
        nearest_by_name = {}
        for miles, *site in sorted(candidates):
            nearest_by_name.setdefault(site[0], (*site, miles))
        ranked = [
            (place_id, rank, *match)
            for rank, match in enumerate(nearest_by_name.values(), 1)
        ]
        rows += ranked[:count] or [(place_id,)]
    return make_arrow_table(RANKS_SCHEMA, rows)


@pytest.fixture(autouse=True)
def sparse_sample(monkeypatch):
    """Shrink the sample that routes points to tiles so it omits most stations, as it would for a large input."""
    monkeypatch.setattr(tiles, "_SAMPLE_PER_TILE", 8)


@pytest.fixture(scope="module")
def crowded_world():
    """Build skewed data: a third of stations share a point, a third a name, and a third of places share a point."""
    rng = random.Random(1)

    def random_point():
        continent = rng.uniform(-44, -10), rng.uniform(113, 154)
        date_line = rng.uniform(-32, -28), rng.choice([-1, 1]) * rng.uniform(178, 180)
        return rng.choice(
            [
                continent,
                continent,
                continent,
                date_line,
                (rng.uniform(-90, -88), rng.uniform(-180, 180)),
            ]
        )

    def random_layer():
        return rng.choice([0, 0, 0, 1, 1, -3, 64])

    sites = [
        (f"S{rng.randrange(900)}", *random_point(), random_layer()) for _ in range(900)
    ]
    sites += [
        (f"S{rng.randrange(900)}", -25.0, 135.0, random_layer()) for _ in range(900)
    ]
    sites += [
        ("Buoy", rng.gauss(-20, 0.01), rng.gauss(160, 0.01), random_layer())
        for _ in range(900)
    ]
    sites += [(*row, 0) for row in STATIONS] + [
        ("Alone", 50.0, 10.0, 7),
        ("NoLayer", -25.1, 135.1, None),
    ]

    points = (
        [random_point() for _ in range(120)]
        + [(-25.1, 135.1)] * 100
        + [site[1:3] for site in sites[::150]]
    )
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(50)]
    points += [
        (90, 0),
        (-90, 77),
        (10, -180),
        (25, -45),
        (None, 0),
        (0, math.nan),
        (91, 0),
    ]
    return [
        (i, *point, rng.choice([random_layer(), random_layer(), 7, 9, None]))
        for i, point in enumerate(points)
    ], sites


@SEARCH_PLANS
@pytest.mark.parametrize("count", [1, 3])
@pytest.mark.parametrize("within", [None, "layer"])
def test_search_matches_brute_force(spark, crowded_world, limits, count, within):
    points, sites = crowded_world
    stations = make_dataframe(spark, SITES_SCHEMA, sites)
    search = StationSearch(
        stations if within else stations.drop("layer"), count, within, limits=limits
    )
    expected = brute_force_nearest(points, sites, count, layered=bool(within))
    assert_same_rows(
        search.join(make_dataframe(spark, POINTS_SCHEMA, points), "left").select(
            expected.column_names
        ),
        expected,
    )


def test_search_is_exact_when_stations_exceed_total_tile_capacity(
    spark, monkeypatch, crowded_world
):
    monkeypatch.setattr(tiles, "MAX_TILES", 2)
    points, sites = crowded_world
    search = StationSearch(
        make_dataframe(spark, "stations", sites), count=3, limits=TILED_LIMITS
    )
    expected = brute_force_nearest(points, sites, 3, layered=False)
    assert_same_rows(
        search.join(make_dataframe(spark, POINTS_SCHEMA, points), "left").select(
            expected.column_names
        ),
        expected,
    )


@SEARCH_PLANS
def test_ties_break_by_lowest_name_then_coordinates(spark, limits):
    stations = [
        ("b", 0, 11),
        ("B", 0, 9),
        ("C", 1, 50),
        ("C", -1, 50),
        ("E", 89, -40),
        ("D", 89, 140),
    ]
    stations += [("G", 30, 179), ("F", 30, -179)]
    points = make_dataframe(
        spark, POINTS_SCHEMA, [(1, 0, 10), (2, 0, 50), (3, 90, -40), (4, 30, 180)]
    )
    matched = join_nearest_station(
        points, make_dataframe(spark, "stations", stations), limits=limits
    )
    actual = values(matched, "place_id", "station", "station_latitude")
    assert actual == [(1, "B", 0), (2, "C", -1), (3, "D", 89), (4, "F", 30)]


@SEARCH_PLANS
def test_search_returns_fewer_rows_when_count_exceeds_available_stations(spark, limits):
    points = make_dataframe(spark, POINTS_SCHEMA, [(1, 0, 0), (2, None, 0)])
    duplicates = make_dataframe(spark, "stations", [("Only", 0, 180), ("Only", 0, 180)])
    assert values(
        StationSearch(duplicates, 3, limits=limits).join(points),
        "place_id",
        "station_rank",
    ) == [(1, 1)]
    assert join_nearest_station(points, duplicates.limit(0), limits=limits).count() == 0


def test_places_with_identical_coordinates_are_spread_across_partitions(spark):
    points = make_dataframe(
        spark, POINTS_SCHEMA, [(place_id, -25.0, 135.0, 0) for place_id in range(400)]
    )
    search = StationSearch(
        make_dataframe(spark, SITES_SCHEMA, [("A", -25, 134, 0)]),
        within="layer",
        limits=TILED_LIMITS,
    )
    partition_sizes = values(
        search.join(points)
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 400
    assert max(partition_sizes) < 2 * TILED_LIMITS.points_per_task


def test_search_rejects_invalid_options(spark):
    stations = make_dataframe(spark, "stations", STATIONS)
    with pytest.raises(ValueError, match="at least 1"):
        StationSearch(stations, count=0)
    with pytest.raises(ValueError, match="inner"):
        join_nearest_station(make_dataframe(spark, POINTS_SCHEMA, []), stations, "full")


# Points on a coarse lattice are often equidistant, which exercises tie-breaking.
_LATTICE = st.tuples(
    st.integers(-6, 6).map(lambda n: 15.0 * n),
    st.integers(-6, 6).map(lambda n: 30.0 * n),
)
_ANY_POINT = _LATTICE | st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), _ANY_POINT), min_size=1, max_size=90),
    _ANY_POINT,
    st.integers(1, 4),
)
def test_kdtree_search_matches_full_scan(sites, point, count):
    names = np.array([name for name, _ in sites])
    latitude, longitude = np.array([position for _, position in sites]).T
    tree = kdtree.build(
        kdtree.Points(latitude, longitude, np.zeros(len(sites))), names, count
    )
    indices, miles = kdtree.search(
        tree, kdtree.Points(*np.array([[*point, 0]]).T), count
    )

    cosines = sphere.cos_latitude(latitude) * sphere.cos_latitude(np.array(point[:1]))
    min_distance_by_name = {}
    distances = sphere.haversine_miles(
        latitude - point[0], longitude - point[1], cosines
    )
    for distance, name in sorted(zip(distances, names)):
        min_distance_by_name.setdefault(name, distance)
    has_match = np.isfinite(miles)
    assert (
        list(zip(names[indices[has_match]], miles[has_match]))
        == list(min_distance_by_name.items())[:count]
    )


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory, crowded_world):
    points, sites = crowded_world
    near_buoy = [(1000 + i, -20 + i / 999, 160.0) for i in range(60)]
    places = [(point[0], None, None, *point[1:3]) for point in points + near_buoy]
    return add_input_files(
        tmp_path_factory.mktemp("dense"), places=places, stations=sites
    )


@pytest.mark.parametrize("tables", ["dense", "given"])
def test_approximate_search_returns_existing_station_within_tolerance(
    spark, dense_dir, tables
):
    data_dir = dense_dir if tables == "dense" else get_fixture_dir("sf0.01")
    actual = network.approx_nearest_station(spark, data_dir).toArrow().to_pandas()
    pairs = run_sql(data_dir, "place_station_distances").to_pandas().drop_duplicates()
    min_distances = pairs.groupby("place_id").distance.min()
    joined = actual.merge(
        pairs, on=list(actual.columns.drop("distance")), suffixes=("", "_true")
    )
    assert (
        sorted(joined.place_id) == sorted(actual.place_id) == list(min_distances.index)
    )
    np.testing.assert_allclose(joined.distance, joined.distance_true, atol=1e-9)
    assert (joined.distance <= 1.1 * joined.place_id.map(min_distances) + 1).all()


def test_thinning_downsamples_dense_stations(spark, crowded_world):
    buoy_sites = [site for site in crowded_world[1] if site[0] == "Buoy"]
    thinned = values(
        thin_stations(make_dataframe(spark, "stations", buoy_sites), miles=1),
        "latitude",
        "longitude",
    )
    assert len(thinned) < len(buoy_sites) / 4
    assert all(
        min(great_circle_miles(site[1:3], point) for point in thinned) <= 1
        for site in buoy_sites
    )
