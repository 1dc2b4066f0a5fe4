"""Tests for backup regions, service areas and site planning."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from nearsky.kernels.sphere import unit_vectors
from nearsky.operators import joins, network
from nearsky.operators.nearest import SearchLimits
from nearsky.operators.service_areas import compute_service_areas
from nearsky.plans.network import plan_station_network, station_service_areas
from tests.support import make_dataframe, get_fixture_dir, great_circle_miles, values

GLOBE_SQ_MILES = 4 * math.pi * 3959**2


def test_long_neighbour_chain_forms_one_region(spark):
    chain = [
        (f"S{(7 * step + 3) % 60:02}", 0.0, step * step / 100) for step in range(60)
    ]
    regions = network.find_backup_regions(
        network.find_nearest_neighbours(
            make_dataframe(spark, "stations", [*chain, ("Y", 60, 0), ("X", 60, 1)])
        )
    )
    assert set(values(regions, "region_name", "region_size")) == {("S00", 60), ("X", 2)}


def test_single_station_has_no_neighbour_and_forms_own_region(spark):
    edges = network.find_nearest_neighbours(
        make_dataframe(spark, "stations", [("Only", 0, 0), ("Only", 5, 5)])
    )
    assert values(edges) == [("Only", None, None)]
    assert values(network.find_backup_regions(edges)) == [("Only", "Only", 1)]


def test_propose_sites_stops_when_every_place_has_a_site(spark):
    rows = [(1, -30, 140), (2, -30, 150), (3, -30, 150), (4, -30, 149)]
    places = make_dataframe(
        spark, "place_id bigint, latitude double, longitude double", rows
    )
    proposed_sites = network.propose_sites(
        places, make_dataframe(spark, "stations", [("A", -30, 140)]), count=10
    )
    assert values(proposed_sites, "pick_no", "place_id") == [(1, 2), (2, 4)]


def test_propose_sites_matches_naive_greedy_search(spark):
    rng = random.Random(6)
    points = {i: (rng.uniform(-44, -10), rng.uniform(113, 154)) for i in range(60)}
    sites, expected = [(-30, 140)], []
    for pick_no in range(1, 13):
        gap, place_id = max(
            (min(great_circle_miles(point, site) for site in sites), key)
            for key, point in points.items()
        )
        sites.append(points[place_id])
        expected.append((pick_no, place_id, pytest.approx(gap)))
    places = make_dataframe(
        spark, "places", [(i, None, None, *point) for i, point in points.items()]
    )
    proposed_sites = network.propose_sites(
        places, make_dataframe(spark, "stations", [("A", -30, 140)]), count=12
    )
    assert values(proposed_sites, "pick_no", "place_id", "gap") == expected


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "blocks"]
)
def test_distance_matrix_contains_each_pair_once_for_large_sample(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    places = make_dataframe(
        spark, "places", [(i, None, None, -30.0, i / 100) for i in range(6_000)]
    )
    stations = make_dataframe(
        spark, "stations", [("A", 0, 0), ("B", 5, 5), ("B", 5, 5)]
    )
    pairs = network.distance_matrix(places, stations, size=5_000, seed=1)
    counts = pairs.groupBy("station").agg(
        count("*").alias("pairs"), count_distinct("place_id").alias("places")
    )
    assert values(counts) == [("A", 5_000, 5_000), ("B", 10_000, 5_000)]


def test_diff_station_lists_compares_all_points_per_station(spark):
    common = [
        ("Twin", -30, 140),
        ("Grows", -10, 120),
        ("Shrinks", 1, 1),
        ("Same", 3, 3),
    ]
    old = [
        ("Twin", -12, 131),
        ("Shrinks", 0, 0),
        ("Gone", 2, 2),
        ("Edge", 0, 180),
        ("Splits", 7, 7),
        (None, 4, 4),
    ]
    new = [("Twin", -15, 145), ("Grows", -35, 138), ("New", 5, 5), ("Edge", 0, -180)]
    new += [("Splits", 8, 8), ("Splits", 9, 9)]
    snapshots = make_dataframe(spark, "stations", common + old), make_dataframe(
        spark, "stations", [*common, *common, *new, ("Gone", None, 2)]
    )
    assert values(network.diff_station_lists(*snapshots)) == [
        ("Gone", "closed", 2, 2, None, None, None),
        ("Grows", "point_added", None, None, -35, 138, None),
        ("New", "opened", None, None, 5, 5, None),
        ("Shrinks", "point_removed", 0, 0, None, None, None),
        ("Splits", "point_added", None, None, 8, 8, None),
        ("Splits", "point_added", None, None, 9, 9, None),
        ("Splits", "point_removed", 7, 7, None, None, None),
        (
            "Twin",
            "moved",
            -12,
            131,
            -15,
            145,
            pytest.approx(great_circle_miles((-12, 131), (-15, 145))),
        ),
    ]


def assert_areas_tile_the_globe(areas):
    """Assert that the areas sum to the globe's surface and each sampled point is in its nearest site's polygon only."""
    assert sum(area.area_sq_miles for area in areas) == pytest.approx(
        GLOBE_SQ_MILES, rel=1e-9
    )
    sites = unit_vectors(
        *np.array([(area.latitude, area.longitude) for area in areas]).T
    )
    rng = np.random.default_rng(0)
    near_sites = rng.normal(sites.repeat(20, axis=0), 0.03)
    sample_points = np.vstack([rng.normal(size=(2000, 3)), near_sites])
    nearest_site_index = (sample_points @ sites.T).argmax(axis=1)
    for i, area in enumerate(areas):
        vertices = (
            area.outline.removeprefix("POLYGON ((").removesuffix("))").split(", ")
        )
        longitude, latitude = np.array([vertex.split() for vertex in vertices], float).T
        ring = unit_vectors(latitude, longitude)
        assert len(ring) == area.corner_count + 1
        is_inside = (sample_points @ np.cross(ring[:-1], ring[1:]).T >= 0).all(axis=1)
        assert (is_inside == (nearest_site_index == i)).all()


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_service_areas_tile_the_globe(spark, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else get_fixture_dir("sf0.01")
    assert_areas_tile_the_globe(station_service_areas(spark, data_dir).collect())


@pytest.mark.parametrize(
    "points",
    [
        [(10, 20), (11, 21)],
        [(90, 0), (-90, 0)],
        [(0, 0), (0, 1), (0, 3), (0, 180)],
        [
            (latitude, longitude)
            for latitude in range(-2, 3)
            for longitude in (178, 179, 180, -179, -178)
        ],
        [(90, 0), *((80, longitude) for longitude in range(-180, 180, 9))],
    ],
    ids=[
        "hemispheres",
        "poles",
        "one_great_circle",
        "lattice_on_the_date_line",
        "hub_with_forty_neighbours",
    ],
)
def test_service_areas_handle_degenerate_layouts(spark, points):
    areas = compute_service_areas(
        make_dataframe(spark, "stations", [("Same", *point) for point in points])
    ).collect()
    assert len(areas) == len(points)
    assert_areas_tile_the_globe(areas)


def test_stations_one_centimetre_apart_have_positive_areas(spark):
    rng = random.Random(8)
    points = {
        (-30 + rng.randrange(8) / 1e7, 140 + rng.randrange(8) / 1e7) for _ in range(30)
    }
    areas = values(
        compute_service_areas(
            make_dataframe(spark, "stations", [("Mast", *point) for point in points])
        ),
        "area_sq_miles",
    )
    assert len(areas) == len(points)
    assert min(areas) > 0
    assert sum(areas) == pytest.approx(GLOBE_SQ_MILES)


def test_service_areas_work_without_broadcast(spark):
    stations = make_dataframe(
        spark, "stations", [("A", 0, 0), ("B", 10, 5), ("C", -20, 100), ("D", 60, -120)]
    )
    assert_areas_tile_the_globe(
        compute_service_areas(stations, SearchLimits(broadcast_bytes=0)).collect()
    )


def test_single_position_covers_globe_and_uses_lowest_station_name(spark):
    (area,) = compute_service_areas(
        make_dataframe(spark, "stations", [("B", 5, 180), ("A", 5, -180)])
    ).collect()
    assert (area.station, area.area_sq_miles, area.outline) == (
        "A",
        pytest.approx(GLOBE_SQ_MILES),
        None,
    )


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_planned_network_converges_to_low_cost_clustering(spark, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else get_fixture_dir("sf0.01")
    plan = plan_station_network(spark, data_dir).toArrow().to_pandas()
    centroids = plan.groupby("site_no")[["site_latitude", "site_longitude"]].first()
    assert list(centroids.index) == list(range(1, 50))
    assert plan.place_id.is_unique

    places = unit_vectors(plan.latitude, plan.longitude)
    sites = unit_vectors(*centroids.to_numpy().T)
    squared_distances = ((places[:, None] - sites) ** 2).sum(axis=2)
    assigned_costs = squared_distances[np.arange(len(plan)), plan.site_no - 1]
    np.testing.assert_allclose(
        assigned_costs, squared_distances.min(axis=1), atol=1e-12
    )
    endpoints = plan[
        ["latitude", "longitude", "site_latitude", "site_longitude"]
    ].to_numpy()
    np.testing.assert_allclose(
        plan.distance,
        [great_circle_miles(row[:2], row[2:]) for row in endpoints],
        atol=1e-9,
    )

    def min_cost(cluster):
        return 2 * (len(cluster) - np.linalg.norm(cluster.sum(axis=0)))

    assert (
        sum(min_cost(places[plan.site_no == site_no]) for site_no in centroids.index)
        >= 0.99 * assigned_costs.sum()
    )
    assert assigned_costs.sum() <= min_cost(places) / 10


def test_each_distinct_position_gets_a_site_when_sites_exceed_positions(spark):
    points = [
        (-30.12345, 140.5),
        (-30.12345, 140.5),
        (90, 1),
        (90, 2),
        (0, 180),
        (0, -180),
    ]
    places = make_dataframe(
        spark, "places", [(i, None, None, *point) for i, point in enumerate(points)]
    )
    plan = network.plan_network(places, sites=49, seed=1)
    assert values(plan, "site_no", "distance") == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        (3, 0),
    ]


@pytest.mark.parametrize("sites", [1, 49])
def test_plan_network_uses_every_site_with_few_distinct_positions(spark, sites):
    rng = random.Random(3)
    points = [(rng.uniform(-40, -10), rng.uniform(115, 150)) for _ in range(49)] + [
        (-30.0, 140.0)
    ] * 500
    places = make_dataframe(
        spark, "places", [(i, None, None, *point) for i, point in enumerate(points)]
    )
    assert set(values(network.plan_network(places, sites, seed=1), "site_no")) == set(
        range(1, sites + 1)
    )
