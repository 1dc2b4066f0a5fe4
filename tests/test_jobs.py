"""Tests comparing each job with its brute-force reference SQL on fixture, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from nearsky import plans
from nearsky.plans import sql
from tests.awkward import make_edge_case_tables
from tests.support import add_input_files, assert_same_rows, get_fixture_dir, run_sql

JOBS = plans.get_jobs()
EXACT_JOBS = [name for name in JOBS if name in sql.names()]


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    return {
        "given": get_fixture_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a future per selected job and dataset. Small jobs mostly wait, so several run concurrently."""

    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(runs, folders, name, tables):
    expected = run_sql(folders[tables], name)
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(runs.pop((name, tables)).result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in EXACT_JOBS])
def test_approximate_job_handles_empty_input(runs, name, tables):
    rows = [
        tuple(row.values()) for row in runs.pop((name, tables)).result().to_pylist()
    ]
    assert rows == ([(True, None, 0, 0, 0)] if name == "approx_report_variety" else [])


@pytest.mark.parametrize(
    "name",
    ["place_report", "report_dropouts", "reassign_places", "propose_station_sites"],
)
def test_job_matches_reference_sql_without_valid_stations(spark, tmp_path, name):
    data_dir = add_input_files(
        tmp_path,
        **{
            **make_edge_case_tables(),
            "stations": [("Lost", None, 140.0), (None, -30.0, 140.0)],
        },
    )
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(data_dir, name))
