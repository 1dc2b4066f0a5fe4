"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import pytest

from nearsky.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import add_input_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Far from both UTC and the report's time zone, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # A plan too large to compile should fail a test, not just run slowly.
            "spark.sql.codegen.fallback": "false",
            # Prevent workers from importing the package, as on a cluster where it is not installed.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -Xmn1g -XX:MetaspaceSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return add_input_files(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return add_input_files(tmp_path_factory.mktemp("empty"))
