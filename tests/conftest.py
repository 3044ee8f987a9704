from __future__ import annotations

import os
from contextlib import chdir

import hypothesis
import pytest

from hailscope.session import build_session
from hailscope.sources.table import Table
from hailscope.sources.zones import read_zones
from tests import made_up

# Disable timing checks, since load from Spark makes per-example timings unreliable.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with DST, to expose any dependence on the session time zone.

    It starts in an empty folder so its Python workers cannot import the package from there.
    """
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def plain_spark(spark):
    """Return a session without the ``build_session`` defaults, like one a caller might supply."""
    return spark.newSession()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def tables_without_trips(spark, tmp_path_factory):
    return made_up.write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), trips_per_file=0
    )


@pytest.fixture(scope="session")
def zones(spark, odd_tables):
    return read_zones(spark, f"{odd_tables}/zones.parquet")


@pytest.fixture
def set_option(spark):
    """Yield a function that overrides a session setting until the test ends."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens a table on every call, simulating separate job runs."""
    return lambda name="table": Table(spark, str(tmp_path / name))
