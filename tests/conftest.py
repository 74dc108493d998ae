"""Shared fixtures for the Spark session and the test studies."""

from __future__ import annotations

import os

import pytest

from methylgrid.session import local_session
from tests.awkward_study import write_awkward_study

# "awkward" is generated by the tests; any other name is a directory under TEST_DATA_DIR.
STUDIES = os.environ.get("TEST_STUDIES", "awkward,sf0.01").split(",")


def get_study_dir_or_skip(name: str) -> str:
    """Return a study's directory under TEST_DATA_DIR, or skip the test if that is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"Set TEST_DATA_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, {"spark.sql.shuffle.partitions": "3"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small study of edge-case rows to a path that contains special characters."""
    study_dir = tmp_path_factory.mktemp("studies") / "awkward [1]"
    write_awkward_study(study_dir)
    return str(study_dir)


@pytest.fixture(scope="session")
def realistic() -> str:
    """Return the path of a study large enough to check the accuracy of estimates."""
    return get_study_dir_or_skip(STUDIES[-1])


@pytest.fixture(scope="session", params=STUDIES)
def study(request, awkward) -> str:
    """Parametrize a test over all configured studies."""
    if request.param == "awkward":
        return awkward
    return get_study_dir_or_skip(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so even tiny shuffles span several partitions, as on a cluster."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "5")
