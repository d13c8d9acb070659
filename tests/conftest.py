"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from formtally.runtime import build_session
from tests.support.hostile import generate_adversarial_tables
from tests.support.scenes import settings
from tests.support.tables import write_tables

# Simulate large inputs by disabling automatic broadcast joins and partition coalescing. Also use a non-UTC time zone.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "formtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"),
        files=3,
        **generate_adversarial_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request) -> str:
    """Parametrize over the input directories. The adversarial dataset uses the large-input code paths."""
    if request.param == "hostile":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
