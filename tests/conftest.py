from __future__ import annotations

import os

import pytest

from tests import awkward_tables
from tidymill import build_session
from tidymill.session import overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # DST in this zone used to skip midnight, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("tidymill-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the raw table directories: two generated scale factors, an edge-case dataset and an empty dataset."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        "tiny": f"{root}/sf0.001",
        "small": f"{root}/sf0.01",
        "awkward": awkward_tables.write(
            tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
        ),
        "empty": awkward_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def many_partitions(spark):
    """Keep small inputs spread over many shuffle partitions to simulate a large table."""
    conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        yield
