"""Shared fixtures. Sample tables are read from the directory set in `TEST_DATA_DIR`."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from purchase_cadence import build_session
from purchase_cadence.scaling.limits import settings
from tests import brute_force
from tests.building import FORCE_LARGE_DATA_CONF, write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_gaps(sample_dir):
    """Return the sample purchases that end a purchase gap, computed without Spark."""
    return brute_force.gap_rows(
        pq.read_table(f"{sample_dir}/purchases.parquet").to_pylist()
    )


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    write_dirty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["whole", "split"])
def either_plan(request, spark):
    """Run a test twice: with the default limits, and with limits low enough to force the large-data plans."""
    with settings(spark, FORCE_LARGE_DATA_CONF if request.param == "split" else {}):
        yield
