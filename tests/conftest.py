import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from casetally import SummaryTable, build_session
from casetally.operators.skew import HOT_KEY_ROWS_CONF
from casetally.session import default_conf
from tests.messy import generate_messy_data
from tests.support import append_input_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST to expose time zone dependencies."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("messy"), **generate_messy_data(seed=1, orders=500)
    )


@pytest.fixture
def table(spark, tmp_path) -> SummaryTable:
    return SummaryTable(spark, str(tmp_path / "summary"))


@pytest.fixture
def eager_splitting(spark) -> Iterator[None]:
    """Lower the hot key threshold to 20 rows so that small inputs exercise skew handling."""
    with default_conf(spark, {HOT_KEY_ROWS_CONF: "20"}):
        yield


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that only explicit hints apply, as on large inputs."""
    with default_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
