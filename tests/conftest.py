import os

import pytest
from pyspark.sql import SparkSession

from meterhouse.session import build_session
from meterhouse.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any step that converts wall-clock times through the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake house"))
