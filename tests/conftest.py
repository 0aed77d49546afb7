import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import session_settings
from tests.ward import write_synthetic_ward
from wardlens.session import get_session

# Job startup and small-file overhead dominate test runtime. These settings do not affect query plans or results.
SMALL_DATA_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with one task retry and a daylight saving time zone, which must not affect any result."""
    session = get_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            **SMALL_DATA_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark) -> Iterator[SparkSession]:
    """Yield the session with auto-broadcast and partition coalescing off, to plan small inputs like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def ward_dir(tmp_path_factory) -> str:
    return write_synthetic_ward(tmp_path_factory.mktemp("ward"))


@pytest.fixture(params=["sample", "ward"])
def data_dir(request) -> str:
    """Parametrise over the sample tables and the edge-case ward dataset, the latter with large-table query plans."""
    if request.param == "ward":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(f"{request.param}_dir")
