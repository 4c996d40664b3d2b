import pytest

from tests import odd_network
from tests.support import settings, write_tables
from voltfare.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession that uses a time zone with DST to expose unintended timestamp shifts."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    """Disable partition coalescing and auto-broadcast so small inputs behave like large ones."""
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory containing the input tables from :mod:`tests.odd_network`."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_network.make_input_tables()
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
