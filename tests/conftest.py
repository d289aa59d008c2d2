import os
from contextlib import chdir
from pathlib import Path

import pytest

from pictrawl.operators.ordered import MAX_GROUP_ROWS_SETTING
from pictrawl.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.crossJoin.enabled": "false",
        # This zone has a DST transition in March, which exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start in a temporary directory so that, as on a cluster, executors cannot import this package from the checkout.
    with chdir(tmp_path_factory.mktemp("executors")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def small_groups(spark):
    """Treat every group of more than five rows as too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "5")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
