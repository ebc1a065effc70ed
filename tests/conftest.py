import os
from contextlib import ExitStack, chdir
from pathlib import Path

import pytest

from gradeloom.operators.joins import BROADCAST_CONF_KEY
from gradeloom.session import build_session
from tests import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "3g"}
    # Start in a temporary directory so that workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of the shared 1,500-paper dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables with nulls, duplicates and other edge cases and return their directory."""
    return sample_data.write_tables(
        tmp_path_factory.mktemp("odd"), **sample_data.make_edge_case_tables()
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins so that every lookup uses its large-table code path."""
    conf = {BROADCAST_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name in conf:
        spark.conf.unset(name)


@pytest.fixture
def settings(spark):
    """Yield a function that sets a session config for the duration of a test."""
    with ExitStack() as stack:

        def set_conf(name: str, value) -> None:
            spark.conf.set(name, value)
            stack.callback(spark.conf.unset, name)

        yield set_conf
