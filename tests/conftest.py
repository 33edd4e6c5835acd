import os
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_tables, write_tables
from tillstar.session import build_session, clone_session, temporary_settings
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Warehouse

# On tiny inputs the JVM's optimizing JIT compiler costs more time than it saves.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared_dir = tmp_path_factory.mktemp("shared")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
            "spark.hadoop.fs.viewfs.mounttable.cluster.link./shared": shared_dir.as_uri(),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_data_settings():
    """Return settings that simulate large tables: no automatic broadcasts or partition coalescing."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def as_if_large(spark, large_data_settings):
    with temporary_settings(spark, large_data_settings):
        yield


@pytest.fixture
def on_cluster_storage(spark):
    """Return a session whose checkpoint directory is only accessible through Hadoop."""
    return clone_session(spark, {"spark.checkpoint.dir": "viewfs://cluster/shared"})


@pytest.fixture
def on_shared_mount(spark, tmp_path, monkeypatch):
    """Return a session with a mocked YARN master and a checkpoint path without a URI scheme."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return clone_session(spark, {"spark.checkpoint.dir": str(tmp_path / "mount")})


@pytest.fixture
def failing_write(monkeypatch):
    """Make the next write to a given table fail, either before or ``after`` it is published."""

    def inject_failure(name, after=False):
        original_publish = Table._publish
        failure_pending = [True]

        def failing_publish(table, *args):
            if not (failure_pending and table.folder.path.endswith(f"/{name}")):
                return original_publish(table, *args)
            failure_pending.clear()
            if after:
                original_publish(table, *args)
            raise OSError("the job was stopped")

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"))
