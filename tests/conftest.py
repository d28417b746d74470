"""Fixtures shared by all tests."""

import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.support.odd_data import write_edge_case_tables
from tierworks import Catalog
from tierworks.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tierworks.runtime import build_session, create_local_df
from tierworks.storage.dml import SMALL_TABLE_BYTES_SETTING

# Every example runs Spark jobs, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that retries a failed task once, to mimic task retries on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the retail dataset at its smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir):
    """Return a directory of synthetic edge-case tables that use the sample dataset's configs."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), sample_dir)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a file under the warehouse directory, with an mtime of ``day`` epoch days."""

    def write_file(path, content, day=20_000):
        file = tmp_path / "warehouse" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(file, (day * 86_400,) * 2)

    return write_file


@pytest.fixture
def frame(spark):
    """Return a function that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths on small tables: hot-key splitting, file pruning and no auto-broadcast joins."""
    configure(
        {
            HOT_KEY_ROWS_SETTING: 6,
            SMALL_TABLE_BYTES_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
