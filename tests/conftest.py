import os

import pytest

from ebbwatch.operators import sizes, skew
from ebbwatch.session import start_session
from ebbwatch.sources.schemas import TABLES
from tests.tables import make_edge_case_tables, write_tables

TASKS = 16


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    return session


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, []))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_fits(monkeypatch):
    """Simulate large inputs by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 4)


@pytest.fixture(params=["quiet", "busy"])
def quiet_and_busy(request, monkeypatch):
    """Run a test with the default skew threshold, then with one that a few rows per key exceed."""
    if request.param == "busy":
        monkeypatch.setattr(skew, "BUSY_ROWS", 1)
