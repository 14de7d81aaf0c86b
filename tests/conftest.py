import os

import pytest

from jobatlas.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "jobatlas-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many tiny queries, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("odd-tables"))
    write_edge_case_tables(folder)
    return folder


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_folder) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return odd_folder if request.param == "odd" else f"{data_root}/sf0.01"


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
