import os

import pytest

from tailwake.runtime.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tailwake-tests",
        {
            "spark.master": "local[4]",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))
