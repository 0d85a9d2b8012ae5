import os
from pathlib import Path

import pytest

from panelmend import build_session
from tests.awkward import write_edge_case_tables
from tests.helpers import InputTableBuilder


@pytest.fixture(scope="session")
def spark():
    # Allow failed tasks to be retried, as on a cluster.
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the folder that holds the sample data at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path):
    """Return an empty input table builder for the test to populate."""
    return InputTableBuilder(tmp_path / "data")
