import os
import uuid
from pathlib import Path

import pytest

from stowhouse.session import build_session
from stowhouse.warehouse.catalog import create_database
from tests.awkward_data import make_edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The special characters in the checkpoint directory name expose double-escaped paths.
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.checkpoint.dir": str(root / "shared 100% é"),
    }
    session = build_session("local[8]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the medium-sized sample of the warehouse's input data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def db(spark, tmp_path):
    """Create a database located at ``tmp_path / "db"`` and return its name."""
    name = f"test_{uuid.uuid4().hex[:8]}"
    create_database(spark, name, str(tmp_path / "db"))
    return name


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), make_edge_case_datasets())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
