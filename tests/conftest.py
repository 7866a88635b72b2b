import os

import pytest

from cohortmill.session import build_session, session_settings
from tests.comparing import LARGE_DATA_CONF
from tests.made_up import make_edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), make_edge_case_datasets())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_is_small(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)
