import os

import pytest

from tallyfit.session import get_session
from tests.hostile_tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01",
        help="comma-separated folders of TEST_DATA_DIR to run the ready-made jobs on",
    )


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_set", metafunc.config.getoption("data_sets").split(",")
        )


@pytest.fixture
def data_dir(data_set):
    return os.path.join(os.environ["TEST_DATA_DIR"], data_set)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a DST transition in March.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small inputs span all shuffle partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["given", "hostile"])
def tables(request, data_dir, hostile_dir):
    return data_dir if request.param == "given" else hostile_dir
