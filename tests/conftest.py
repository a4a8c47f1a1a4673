import os

import pytest

from threadtone.operators.skew import HOT_KEY_ROWS_CONF
from threadtone.session import build_session, configured

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a small local session in a non-UTC time zone, so that timezone-dependent results fail their tests."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold to eight rows, so that small inputs exercise the skew-handling code paths."""
    with configured(spark, {HOT_KEY_ROWS_CONF: "8"}):
        yield


@pytest.fixture(params=["whole_groups", "split_groups"])
def either_path(request):
    if request.param == "split_groups":
        request.getfixturevalue("hot_keys")
