import os
import sys

import pytest

# The package is imported from the working tree when the tests run from a checkout.
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from seamline.session import build_session
    session = build_session("local[*]", app_name="seamline-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default: the environment must name it)."""
    return os.environ["TEST_DATA_DIR"]
