import os
import tempfile

import pytest

from curbside.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    """The smallest scale of the shared test tables."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="curbside-case-")
