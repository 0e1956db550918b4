import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from poststream.session import build_session

    s = build_session("local[4]", 8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return _data_root()


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")
