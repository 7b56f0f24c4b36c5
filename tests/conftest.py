import os

import pytest

from tests import made_up
from tests.support import write_tables
from tripflow.operators import lookups, quantiles
from tripflow.plans.inputs import split_history
from tripflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a daylight saving time zone; results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def made_up_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("made-up"), **made_up.generate_tables())


@pytest.fixture(params=["made_up_dir", "medium_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def split_trips(spark, made_up_dir):
    return split_history(spark, made_up_dir)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(lookups, "SALTS", 3)
    monkeypatch.setattr(quantiles, "MAX_SMALL_GROUP", 50)
