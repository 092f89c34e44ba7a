import os
from contextlib import contextmanager

import pytest

from tests.awkward_tables import write_edge_case_tables
from tiescape.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch code that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def with_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings
