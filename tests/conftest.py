import os

import pytest

from profilecast.session import create_session_builder
from profilecast.sources.storage import Folder
from tests.support.datasets import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone to expose any dependence on the session time zone."""
    session = (
        create_session_builder("tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a function that overrides the Spark config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def input_first(spark, settings, monkeypatch):
    """Fail any ``mapInArrow`` task that yields a batch before consuming all of its input."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def wrapper(batches):
            for batch in func(batches):
                if next(batches, None) is not None:
                    raise RuntimeError("output began before the input ended")
                yield batch

        return map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(df_class, "mapInArrow", checked_map_in_arrow)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
