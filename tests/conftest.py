import os
from pathlib import Path

import pytest

from docvec.operators import find, joins, nearest
from docvec.session import build_session
from tests.awkward import build_edge_case_tables
from tests.support import INPUT_TABLES, Dataset, write_tables

# `awkward` is the generated edge-case dataset, `awkward7` is the same with seed 7, and `empty` has
# no rows. Any other name is a folder in TEST_DATA_DIR. The `-large` suffix runs a dataset with the
# query plans used for large inputs.
DEFAULT_DATASETS = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--datasets", default=DEFAULT_DATASETS, help="comma-separated dataset names"
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("datasets", DEFAULT_DATASETS).split(",")
        metafunc.parametrize("dataset", names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # This zone has a DST transition in the data's time range; no result may depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("docvec tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_plans(spark, monkeypatch):
    """Force large-input code paths on small data: no broadcasts, salted keys and many ranges."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(nearest, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 40)
    monkeypatch.setattr(find, "PROBE_BYTES", 6_000)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **build_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sample():
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def dataset(request, tmp_path):
    name = request.param
    if name.endswith("-large"):
        request.getfixturevalue("large_plans")
        name = name.removesuffix("-large")
    if name == "awkward":
        return request.getfixturevalue("awkward")
    if name.startswith("awkward"):
        seed = int(name.removeprefix("awkward"))
        return write_tables(tmp_path / name, files=3, **build_edge_case_tables(seed))
    if name == "empty":
        return write_tables(tmp_path / "empty", **dict.fromkeys(INPUT_TABLES, ()))
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")
