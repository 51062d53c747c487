"""Shared fixtures: the Spark session and the data directories for end-to-end query tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from estiva.operators import joins
from estiva.session import settings
from tests.support.awkward_tables import write_awkward_tables, write_empty_tables
from tests.support.sessions import CLUSTER_LIKE_CONF, create_spark_session

DEFAULT_TABLES = "sf0.01,awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="the data folders for the query tests: names in TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", DEFAULT_TABLES).split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_spark_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory) -> dict[str, str]:
    data_dirs = {}
    for name, write_tables in (
        ("awkward", write_awkward_tables),
        ("empty", write_empty_tables),
    ):
        data_dirs[name] = str(tmp_path_factory.mktemp(name))
        write_tables(Path(data_dirs[name]))
    return data_dirs


@pytest.fixture
def data_dir(request, made_up_tables) -> str:
    """Return a data directory. Synthetic data uses cluster settings to cover other code paths."""
    if request.param not in made_up_tables:
        return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    request.getfixturevalue("like_a_cluster")
    return made_up_tables[request.param]


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Force large-scale query plans: multiple partitions, salted hot keys, no broadcast joins."""
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 3)
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
