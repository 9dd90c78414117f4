from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from tests.support import invented

SYNTHETIC_DATASETS = {
    "awkward": invented.awkward,
    "one-class": invented.one_class,
    "empty": invented.empty,
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help=f"tables to check every query on: one of {', '.join(SYNTHETIC_DATASETS)}, "
        "or a folder in $TEST_DATA_DIR such as sf0.01; may be repeated (default: awkward)",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", None) or ["awkward"]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.unix.domain.socket.enabled", "true")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a function that resolves a dataset's directory, writing synthetic datasets on first use."""

    @cache
    def get_dataset_dir(name: str) -> str:
        if name in SYNTHETIC_DATASETS:
            return invented.write(
                SYNTHETIC_DATASETS[name](), tmp_path_factory.mktemp(name)
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return get_dataset_dir


@pytest.fixture(scope="session")
def tables(request: pytest.FixtureRequest, folder_of: Callable[[str], str]) -> str:
    return folder_of(request.param)


@pytest.fixture(scope="session")
def awkward(folder_of: Callable[[str], str]) -> str:
    return folder_of("awkward")


@pytest.fixture(scope="session")
def sample(folder_of: Callable[[str], str]) -> str:
    """Return the directory of the sample dataset (about 2,000 vectors in 42 classes)."""
    return folder_of("sf0.01")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
