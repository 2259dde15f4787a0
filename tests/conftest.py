"""Shared fixtures for the Spark session and test archives."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorewire.settings import session_settings
from tests.messy import LARGE_SCALE_SETTINGS, generate_messy_archive

# The tests run many short jobs, which finish faster without the optimizing (C2) JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.default.parallelism", 2)
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config("spark.checkpoint.dir", base_dir / "checkpoints")
        .config("spark.sql.warehouse.dir", base_dir / "warehouse")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


@pytest.fixture(params=["as_if_small", "as_if_large"])
def either_scale(request, spark) -> Iterator[None]:
    """Run a test once with the query plans for small inputs and once with those for large inputs."""
    with session_settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "as_if_large" else {}
    ):
        yield


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample archives", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return generate_messy_archive(seed=1).write(
        tmp_path_factory.mktemp("messy"), files=3
    )


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request) -> str:
    """Run a test once on a sample archive and once on the generated messy archive."""
    return request.getfixturevalue(request.param)
