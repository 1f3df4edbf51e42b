import os

import pytest
from pyspark.sql import SparkSession

from claimsift.sources.registry import ModelRegistry
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving, to catch code that assumes UTC."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Generated edge-case tables with ties, nulls, duplicates, skewed keys and extreme values."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir, like=tiny_dir)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    """Parametrize a test over the standard and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "registry"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
