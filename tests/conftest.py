import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from placetally.settings import Settings
from placetally.sources.tables import TABLE_SCHEMAS
from tests.odd_tables import odd_tables
from tests.support import write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session with a large UTC offset and a Turkish locale to expose time zone and locale dependencies."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Duser.language=tr -Duser.country=TR")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables().items():
        write_parquet(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table except ``categories`` is empty, and return its path."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, rows in odd_tables().items():
        write_parquet(
            data_dir / f"{name}.parquet",
            TABLE_SCHEMAS[name],
            rows if name == "categories" else [],
        )
    return str(data_dir)


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    root = tmp_path / "job root"
    return Settings.under(
        str(root),
        database=f"test_{uuid.uuid4().hex}",
        warehouse=str(root / "warehouse"),
    )
