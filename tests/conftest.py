"""Shared fixtures for the Spark session, test datasets and write failure injection."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadlag.session import build_session
from roadlag.storage.paths import SharedPath
from roadlag.storage.warehouse import Warehouse
from tests.builders import write_tables
from tests.compare import connect_duckdb
from tests.odd_tables import write_dirty_copy


def _get_data_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to catch local-time arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Fail the test if a join degenerates into a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(_get_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(_get_data_dir("sf0.1"))


@pytest.fixture(scope="session")
def data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the sf0.01 dataset with added nulls and duplicate rows."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_dirty_copy(_get_data_dir("sf0.01"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def duck(data: str):
    with connect_duckdb(data) as connection:
        yield connection


@pytest.fixture
def warehouse_of(spark: SparkSession, tmp_path: Path) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from a source directory or from tables given as lists of dicts."""

    def make_warehouse(source: str | None = None, **tables: list[dict]) -> Warehouse:
        return Warehouse(
            spark,
            str(tmp_path / "warehouse"),
            source or write_tables(tmp_path / "source", **tables),
        )

    return make_warehouse


@pytest.fixture
def stopped_before(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[..., AbstractContextManager]:
    """Inject and expect a failure on a table's n-th write, after its files are written but before the commit."""
    original_create_text = SharedPath.create_text

    @contextmanager
    def fail_before_commit(table: str, fail_on_write: int = 1) -> Iterator[None]:
        commit_attempts = []

        def failing_create_text(path: SharedPath, text: str) -> None:
            if f"/{table}/_versions/" in str(path):
                commit_attempts.append(path)
                if len(commit_attempts) >= fail_on_write:
                    raise RuntimeError("stopped by the test")
            original_create_text(path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(SharedPath, "create_text", failing_create_text)
            yield

    return fail_before_commit
