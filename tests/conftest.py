from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterbook import Inputs, build_session
from meterbook.sinks import scratch
from meterbook.sinks.files import HadoopPath
from tests.awkward import generate_edge_case_tables
from tests.compare import get_physical_plan
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Usage timestamps are timezone-naive, so a half-hour offset and DST must have no effect.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session configuration for one test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Inputs]:
    """Return a factory that builds ``Inputs`` from rows by table name; other tables are empty."""
    return lambda **rows_by_table: Inputs.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), **rows_by_table)
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> HadoopPath:
    return HadoopPath(spark, str(tmp_path))


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that captures the plans of a query's intermediate tables and its result."""
    plans, original_stored = [], scratch._stored

    def record_plan_and_store(df, folder):
        plans.append(get_physical_plan(df))
        return original_stored(df, folder)

    def capture_plans(query, data_dir):
        final_plan = get_physical_plan(query(spark, data_dir))
        return [*plans, final_plan]

    monkeypatch.setattr(scratch, "_stored", record_plan_and_store)
    return capture_plans
