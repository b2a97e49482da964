"""Shared fixtures for Spark sessions, datasets and empty warehouses."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up, support
from tillhouse.sources.warehouse import Table, Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return support.start_session()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session configured so that small inputs exercise the code paths for very large tables."""
    return support.create_session_with_settings(spark, support.STRESS_SETTINGS)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_dataset(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["made_up", "sf0.1"])
def trading_data(
    request,
    spark: SparkSession,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return the path of a dataset (synthetic or sf0.1) large enough to evaluate estimates and models."""
    if request.param == "made_up":
        return made_up.write_dataset(
            tmp_path_factory.mktemp("trading"), made_up.generate_sales_tables()
        )
    return str(data_root / request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(warehouse: Warehouse) -> Table:
    return warehouse.table("layer", "rows")
