import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables
from tests.helpers import explain_plan, write_tables
from watchledger.operators.skew import ROWS_PER_TASK
from watchledger.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="draws other corner cases"
    )
    parser.addoption(
        "--tables", help="a folder of tables to compare the jobs on, in place of sf0.01"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with its own DST transitions to expose any session time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    logging.getLogger("py4j").setLevel(logging.ERROR)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(request) -> str:
    return request.config.getoption("--tables") or str(
        request.getfixturevalue("data_dir") / "sf0.01"
    )


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(request, tmp_path_factory) -> str:
    tables = generate_edge_case_tables(request.config.getoption("--awkward-seed", 1))
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(params=["awkward", pytest.param("typical", marks=pytest.mark.slow)])
def location(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows_per_task(spark):
    """Yield a setter for the group split threshold, so small inputs exercise skew handling."""
    yield lambda max_rows: spark.conf.set(ROWS_PER_TASK, str(max_rows))
    spark.conf.unset(ROWS_PER_TASK)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written, including intermediate results."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(explain_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
