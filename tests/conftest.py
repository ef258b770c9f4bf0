import os
import random
import uuid

import pytest

from takerate.scratch import materialize
from takerate.session import get_or_create_session
from takerate.sources.tables import SCHEMAS
from takerate.sources.warehouse import Warehouse
from tests.marketplace import (
    BASIC_ORDERS,
    DIMENSIONS,
    to_arrow_table,
    build_edge_case_tables,
    write_tables,
)

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        # Use a zone with daylight saving time to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return get_or_create_session("takerate tests", settings=settings)


def generated_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"set TEST_DATA_DIR to the folder that holds the generated tables in {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def basic_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("basic"), DIMENSIONS | BASIC_ORDERS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def source(spark):
    """Return a factory that builds a DataFrame from a source table name and rows."""
    return lambda name, rows: spark.createDataFrame(
        to_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a materialized DataFrame from rows and a schema."""
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.fixture
def rng():
    return random.Random(1)
