import os
from pathlib import Path

import pytest

from assayer.plans.sizing import MIN_SLICE_ROWS_CONFIG_KEY
from assayer.session import build_session
from assayer.sources.schemas import TABLE_SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import session_settings, write_tables

# The suite runs thousands of tiny queries, so minimize UI history and memory allocation.
SMALL_QUERY_SETTINGS = {
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            **SMALL_QUERY_SETTINGS,
            # A zone with a half-hour UTC offset and DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def tiny_slices(spark):
    """Treat a few dozen rows as a hot key, so that small inputs exercise the skew-handling code paths."""
    with session_settings(spark, {MIN_SLICE_ROWS_CONFIG_KEY: "10"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def any_layout(request):
    """Run a test both with and without hot-key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
