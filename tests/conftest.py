import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tabwright.session import build_session
from tests.harsh_tables import write_edge_case_tables
from tests.support import connect


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def harsh_dir(data_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("harsh"))
    write_edge_case_tables(data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="session")
def harsh_duck(harsh_dir):
    return connect(harsh_dir)


@pytest.fixture(scope="session")
def started():
    """Yield a shared thread pool and a dict of submitted futures keyed by test case."""
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started):
    """Provide a function that returns ``fn(**params)`` for the current parametrized test case.

    The first call submits all selected cases of the test to the thread pool so that they run concurrently.
    """
    pool, futures = started

    def get_result(fn):
        if request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {case: pool.submit(fn, **case.callspec.params) for case in cases}
            )
        return futures[request.node].result()

    return get_result


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows; single-column rows may be bare values."""

    def create_df(schema: str, rows):
        return spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df
