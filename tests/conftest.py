"""Fixtures shared by all tests."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clickwake.session import build_local_session
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session configured to expose cluster behaviour that small data usually hides.

    Shuffle partitions are not coalesced, so keys span multiple chunks, and the time zone is not UTC.
    """
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_local_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request) -> str:
    """Run a test on realistic tables, then on small edge-case tables with ties, nulls and boundary values."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def background():
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, background):
    """Return a function that runs ``check(**params)`` for the current case of a parametrized test.

    Small Spark jobs spend most of their time waiting, so the first case submits all selected cases to a thread pool.
    """
    pool, futures = background

    def run_concurrently(check: Callable[..., None]) -> None:
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(check, **case.callspec.params)
        futures[request.node.nodeid].result()

    return run_concurrently
