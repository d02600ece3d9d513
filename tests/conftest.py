"""Shared Spark session and dataset fixtures."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up, plans
from tillworks import build_session
from tillworks.runtime import SMALL_TABLE_SETTING

# Datasets that every job is tested on, mapped to their session fixtures. The edge-case tables use cluster-scale plans.
CASES = {
    "year_of_sales": "spark",
    "awkward_tables": "at_scale",
    "single_purchase": "spark",
    "empty_tables": "spark",
}

_OUTCOME = pytest.StashKey[Future]()


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("background") is not None)


@pytest.fixture(scope="session", autouse=True)
def watched_writes():
    with pytest.MonkeyPatch.context() as monkeypatch:
        plans.capture_write_plans(monkeypatch)
        yield


@pytest.fixture(scope="session", autouse=True)
def background_tests(request, tmp_path_factory, watched_writes):
    """Submit ``background`` tests to a thread pool up front, since a single small Spark job leaves most cores idle.

    Only fixtures visible to the first test can be resolved here. Tests that need any other fixture run sequentially.
    """

    def resolve_fixture(name: str):
        return (
            tmp_path_factory.mktemp("background")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(6)
    for item in request.session.items:
        if item.get_closest_marker("background"):
            params = item.callspec.params if hasattr(item, "callspec") else {}
            fixture_names = (
                inspect.signature(item.function).parameters.keys() - params.keys()
            )
            with suppress(pytest.FixtureLookupError):
                kwargs = params | {
                    name: resolve_fixture(name) for name in fixture_names
                }
                item.stash[_OUTCOME] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for an already submitted background test and report its result instead of rerunning it."""
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny stages, too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Create a session that forces large-table plans by disabling automatic broadcasts and single-task fast paths."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def year_of_sales(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def single_purchase(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("single"), **made_up.single_purchase()
    )


@pytest.fixture(scope="session")
def cases(request) -> dict[str, tuple[SparkSession, str]]:
    """Map each dataset in ``CASES`` to its session and input directory."""
    resolve_fixture = request.getfixturevalue
    return {
        dataset: (resolve_fixture(session), resolve_fixture(dataset))
        for dataset, session in CASES.items()
    }
