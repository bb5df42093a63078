"""Shared pytest fixtures for Spark sessions and shop test data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tagloom.session import ROWS_PER_TASK_KEY, session_builder
from tagloom.streaming.job import Job
from tests.awkward import EdgeCaseGenerator
from tests.support import ShopFixture, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("tagloom tests")
        .master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session that forces large-scale plans on small data: skew handling, no auto-broadcast."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, "4")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def narrow(spark: SparkSession) -> SparkSession:
    """A session with only two shuffle partitions, since each one adds state store overhead."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop(tmp_path) -> ShopFixture:
    return ShopFixture(tmp_path / "tables", data_dir("sf0.01"))


@pytest.fixture
def job(tmp_path) -> Iterator[Job]:
    streaming_job = Job(str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    yield streaming_job
    streaming_job.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    edge_case_shop = ShopFixture(tmp_path_factory.mktemp("awkward"), data_dir("sf0.01"))
    EdgeCaseGenerator(edge_case_shop, seed=1).queue(messages=700, changes=900)
    return edge_case_shop.deliver()


@pytest.fixture(scope="module")
def side_by_side(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Run a test's selected cases concurrently, since small Spark jobs leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:

        def submit_cases(
            test_func: Callable, run_case: Callable[[str], object]
        ) -> dict[str, Future]:
            selected_items = (
                item for item in request.session.items if item.function is test_func
            )
            case_names = [item.callspec.params["name"] for item in selected_items]
            return {name: pool.submit(run_case, name) for name in case_names}

        yield submit_cases
        pool.shutdown(cancel_futures=True)
