from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from courtline.operators.skew import HOT_KEY_MIN_ROWS_CONF
from courtline.session import build_session
from courtline.storage.warehouse import Warehouse
from tests.support.collisions import write_colliding_tables
from tests.support.documents import write_edge_case_documents
from tests.support.messy import write_empty_tables, write_messy_tables
from tests.support.runs import QueryRun
from tests.support.seasons import write_mispriced_league, write_small_league


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            # Far from UTC and with daylight saving, so that any reliance on the session's zone shows.
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def league_dir(data_root) -> str:
    """The tables of one full league."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    """The tables of a league of three teams."""
    return str(data_root / "sf0.001")


@pytest.fixture
def set_conf(spark):
    """Change session settings for one test."""
    before = {}

    def change(settings):
        for name, value in settings.items():
            before.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def messy_dir(league_dir, tmp_path_factory) -> str:
    """The league's tables, shuffled, with nulls and NaNs sprinkled in and one hot key in each."""
    target = tmp_path_factory.mktemp("messy")
    write_messy_tables(Path(league_dir), target)
    return str(target)


@pytest.fixture(scope="session")
def colliding_dir(tmp_path_factory) -> str:
    """Tiny random tables full of ties, extremes and contradictions."""
    target = tmp_path_factory.mktemp("colliding")
    write_colliding_tables(target)
    return str(target)


@pytest.fixture(scope="session")
def documents_dir(tmp_path_factory) -> str:
    """A few snapshots and pages with every kind of flaw."""
    target = tmp_path_factory.mktemp("documents")
    write_edge_case_documents(target)
    return str(target)


@pytest.fixture(scope="session")
def small_league_dir(tmp_path_factory) -> str:
    """Logs and quotes of four teams, with odd rows among them."""
    target = tmp_path_factory.mktemp("small_league")
    write_small_league(target)
    return str(target)


@pytest.fixture(scope="session")
def beatable_league_dir(tmp_path_factory) -> str:
    """Logs of four teams, and lines that a bettor can learn to beat."""
    target = tmp_path_factory.mktemp("beatable_league")
    write_mispriced_league(target)
    return str(target)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    """Tables without any rows."""
    target = tmp_path_factory.mktemp("empty")
    write_empty_tables(Path(tiny_dir), target)
    return str(target)


@pytest.fixture(scope="module")
def started_runs(request, spark):
    """Start the queries of all of a module's selected tests, as one small query leaves most cores idle.

    The league's tables get a session with Spark's own defaults. The messy ones get one that splits
    even small hot keys.
    """
    eager_to_split = spark.newSession()
    eager_to_split.conf.set(HOT_KEY_MIN_ROWS_CONF, "10")
    eager_to_split.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )
    sessions = {"league": spark.newSession(), "messy": eager_to_split}
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and "run" in item.fixturenames
    ]

    def fetch(query, tables, data_dir):
        return query(sessions.get(tables, spark), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        started = {}
        for query, tables in (item.callspec.params["run"] for item in selected):
            data_dir = request.getfixturevalue(f"{tables}_dir")
            started[query, tables] = QueryRun(
                query.__name__, data_dir, pool.submit(fetch, query, tables, data_dir)
            )
        yield started
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> QueryRun:
    return started_runs[request.param]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
