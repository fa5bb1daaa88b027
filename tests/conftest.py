import os
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from cellweave.runtime import MAX_BROADCAST_BYTES_KEY, CHECKPOINT_DIR_KEY
from cellweave.session import build_session
from cellweave.sources.tables import table_path
from tests import made_up

pytest.register_assert_rewrite("tests.brute_force", "tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A Spark session with broadcasting disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small():
    """Path to sample tables with about 50 cells."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Path to sample tables with about 500 cells."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Path to small synthetic tables that cover edge cases."""
    return made_up.write(
        tmp_path_factory.mktemp("messy"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return made_up.write(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in made_up.COLUMNS}
    )


@pytest.fixture(scope="session")
def local():
    """Return a function that reads a table into a pandas DataFrame."""
    return lambda data_dir, name: pd.read_parquet(table_path(data_dir, name))


@pytest.fixture(scope="module")
def pool():
    """A thread pool for running jobs concurrently, since scheduling overhead dominates on small tables."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def start_jobs(pool):
    """Run ``name -> (job, *args)`` concurrently. Return a function that waits for a named result as a pandas DataFrame."""

    def submit_jobs(calls):
        futures = {
            name: pool.submit(lambda job, *args: job(*args).toArrow(), *call)
            for name, call in calls.items()
        }
        return lambda name: futures[name].result().to_pandas()

    return submit_jobs
