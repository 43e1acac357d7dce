import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farelake.queries import get_all_queries
from farelake.session import build_session
from farelake.sources.folders import Folder
from farelake.sources.warehouse import Layers, Warehouse
from tests.awkward_tables import generate_edge_case_rows, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a cluster-like session: failed tasks are retried and Python workers cannot import the library."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Map each `name` parameter in the module's tests to a future running that query on `tables`.

    The Spark jobs are small, so several queries run concurrently.
    """
    queries = get_all_queries()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, tables).toArrow(), queries[name]
            )
            for name in dict.fromkeys(case["name"] for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), Layers.private())
