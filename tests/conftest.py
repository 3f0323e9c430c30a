import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a function that runs ``check(**parameters)`` concurrently for all selected cases of a test.

    A single case would leave most cores idle. The function returns a mapping of case ID to future.
    """
    with ThreadPoolExecutor(6) as pool:

        def submit_cases(test_func, check) -> dict:
            cases = [
                item.callspec
                for item in request.session.items
                if item.function is test_func
            ]
            return {case.id: pool.submit(check, **case.params) for case in cases}

        yield submit_cases
        pool.shutdown(cancel_futures=True)
