import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallymark.settings import BROADCAST_BYTES, BUCKET_PATHS, HOT_KEY_ROWS, HUB_PATHS
from tallymark.sources import scratch
from tests import awkward_rows
from tests.support import configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the time zone, so use one with DST and a large UTC offset.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.local.dir", str(tmp_path_factory.mktemp("local")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def generated_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest generated dataset."""
    return generated_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a generated dataset large enough to evaluate estimates and models."""
    return generated_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_rows.TABLES, [])
    )


@pytest.fixture
def as_if_huge(spark):
    """Force small inputs through the large-scale code paths: salted joins and hub shortlists."""
    thresholds = {BROADCAST_BYTES: -1, HOT_KEY_ROWS: 4, HUB_PATHS: 16, BUCKET_PATHS: 10}
    with configured(
        spark, {setting.key: value for setting, value in thresholds.items()}
    ):
        yield


@pytest.fixture
def snapshot_sizes(monkeypatch):
    """Record the row count of each intermediate table, in write order."""
    row_counts, original = [], scratch.Snapshot

    def snapshot_spy(df, count, *args):
        row_counts.append(count)
        return original(df, count, *args)

    monkeypatch.setattr(scratch, "Snapshot", snapshot_spy)
    return row_counts


@pytest.fixture
def shuffled(spark):
    """Provide a helper that calls a function and returns (result, shuffle bytes written)."""
    local_dirs = os.environ.get(
        "SPARK_LOCAL_DIRS", spark.conf.get("spark.local.dir")
    ).split(",")

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in local_dirs:
            for path in Path(local_dir).glob("blockmgr-*/*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    def measure(func):
        # Poll during execution because Spark may delete shuffle files soon after using them.
        baseline, seen = get_shuffle_file_sizes(), {}
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(func)
            while wait([future], timeout=0.05).not_done:
                seen |= get_shuffle_file_sizes()
        seen |= get_shuffle_file_sizes()
        return future.result(), sum(
            size for path, size in seen.items() if path not in baseline
        )

    return measure
