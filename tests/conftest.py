import os
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from marketflow.session import build_session
from marketflow.sources.files import Folder
from tests import awkward_rows
from tests.support import make_landing_table, write_landing

_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Far from both UTC and the exchange time zone, to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # The inputs are tiny, so compilation dominates: cache generated classes and skip the optimizing JIT compiler.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_market() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def market() -> str:
    """Return the path to a market dataset large enough for the models to learn its signal."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_market(small_market, tmp_path_factory) -> str:
    """Return the path to the small market dataset extended with edge-case rows."""
    return write_landing(
        tmp_path_factory.mktemp("awkward"),
        small_market,
        **awkward_rows.build_edge_case_tables(),
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples using a landing table's schema."""
    return lambda name, rows: spark.createDataFrame(make_landing_table(name, rows))


@pytest.fixture
def store_folder(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_values = {}

    def override_settings(values: dict) -> None:
        for key, value in values.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(settings):
    """Spread even tiny tables across many partitions and Arrow batches to simulate large inputs."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})


@pytest.fixture
def stop_before():
    """Return a context manager that fails the n-th write to a table, before staging completes or during the move."""

    @contextmanager
    def inject_failure(table: str, write: int = 1, moved: int | None = None):
        staged_writes = []
        move_counter = count()
        original_rename = Folder.rename

        def failing_rename(folder: Folder, name: str, new_name: str) -> None:
            if completes_staging := new_name.startswith(f"_staging/{table}/ready"):
                staged_writes.append(name)
            if len(staged_writes) == write and name.startswith(f"_staging/{table}/"):
                if (
                    completes_staging
                    if moved is None
                    else not completes_staging and next(move_counter) == moved
                ):
                    raise OSError("simulated stop")
            original_rename(folder, name, new_name)

        with mock.patch.object(Folder, "rename", failing_rename), pytest.raises(
            Exception, match="simulated stop"
        ):
            yield

    return inject_failure
