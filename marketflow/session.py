"""Spark session setup and helpers for checkpointing, caching, repartitioning and concurrent execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session ID, setting key) to the original value, followed by the overrides that are still active.
_changes: dict[tuple[str, str], list[str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs. None of the defaults affect results."""
    builder = SparkSession.builder.appName("marketflow").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    override_key = spark._jsparkSession.sessionUUID(), key
    with _overrides_lock:
        values = _changes.get(override_key) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        _changes[override_key] = [*values, value]
    try:
        yield
    finally:
        with _overrides_lock:
            values = _changes.pop(override_key)
            del values[-1 - values[::-1].index(value)]
            if len(values) > 1:
                _changes[override_key] = values
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Blocks may overlap across threads; the original values are restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="marketflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/marketflow-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that several steps can reuse it without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back. The files are deleted on application exit.

    Use instead of :func:`materialize` for a large result whose partitioning does not matter, so that downstream steps
    benefit from column pruning and vectorized reads.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    rows.write.parquet(scratch_path)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for the duration of a ``with`` block, preserving partitioning and order."""
    try:
        rows.persist(StorageLevel.DISK_ONLY).count()
        yield rows
    finally:
        rows.unpersist()


def repartition_by_key(rows: DataFrame, key: str, min_tasks: int = 1) -> DataFrame:
    """Repartition ``rows`` by ``key`` to increase parallelism before a compute-heavy step.

    By default, Spark sizes tasks by input bytes, which would give such a step too few tasks.
    """
    return rows.repartition(
        max(
            min_tasks,
            2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        key,
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable, max_workers: int = 8
) -> list:
    """Run independent steps in a thread pool to make use of otherwise idle cores.

    Returns the results in submission order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
