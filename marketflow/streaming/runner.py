"""Run streaming jobs against a watched directory or a replay of a landing table."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from marketflow.session import changed_settings
from marketflow.sources.files import Folder, write_files
from marketflow.sources.landing import INPUT_SCHEMAS
from marketflow.sources.store import Store
from marketflow.sources.tables import StoreFolder

BatchHandler = Callable[[DataFrame, int], None]

# Streams must not drop late rows, so none has a watermark. State is therefore unbounded and is kept on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For each streamable table, a numeric expression that increases with arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "minute_bars": "seq",
    "quote_polls": "seq",
    "quote_frames": "frame_id",
    "news_feeds": "feed_id",
    "news_articles": "id",
    "macro_closes": "unix_date(date)",
}


@dataclass(frozen=True)
class Intake:
    """Input and trigger configuration for a streaming job.

    Attributes:
        inbox: the directory of incoming Parquet files, read oldest first. A job with several inputs uses a
            subdirectory named after each. If unset, the landing tables are replayed.
        interval: a trigger interval such as ``1 minute`` at which to keep polling the inbox. If unset, the job
            processes the files that arrived since its last run and returns.
        batch_bytes: the maximum bytes read from the inbox per micro-batch, for jobs that accept out-of-order rows.
        replay_batches: the number of micro-batches to split a replayed table into.
    """

    inbox: str | None = None
    interval: str | None = None
    batch_bytes: int | None = None
    replay_batches: int = 3

    def undivided(self) -> "Intake":
        """Return a copy that reads all available files in one micro-batch, for jobs that depend on arrival order.

        Files that arrive together may hold interleaved rows, so splitting them would make some rows appear late.
        """
        return replace(self, batch_bytes=None)


def foreach_batch_sink(
    stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
) -> DataStreamWriter:
    """Return a sink that calls ``handler(df, batch)``. The last batch may be reprocessed after a restart."""
    return stream.writeStream.outputMode(output_mode).foreachBatch(handler)


def run_stream(
    store: Store,
    tables: Sequence[str],
    intake: Intake,
    sinks: dict[str, Callable[..., DataStreamWriter]],
) -> None:
    """Run each named sink with one input stream per table. Each resumes from its own checkpoint in the store."""
    replay_path = f"replays/{next(iter(sinks))}"
    inbox, trigger, options = (
        intake.inbox or f"{store.root}/{replay_path}/inbox",
        {"availableNow": True},
        {},
    )
    if intake.inbox and intake.batch_bytes:
        options = {"maxBytesPerTrigger": intake.batch_bytes}
    if intake.inbox and intake.interval:
        trigger = {"processingTime": intake.interval}

    def read_stream(table: str) -> DataFrame:
        input_path = inbox if intake.inbox and len(tables) == 1 else f"{inbox}/{table}"
        if input_path != inbox:
            Folder(store.spark, inbox).make_folder(table)
        return store.spark.readStream.load(
            input_path,
            "parquet",
            INPUT_SCHEMAS[table],
            recursiveFileLookup=True,
            **options,
        )

    for _ in (
        [inbox]
        if intake.inbox
        else _stage_replay_batches(store, tables, replay_path, intake.replay_batches)
    ):
        _run_queries(
            store,
            {
                name: sink(*map(read_stream, tables)).trigger(**trigger)
                for name, sink in sinks.items()
            },
        )


def _run_queries(store: Store, writers: dict[str, DataStreamWriter]) -> None:
    """Run the queries until all terminate. If one fails, stop the others and raise its error."""
    queries = []
    try:
        with changed_settings(store.spark, _ROCKSDB_STATE_SETTINGS):
            for name, writer in writers.items():
                queries.append(
                    writer.option(
                        "checkpointLocation", f"{store.root}/checkpoints/{name}"
                    ).start()
                )
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _stage_replay_batches(
    store: Store, tables: Sequence[str], replay_path: str, num_batches: int
) -> Iterator[None]:
    """Stage landing tables in the replay inbox one partition at a time, in arrival order, yielding after each.

    The tables are partitioned once, in parallel. A resumed replay first processes the files already in its inbox.
    """
    pending_dir = StoreFolder(store.spark, store.root, f"{replay_path}/waiting")
    replay_dir = Folder(store.spark, f"{store.root}/{replay_path}")
    if pending_dir.exists():
        yield
    else:
        with pending_dir.writing() as staging_dir:
            for table in tables:
                df, arrival_order = store.read(table), expr(
                    _ARRIVAL_ORDER_COLUMNS[table]
                )
                quantiles = [index / num_batches for index in range(1, num_batches + 1)]
                boundaries = (
                    df.agg(percentile_approx(arrival_order, quantiles, 100)).first()[0]
                    or []
                )
                partition_id = sum(
                    (
                        (arrival_order > boundary).cast("int")
                        for boundary in boundaries[:-1]
                    ),
                    lit(0),
                )
                write_files(
                    df.withColumn("part", partition_id),
                    f"{staging_dir.path}/{table}",
                    "parquet",
                    ["part"],
                )
    for index in sorted(
        {int(name.rpartition("=")[2]) for name in pending_dir.glob("*/part=*")}
    ):
        for name in pending_dir.glob(f"*/part={index}"):
            replay_dir.rename(f"waiting/{name}", f"inbox/{name}")
        yield
