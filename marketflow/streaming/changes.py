"""Idempotent streaming output, partitioned by micro-batch ID.

If a stream stops before committing a batch, Spark replays it with the same ID and rows. Each batch therefore writes
only its own ``batch=<id>`` partition and reads only the output of earlier batches, so a replay gives the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from marketflow.schemas import LONG, struct_of
from marketflow.sources.store import Store

# Number of batches between full snapshots of a state table. This bounds how far back a lookup has to read.
RESTATE_EVERY = 50


class BatchTable:
    """A table with one partition per micro-batch."""

    def __init__(self, store: Store, name: str, schema: StructType):
        self.columns = schema.names
        self._table = store.table(
            name, StructType([*schema, *struct_of(batch=LONG)]), {"batch": col("batch")}
        )

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch's partition has been written."""
        return self._table.has(f"batch={batch}")

    def write(self, df: DataFrame, batch: int) -> None:
        """Overwrite this batch's partition with ``df``."""
        if self.has_batch(batch + 1):
            raise ValueError(
                f"{self._table.path} is ahead of the stream's checkpoint; give a new stream a new store"
            )
        self._table.replace_partitions(df.withColumn("batch", lit(batch)), [batch])

    def read(self, batches: range | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._table.read(batches).drop("batch")

    def current(self, key: list[str]) -> DataFrame:
        """Treat the table as a changelog and return the latest row for each key."""
        return self._latest(self._table.read(), key)

    def _latest(self, df: DataFrame, key: list[str]) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(max_by(struct(*self.columns), "batch").alias("row"))
            .select("row.*")
        )


class SymbolState(BatchTable):
    """A changelog of per-symbol state, which later batches read to restore each symbol's state."""

    def before(self, batch: int, symbols: DataFrame | None = None) -> DataFrame:
        """Return each symbol's latest state before ``batch``, optionally filtered to ``symbols``."""
        df = self._table.read(
            range(max(0, batch - 1) // RESTATE_EVERY * RESTATE_EVERY, batch)
        )
        return self._latest(
            df if symbols is None else df.join(symbols, "symbol", "left_semi"),
            ["symbol"],
        )

    def write(self, df: DataFrame, batch: int) -> None:
        """Write this batch's state updates, with a full snapshot every ``RESTATE_EVERY`` batches."""
        if batch and batch % RESTATE_EVERY == 0:
            df = df.select(self.columns).unionByName(
                self.before(batch).join(df, "symbol", "left_anti")
            )
        super().write(df, batch)

    def now(self) -> DataFrame:
        """Return the current state of every symbol."""
        return self.before(max(self._table.partitions(), default=-1) + 1)
