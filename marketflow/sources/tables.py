"""Tables stored as plain directories of files: ``spark.read`` on ``<store>/<table>`` returns exactly the current rows.

Plain Parquet has no ``MERGE``, and a job must not overwrite its own input. New data is therefore written under
``<store>/_staging`` and renamed into place only once complete, either whole or partition by partition. This works like
Spark's dynamic partition overwrite, with two differences: the next writer completes an interrupted commit from the
staged data, and replaced data is archived under ``<store>/_superseded`` instead of being deleted. Each table assumes a
single writer at a time.
"""

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketflow.operators.lookups import split_by_key_range
from marketflow.sources.files import (
    Folder,
    read_files,
    create_small_dataframe,
    write_files,
)

_log = logging.getLogger(__name__)

STAGING, SUPERSEDED = "_staging", "_superseded"

# Commit modes: overwrite the whole directory, overwrite only the staged partitions, or append files.
WHOLE = "whole"
PARTITIONS = "partitions"
FILES = "files"

# Below this average row count per file, compaction is worth the shuffle.
LEAST_FILE_ROWS = 10_000


class StoreFolder(Folder):
    """A table or model directory in a store. Writes are staged, so a failed write cannot corrupt it."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, partition_levels: int = 0
    ):
        super().__init__(spark, f"{root}/{name}")
        self.spark = spark
        self._root = Folder(spark, root)
        self._name = name
        self._partition_levels = partition_levels

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self.has("")

    def is_half_written(self) -> bool:
        """Return whether a commit is in progress or was interrupted."""
        return bool(self._staged())

    @contextmanager
    def writing(self, mode: str = WHOLE) -> Iterator[Folder]:
        """Yield a new staging directory, and commit its contents unless the block raises."""
        attempt_dir = f"{STAGING}/{self._name}/attempt-{uuid.uuid4().hex}"
        yield Folder(self.spark, f"{self._root.path}/{attempt_dir}")
        self.finish_commit()
        self._root.rename(attempt_dir, f"{STAGING}/{self._name}/ready-{mode}")
        self.finish_commit()
        _log.info("wrote %s", self.path)

    def finish_commit(self) -> None:
        """Complete any pending commit by moving the remaining staged data into place."""
        for staging_dir in self._staged():
            archive_dir = (
                f"{SUPERSEDED}/{self._name.replace('/', '-')}/{uuid.uuid4().hex}"
            )
            if staging_dir.endswith(WHOLE) or not self.exists():
                subpaths = [""]
            else:
                pattern = (
                    "/*=*" * self._partition_levels
                    + "/part-*" * staging_dir.endswith(FILES)
                )
                subpaths = [
                    path.removeprefix(staging_dir)
                    for path in self._root.glob(staging_dir + pattern)
                ]
            for subpath in subpaths:
                if self._root.has(self._name + subpath):
                    self._root.rename(self._name + subpath, archive_dir + subpath)
                self._root.rename(staging_dir + subpath, self._name + subpath)
            if self._root.has(staging_dir):
                self._root.rename(staging_dir, f"{archive_dir}/_emptied")

    def _staged(self) -> list[str]:
        return self._root.glob(f"{STAGING}/{self._name}/ready-*")


class Table(StoreFolder):
    """A file-based table with an explicit schema.

    ``layout`` maps partition column names, top level first, to non-null integer expressions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        layout: Mapping[str, Column] | None = None,
        file_format: str = "parquet",
    ):
        self.schema = schema
        self.layout = dict(layout or {})
        self.file_format = file_format
        self.partition_name, self.partition = next(
            iter(self.layout.items()), (None, None)
        )
        super().__init__(spark, root, name, len(self.layout))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the given top-level partitions. The result is valid until its files are replaced."""
        folders = (
            [""]
            if partitions is None
            else [f"{self.partition_name}={value}" for value in partitions]
        )
        if paths := [f"{self.path}/{folder}" for folder in folders if self.has(folder)]:
            df = read_files(
                self.spark, paths, self.schema, self.file_format, basePath=self.path
            )
            return df.select(self.schema.names)
        return create_small_dataframe(self.spark, [], self.schema)

    def partitions(self) -> list[int]:
        """List the table's top-level partition values."""
        return sorted(
            int(name.partition("=")[2])
            for name in self.glob(f"{self.partition_name}=*")
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the top-level partition values of ``df``. They are calendar periods, so the result is small."""
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, WHOLE)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(df, FILES)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions_to_clear: Collection[int] = (),
        grouped: DataFrame | None = None,
    ) -> None:
        """Overwrite the leaf partitions present in ``df``, and truncate any ``partitions_to_clear`` that get no rows.

        ``grouped`` holds additional rows, already clustered to produce large files, that are written without a shuffle.
        """
        self._write(df, PARTITIONS, partitions_to_clear, grouped)

    def upsert(self, df: DataFrame, key: list[str]) -> None:
        """Upsert ``df`` into a partitioned table, fully replacing existing rows with the same key.

        Only the affected partitions are rewritten. ``df`` must be unique on ``key`` and should be materialized, since
        it is read several times.
        """
        if partitions := self.partitions_of(df):
            in_range_df, unchanged_df = split_by_key_range(
                self.read(partitions), df, key
            )
            merged_df = in_range_df.join(df, key, "left_anti").unionByName(
                df.select(self.schema.names)
            )
            self.rewrite(partitions, unchanged_df, merged_df)

    def rewrite(
        self, partitions: Collection[int], unchanged_df: DataFrame, df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``df`` plus ``unchanged_df``, the rows retained from the table's own files.

        Unchanged rows are copied without a shuffle, unless the existing files are small enough to need compaction.
        """
        existing_df = self.read(partitions)
        if existing_df.count() > LEAST_FILE_ROWS * len(existing_df.inputFiles()):
            self.replace_partitions(df, partitions, grouped=unchanged_df)
        else:
            self.replace_partitions(unchanged_df.unionByName(df), partitions)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        partitions_to_clear: Collection[int] = (),
        grouped: DataFrame | None = None,
    ) -> None:
        df = df.select(self.schema.names).withColumns(self.layout)
        if derived_partition_cols := [
            name for name in self.layout if name not in self.schema.names
        ]:
            # Rebalancing coalesces small partitions into a few files and splits large ones across many tasks.
            df = df.hint("rebalance", *derived_partition_cols)
        if grouped is not None:
            df = df.unionByName(
                grouped.select(self.schema.names).withColumns(self.layout)
            )
        with self.writing(mode) as staging_dir:
            write_files(df, staging_dir.path, self.file_format, list(self.layout))
            for value in partitions_to_clear:
                staging_dir.make_folder(f"{self.partition_name}={value}")
