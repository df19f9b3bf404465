"""File readers and writers, plus the few file system operations that Spark does not expose."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, concat_ws
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.session import changed_settings

# Reader and writer options that let all strings and nulls round-trip unchanged.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
    "parquet": {"compression": "zstd"},
}

# Empty marker file indicating that the CSV files in its directory contain values with line breaks.
MULTI_LINE_MARKER = "_MULTI_LINE"

# Set above the 32 files that Spark assigns to a read task by default. A task that writes more partitions than this
# limit falls back to sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted parameters.

    Using Arrow embeds the rows in the query plan, so no Python worker is needed.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    file_format: str,
    **options: str,
) -> DataFrame:
    """Read CSV, JSON Lines or Parquet files with an explicit schema.

    A CSV file is rejected unless its header matches the schema's column names and order. Any line ending is accepted.
    CSV files are splittable across tasks unless their directory contains the ``MULTI_LINE_MARKER`` file.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if file_format == "csv" and any(
        Folder(spark, path).has(MULTI_LINE_MARKER) for path in paths
    ):
        options["multiLine"] = "true"
    return spark.read.load(
        paths, file_format, schema, **FORMAT_OPTIONS[file_format], **options
    )


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory so that :func:`read_files` reads it back unchanged.

    Partitioned writes use concurrent writers: each task keeps one open file per partition, each buffering at most one
    compressed row group. By default, a task would first sort all its uncompressed rows by partition, which takes over
    ten times the output file size in memory.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    observation = Observation()
    if file_format == "csv":
        df = df.observe(
            observation,
            bool_or(concat_ws("", *string_cols).rlike(r"[\r\n]")).alias("line_break"),
        )
    with changed_settings(
        df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
    ):
        df.write.options(**FORMAT_OPTIONS[file_format]).save(
            path, file_format, partitionBy=list(partition_by)
        )
    if file_format == "csv" and observation.get["line_break"]:
        Folder(df.sparkSession, path).touch(MULTI_LINE_MARKER)


class Folder:
    """A directory on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._file_system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        statuses = self._file_system.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Concatenate the paths in the JVM, since fetching them individually costs three Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")
        )

    def make_folder(self, name: str) -> None:
        """Create a subdirectory, including any missing parents."""
        self._file_system.mkdirs(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file in this directory. Fails if the file already exists."""
        self._file_system.create(self._child(name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, creating any missing parents. The target must not exist."""
        target = self._child(new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
