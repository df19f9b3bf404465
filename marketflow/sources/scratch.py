"""Temporary tables that survive executor loss and are cleaned up by the job that wrote them."""

from contextlib import suppress
from itertools import count

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from marketflow.session import changed_settings, new_scratch_path

# Shuffle files are not needed once a table is written. Without this setting, they remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _return_freed_memory(spark: SparkSession) -> str | None:
    """Trim the driver JVM's native heap to release freed memory to the OS, and return the command's output.

    Compiling code for many short steps frees a lot of off-heap memory. The C allocator retains it, so it still counts
    against the container's memory limit. This is a no-op on JVMs that do not support the command.
    """
    with suppress(Py4JError):
        mbean_name = getattr(spark._jvm, "javax.management.ObjectName")(
            "com.sun.management:type=DiagnosticCommand"
        )
        mbean_server = getattr(
            spark._jvm, "java.lang.management.ManagementFactory"
        ).getPlatformMBeanServer()
        # Py4J cannot access methods of a class that its module does not export, so invoke through the interface.
        methods = (
            getattr(spark._jvm, "java.lang.Class")
            .forName("javax.management.MBeanServer")
            .getMethods()
        )
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        arguments = getattr(spark._jvm, "java.util.ArrayList")(
            [mbean_name, "systemTrimNativeHeap", None, None]
        )
        return invoke_method.invoke(mbean_server, arguments.toArray())
    return None


class Scratch:
    """Context manager for a temporary directory under the shared directory.

    The directory is deleted on exit, so results that depend on its tables must be materialized inside the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._path = new_scratch_path(spark)
        self._numbers = count()

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage and give the planner accurate size statistics."""
        path = f"{self._path}/{next(self._numbers)}"
        with changed_settings(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        _return_freed_memory(self.spark)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
