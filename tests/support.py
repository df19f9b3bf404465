"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketflow.sources.landing import INPUT_SCHEMAS

NAN, INF = math.nan, math.inf
TOLERANCE = 1e-9


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_landing_table(name: str, rows) -> pa.Table:
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_landing(folder: Path, base: str | None = None, **rows_by_table) -> str:
    """A landing folder with the given rows per table, added to those of the folder ``base`` if there is one."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        table = make_landing_table(name, rows_by_table.get(name, []))
        if base:
            table = pa.concat_tables(
                [pq.read_table(f"{base}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(source: str, statement: str) -> pa.Table:
    """The result of a DuckDB statement over a landing folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def list_data_files(store: str, table: str) -> list[Path]:
    """Return the sorted paths of all data files under a table's folder, as an external reader would see them."""
    return sorted(Path(store, table).rglob("part-*"))


def read_written_rows(store: str, table: str) -> pa.Table:
    """Read the rows from all data files of a Parquet table."""
    return pq.read_table(list_data_files(store, table), partitioning=None)


def collect_stage_metrics(spark: SparkSession, action: Callable) -> list:
    """Call ``action`` and return the metrics of the Spark stages it executed."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    prior_jobs = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    }
    executed_stages = [
        stage
        for stage in stages
        if (info := tracker.getStageInfo(stage)) and info.numCompletedTasks
    ]
    return [context.statusStore().lastStageAttempt(stage) for stage in executed_stages]


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, using Arrow to keep timestamps in UTC and null distinct from NaN."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=TOLERANCE)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sorted_rows(result) -> list[tuple]:
    rows = (
        [tuple(row) for row in result]
        if isinstance(result, list)
        else [tuple(r.values()) for r in records(result)]
    )
    columns = sorted(
        enumerate(zip(*rows)),
        key=lambda item: any(isinstance(value, float | list) for value in item[1]),
    )
    return sorted(
        rows, key=lambda row: [(row[index] is None, row[index]) for index, _ in columns]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames, Arrow tables or tuple lists match in any row order, with floats within ``TOLERANCE``."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(expected)
