"""Small corpora and brute-force helpers."""

import random
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "row_key",
    "node",
    "root",
    "line",
    "size",
    "values",
    "digest",
    "bucket",
    "payload",
    "lot",
    "a.b",
]


def arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow corpus table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Build a corpus DataFrame from tuples, adding every column in ``CONFLICTING_COLUMN_NAMES``."""
    return spark.createDataFrame(arrow_table(name, rows)).select(
        "*", *(lit("own").alias(c) for c in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(folder: Path, **rows_by_table) -> str:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_corpus_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopéñü", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random replacements applied."""
    edited = list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = random_words(rng, 1)[0]
    return edited


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, root_by_node = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = start
                stack += neighbours[node]
    return root_by_node
