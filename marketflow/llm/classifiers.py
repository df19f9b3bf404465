"""Shared text classifier utilities for training on a bounded labelled sample and scoring the full corpus."""

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64
from pyspark.sql.types import StructType

from marketflow.llm.columns import sanitize_text
from marketflow.llm.words import rebatch_by_bytes
from marketflow.sources.files import create_small_dataframe

# Trained classifier weights, serialized with ``numpy.savez``. Their size depends on the hash tables, not the corpus.
Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("lot", xxhash64(lit(seed), "doc_id", "text"))
    sizes = texts.select("doc_id", "lot", octet_length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    sampled_rows, remaining_bytes = [], max_bytes
    for sample_key, size, label in (
        sizes.select("lot", "size", "label")
        .distinct()
        .orderBy("lot")
        .take(max_examples)
    ):
        if size <= remaining_bytes:
            sampled_rows.append((sample_key, label))
            remaining_bytes -= size
    sample_df = create_small_dataframe(
        docs.sparkSession, sampled_rows, StructType.fromDDL("lot long, label int")
    )
    return (
        texts.join(broadcast(sample_df), "lot")
        .select("lot", "text", "label")
        .distinct()
    )


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    train_fn: Callable[[pa.Array, np.ndarray, int], Weights],
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> Weights:
    """Train in a single task on a random sample of untruncated texts, capped at ``max_examples`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 or 1 and documents with conflicting labels are ignored.
    Duplicate rows count once. The sample and its order are deterministic for the same rows and seed.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            examples = pa.Table.from_batches(batches).sort_by("lot")
            buffer = io.BytesIO()
            np.savez(
                buffer,
                **train_fn(
                    examples["text"].combine_chunks(),
                    examples["label"].to_numpy(),
                    seed,
                ),
            )
            yield pa.record_batch({"weights": [buffer.getvalue()]})

    sample = _sample_labelled_texts(docs, labels, max_examples, max_bytes, seed)
    for (serialized_weights,) in (
        sample.repartition(1).mapInArrow(fit_partition, "weights binary").collect()
    ):
        return dict(np.load(io.BytesIO(serialized_weights)))
    return train_fn(pa.array([], pa.string()), np.empty(0, np.int32), seed)


def with_scores(
    docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray], output_col: str
) -> DataFrame:
    """Add each full text's score as ``output_col``, in a single pass without a shuffle."""

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches):
            yield pa.array(score_fn(texts), pa.float64())

    # Mark the UDF nondeterministic so that predicate pushdown on the score does not evaluate it twice.
    return docs.withColumn(output_col, score_udf.asNondeterministic()(sanitize_text()))
