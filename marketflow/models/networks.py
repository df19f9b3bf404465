"""Distributed inference with pretrained neural networks exported to ONNX.

Each Python worker loads a model once and runs it on Arrow batches. ``onnxruntime``, and ``tokenizers`` for headlines,
are required only on the workers.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType

from marketflow.models.headlines import CLASSES, top_class
from marketflow.operators.sequences import STEPS
from marketflow.schemas import DOUBLE
from marketflow.session import repartition_by_key

# Every worker holds the whole model in memory. A 12-layer language model needs less than half of this limit.
MAX_MODEL_BYTES = 2**30


def _read_model_file(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    row = file_df.filter(col("length") <= MAX_MODEL_BYTES).select("content").first()
    if row is None:
        raise ValueError(
            f"{path} is empty or larger than the {MAX_MODEL_BYTES} bytes that may be sent to every worker"
        )
    return bytes(row.content)


def _broadcast_onnx_model(spark: SparkSession, path: str) -> Callable:
    """Broadcast an ONNX file, and return a function that creates its inference session on a worker."""
    model_bytes = spark.sparkContext.broadcast(_read_model_file(spark, path))
    num_threads = int(spark.conf.get("spark.task.cpus", "1"))

    def create_session():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = num_threads
        return onnxruntime.InferenceSession(
            model_bytes.value, options, providers=["CPUExecutionProvider"]
        )

    return create_session


class TransformerScorer:
    """A pretrained sentence classifier, from a folder with ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    The configuration names the classes in ``id2label`` and the longest input in ``max_position_embeddings``. A longer
    title is read in full as several windows, whose logits are averaged by their lengths.
    """

    def __init__(self, spark: SparkSession, folder: str, batch_size: int = 32):
        config = json.loads(_read_model_file(spark, f"{folder}/config.json"))
        self._outputs = {
            label.lower(): int(index) for index, label in config["id2label"].items()
        }
        if set(self._outputs) != set(CLASSES):
            raise ValueError(
                f"the network must have the classes {CLASSES}, not {tuple(self._outputs)}"
            )
        max_tokens = config.get("max_position_embeddings", 512)
        pad_id = config.get("pad_token_id", 0)
        tokenizer_bytes = spark.sparkContext.broadcast(
            _read_model_file(spark, f"{folder}/tokenizer.json")
        )
        create_session = _broadcast_onnx_model(spark, f"{folder}/model.onnx")
        num_classes = len(CLASSES)

        def make_predict_fn():
            from tokenizers import Tokenizer

            session = create_session()
            tokenizer = Tokenizer.from_buffer(tokenizer_bytes.value)
            tokenizer.no_padding()
            tokenizer.enable_truncation(max_tokens)

            def run_batch(windows: list) -> np.ndarray:
                padded_length = max(1, *map(len, windows))
                for window in windows:
                    window.pad(padded_length, pad_id=pad_id)
                fields = {
                    "input_ids": "ids",
                    "attention_mask": "attention_mask",
                    "token_type_ids": "type_ids",
                }
                inputs = {
                    spec.name: np.array(
                        [getattr(window, fields[spec.name]) for window in windows],
                        dtype=np.int64,
                    )
                    for spec in session.get_inputs()
                }
                return session.run(None, inputs)[0]

            def predict(titles: np.ndarray) -> np.ndarray:
                encoded = enumerate(map(tokenizer.encode, np.ravel(titles)))
                windows = [
                    (row, window)
                    for row, first in encoded
                    for window in (first, *first.overflowing)
                ]
                # Batch windows of similar length together to minimise padding.
                windows.sort(key=lambda item: len(item[1]))
                logits = np.zeros((np.size(titles), num_classes))
                token_counts = np.zeros((np.size(titles), 1))
                for start in range(0, len(windows), batch_size):
                    rows, batch = map(list, zip(*windows[start : start + batch_size]))
                    lengths = np.array([[max(1, len(window))] for window in batch])
                    np.add.at(logits, rows, run_batch(batch) * lengths)
                    np.add.at(token_counts, rows, lengths)
                return logits / token_counts

            return predict

        self._logits = predict_batch_udf(
            make_predict_fn, return_type=ArrayType(DOUBLE), batch_size=batch_size * 32
        )

    def classify(self, articles: DataFrame) -> DataFrame:
        """Add ``label`` and ``score`` columns. A null title is treated as an empty string."""
        scored = repartition_by_key(articles, "id").withColumn(
            "_logits", self._logits(coalesce("title", lit("")))
        )
        logits = {name: col("_logits")[index] for name, index in self._outputs.items()}
        return scored.select(*articles.columns, *top_class(logits))


class RecurrentNetwork:
    """An ONNX sequence model that maps floats of shape ``[batch, 60, 1]`` to one float per sequence."""

    def __init__(self, spark: SparkSession, path: str, batch_size: int = 1024):
        create_session = _broadcast_onnx_model(spark, path)

        def make_predict_fn():
            session = create_session()
            (input_spec,) = session.get_inputs()
            return (
                lambda batch: session.run(
                    None, {input_spec.name: batch.astype(np.float32)}
                )[0]
                .ravel()
                .astype(float)
            )

        self._next = predict_batch_udf(
            make_predict_fn,
            return_type=DOUBLE,
            batch_size=batch_size,
            input_tensor_shapes=[[STEPS, 1]],
        )

    def predict(self, sequences: DataFrame) -> DataFrame:
        """Add ``predicted``, the one-step-ahead forecast for the ``history`` array."""
        return sequences.withColumn("predicted", self._next("history"))
