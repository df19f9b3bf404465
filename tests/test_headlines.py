"""Tests for headline scorers. All headlines are synthetic."""

import json
import math

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers
from marketflow.models import networks
from tests.onnx_files import build_onnx_model


def articles(*titles, score=None) -> list[tuple]:
    return [
        (n, "A", title, None, None, f"u{n}", score) for n, title in enumerate(titles)
    ]


def top_class_probability(margin: float) -> float:
    """Return the softmax probability of a class whose logit exceeds the other two by ``margin``."""
    return 1 / (1 + 2 * math.exp(-margin))


@pytest.fixture
def network(tmp_path) -> str:
    """Write a bag-of-words model with a four-token limit, where each known word adds one to its class logit."""
    model_dir = tmp_path / "network"
    model_dir.mkdir()
    tokenizer = Tokenizer(models.WordLevel({"down": 0, "up": 1, "[UNK]": 2}, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    config = {
        "id2label": {0: "Negative", 1: "Neutral", 2: "Positive"},
        "max_position_embeddings": 4,
    }
    (model_dir / "config.json").write_text(json.dumps(config))
    embeddings = np.float32([[1, 0, 0], [0, 0, 1], [0, 0, 0]])
    initializers = {
        "words": embeddings,
        "on": np.float32([[0], [1]]),
        "axis": np.int64([1]),
    }
    nodes = [
        "embedded = Gather words input_ids",
        "mask = Gather on attention_mask",
        "masked = Mul embedded mask",
        "total = ReduceSum masked axis",
        "logits = Squeeze total axis",
    ]
    (model_dir / "model.onnx").write_bytes(
        build_onnx_model(
            {"input_ids": "int64", "attention_mask": "int64"}, initializers, nodes
        )
    )
    return str(model_dir)


def test_rejects_model_too_large_to_broadcast(spark, network, monkeypatch):
    monkeypatch.setattr(networks, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="larger"):
        networks.RecurrentNetwork(spark, f"{network}/model.onnx")
