"""Tests for the quality and toxicity classifiers: numerical correctness, training samples and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from marketflow.llm import gru, quality, queries, toxicity
from marketflow.llm.classifiers import fit_on_sample
from tests.llm.support import random_words, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "a",
    "!!!",
    "x" * 400_000,
    "word " * 100_000,
    "twice",
    "twice",
]


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    weight_grads, input_grads = gru.ForwardPass(
        weights, inputs, mask, learning=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    gru.ForwardPass(weights, inputs, mask).logits @ logit_grads
                )
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_detects_toxic_passage_with_unseen_spellings_anywhere_in_long_text():
    # The insults are made up for the test.
    rng = random.Random(7)
    vocabulary = random_words(rng, 300)
    insults = [f"zorblax{suffix}" for suffix in "abcdefgh"]
    texts = [
        rng.choices(vocabulary, k=60) + rng.choices(insults, k=3 * (row % 4 == 0))
        for row in range(200)
    ]
    texts = pa.array([" ".join(rng.sample(words, len(words))) for words in texts])
    model = toxicity.train(texts, (np.arange(200) % 4 == 0).astype(int), seed=0)
    clean_doc = rng.choices(vocabulary, k=30_000)
    toxic_docs = [
        clean_doc[:offset] + ["Zorblaxz!", "zorblaxa", "zorblaxy,"] + clean_doc[offset:]
        for offset in (0, 127, 15_000, 30_000)
    ]
    scores = toxicity.window_scores(
        pa.array(map(" ".join, [clean_doc, *toxic_docs])), model
    )
    assert scores[0] < 0.5 < scores[1:].min()
    assert toxicity.window_scores(
        pa.array([" ".join(toxic_docs[1])]), model
    ) == pytest.approx(scores[2], abs=1e-5)


def test_quality_score_matches_softmax_of_mean_vector():
    texts = pa.array(["Some good words, well put.", "buy buy buy $$$", "", "é"])
    model = quality.train(texts, np.array([1, 0, 1, 0]), seed=0)
    for row, score in enumerate(quality.scorer(model)(texts)):
        buckets, frequencies = quality.feature_frequencies(texts.slice(row, 1))
        exp_logits = np.exp(
            frequencies @ model["vectors"][buckets] @ model["output"] + model["bias"]
        )
        assert (
            score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
            and round(score) == 1 - row % 2
        )


def test_training_sample_is_bounded_complete_and_independent_of_partitioning(spark):
    def capture_sample(texts: pa.Array, labels: np.ndarray, seed: int) -> dict:
        return {"texts": np.array(texts.to_pylist()), "labels": labels}

    docs = table(
        spark,
        "documents",
        [(n, f"{n:010}") for n in range(100)] * 2 + [(None, "no id")],
    )
    labels = [(n, n % 2) for n in range(60)] * 2 + [
        (0, 1),
        (70, None),
        (71, 5),
        (None, 1),
        (500, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    full_sample = fit_on_sample(docs, labels, capture_sample, 1000, 10**6, 0)
    assert sorted(zip(full_sample["texts"], full_sample["labels"])) == [
        (f"{n:010}", n % 2) for n in range(1, 60)
    ]
    for limits in [(20, 10**6), (1000, 205)]:
        limited_sample = fit_on_sample(
            docs.repartition(3), labels, capture_sample, *limits, 0
        )
        assert list(limited_sample["texts"]) == list(full_sample["texts"][:20])


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (quality.fit_quality, quality.score_quality),
        (toxicity.fit_toxicity, toxicity.score_toxicity),
    ],
)
@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (2, 1), (3, 0), (4, 1)]]
)
def test_scores_every_row_regardless_of_training_labels(spark, fit, score, labels):
    docs = table(spark, "documents", enumerate(EDGE_CASE_TEXTS)).withColumn(
        "score", lit("stale")
    )
    scored = score(
        docs, fit(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    )
    scores = [
        row.score
        for row in scored.select("doc_id", "score").orderBy("doc_id").collect()
    ]
    assert (
        scored.columns == docs.columns
        and len(scores) == len(EDGE_CASE_TEXTS)
        and all(0 <= value <= 1 for value in scores)
    )
    assert scores[0] == scores[1] == scores[2] and scores[-1] == pytest.approx(
        scores[-2]
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifies_held_out_documents_accurately(
    spark, market, query, label, threshold
):
    rows = (
        query(spark, market)
        .join(spark.read.parquet(f"{market}/labels.parquet"), "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    held_out_results = [
        (row.predicted, row[label])
        for row in rows
        if row.held_out and row[label] is not None
    ]
    minority_class_count = min(
        sum(actual == value for _, actual in held_out_results) for value in (0, 1)
    )
    assert (
        sum(predicted != actual for predicted, actual in held_out_results)
        <= minority_class_count / 3
    )
