"""A fastText-style quality classifier on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is represented by the
mean of its feature embeddings, and a softmax layer turns that mean into class probabilities. Case and punctuation are
preserved because they are strong quality signals.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.classifiers import Weights, fit_on_sample, sigmoid, with_scores
from marketflow.llm.words import Words, hash_to_buckets, mix_hashes

BUCKET_BITS, DIMENSION = 18, 8
NGRAM_LENGTHS = (1, 2, 3)
EPOCHS = 6
LEAST_STEPS = 12_000
LEARNING_RATE = 0.02

# Each embedding is averaged with thousands of others, so it needs a higher learning rate than the output layer.
_EMBEDDING_LEARNING_RATE = 200

# All bigrams of two identical words share one bucket, regardless of the word.
_REPEAT_BUCKET = 0


def _word_features(
    words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of vocabulary indices and feature buckets, for whole words and their character n-grams."""
    yield np.arange(len(hashes)), hash_to_buckets(hashes, BUCKET_BITS)
    yield from words.character_ngrams(NGRAM_LENGTHS, BUCKET_BITS)


def _bigram_features(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature bucket of each word bigram."""
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    same_text = text_ids[:-1] == text_ids[1:]
    first = words.places[:-1][same_text]
    second = words.places[1:][same_text]
    buckets = hash_to_buckets(mix_hashes(hashes)[first] + hashes[second], BUCKET_BITS)
    return text_ids[1:][same_text], np.where(first == second, _REPEAT_BUCKET, buckets)


def feature_frequencies(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a single text and their relative frequencies."""
    words = Words.of(text)
    hashes = words.hashes()
    word_counts = np.bincount(words.places)
    word_ids, buckets = map(
        np.concatenate, zip(*_word_features(words, hashes), strict=True)
    )
    _, bigram_buckets = _bigram_features(words, hashes)
    unique_buckets, inverse = np.unique(
        np.concatenate([buckets, bigram_buckets]), return_inverse=True
    )
    counts = np.bincount(
        inverse, np.concatenate([word_counts[word_ids], np.ones(len(bigram_buckets))])
    )
    return unique_buckets, (counts / max(1, counts.sum())).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, seed: int) -> Weights:
    """Train with SGD on cross-entropy loss, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSION), np.float32)
    output = rng.standard_normal((DIMENSION, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    examples = [feature_frequencies(texts.slice(row, 1)) for row in range(len(texts))]
    num_steps = max(LEAST_STEPS, EPOCHS * len(examples)) if examples else 0
    for step, row in enumerate(rng.permutation(num_steps) % max(1, len(examples))):
        buckets, frequencies = examples[row]
        lr = LEARNING_RATE * (1 - step / num_steps)
        feature_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ feature_embeddings
        exp_logits = np.exp((logits := doc_embedding @ output + bias) - logits.max())
        grad = exp_logits / exp_logits.sum()
        grad[labels[row]] -= 1
        embeddings[buckets] = feature_embeddings - np.outer(
            frequencies, _EMBEDDING_LEARNING_RATE * lr * (output @ grad)
        )
        output -= np.outer(lr * doc_embedding, grad)
        bias -= lr * grad
    return {"vectors": embeddings, "output": output, "bias": bias}


def _score_texts(texts: pa.Array, evidence: np.ndarray, bias: float) -> np.ndarray:
    words = Words.of(texts)
    hashes = words.hashes()
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    feature_sums, feature_counts = np.zeros((2, len(hashes)))
    for word_ids, buckets in _word_features(words, hashes):
        feature_sums += np.bincount(word_ids, evidence[buckets], len(hashes))
        feature_counts += np.bincount(word_ids, minlength=len(hashes))
    bigram_text_ids, bigram_buckets = _bigram_features(words, hashes)
    sum_by_text = partial(np.bincount, minlength=len(texts))
    sums = sum_by_text(text_ids, feature_sums[words.places]) + sum_by_text(
        bigram_text_ids, evidence[bigram_buckets]
    )
    counts = sum_by_text(text_ids, feature_counts[words.places]) + sum_by_text(
        bigram_text_ids
    )
    return sigmoid(sums / np.maximum(counts, 1) + bias)


def scorer(model: Weights) -> partial:
    """Return a function that maps texts to the softmax probability of label 1.

    Mean pooling and the output layer are linear, so each embedding's contribution to the log odds is precomputed.
    """
    class_contrast = np.array([-1, 1], np.float32)
    bucket_log_odds = model["vectors"] @ (model["output"] @ class_contrast)
    return partial(
        _score_texts, evidence=bucket_log_odds, bias=model["bias"] @ class_contrast
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> Weights:
    """Fit the quality classifier on a bounded sample; see :func:`classifiers.fit_on_sample`.

    ``labels`` has ``doc_id`` and ``label`` (1 is high quality). With no labelled documents, every text scores 0.5.
    """
    return fit_on_sample(docs, labels, train, max_examples, max_bytes, seed)


def score_quality(docs: DataFrame, model: Weights, output: str = "score") -> DataFrame:
    """Add or overwrite the ``output`` column with the probability that each full text is high quality.

    Only ``text`` is read. Null texts and texts with no words get a zero embedding. Duplicate rows are preserved.
    """
    return with_scores(docs, scorer(model), output)


def filter_by_quality_score(
    docs: DataFrame, model: Weights, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(docs.selectExpr("struct(*) AS row", "text"), model)
    return scored.filter(scored["score"] >= threshold).select("row.*")
