"""A toxicity classifier: a bidirectional GRU with attention pooling reads every overlapping window of a text.

A word enters the network as a learned vector of its own beside the pooled vectors of its character n-grams, so unseen
spellings of a known insult are recognised. A text scores as its worst window, so one toxic passage counts however much
clean text surrounds it. Labels are per document, and training moves the window that gives a document its score.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketflow.llm.classifiers import Weights, fit_on_sample, sigmoid, with_scores
from marketflow.llm.gru import Adam, ForwardPass, init_weights
from marketflow.llm.words import Words, hash_to_buckets, run_offsets, run_positions

WINDOW_WORDS, WINDOW_STRIDE = 128, 96
BUCKET_BITS, EMBEDDING, HIDDEN = 19, 3, 8
NGRAM_LENGTHS = (4, 6, 8)
LEAST_STEPS = 100
BATCH_DOCUMENTS = 32
LEARNING_RATE = 0.03
EMBEDDING_RATE = 0.3

_WINDOW_BATCH_SIZE = 512
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"
_EMBEDDING_TABLES = ("words", "characters")


class _Features(NamedTuple):
    """Rows of an embedding table, each with the entry of a vocabulary that it belongs to."""

    entries: np.ndarray
    buckets: np.ndarray


def _extract_features(texts: pa.Array) -> tuple[Words, dict[str, _Features]]:
    """The words in lower case and without the punctuation around them, and their features in each table."""
    words = Words.of(texts)
    words = words.respelled(pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION))
    own = _Features(
        np.arange(len(words.vocabulary), dtype=np.int32),
        hash_to_buckets(words.hashes(), BUCKET_BITS),
    )
    ngrams = [
        (own.entries[:0], own.buckets[:0]),
        *words.character_ngrams(NGRAM_LENGTHS, BUCKET_BITS),
    ]
    return words, {
        "words": own,
        "characters": _Features(*map(np.concatenate, zip(*ngrams, strict=True))),
    }


class _Windows:
    """All windows of some texts, as the network sees them. The last window of a text ends at its last word."""

    def __init__(self, texts: pa.Array, model: Weights):
        words, self.features = _extract_features(texts)
        self._model = model
        self._padding = len(words.vocabulary)
        self._places = np.append(words.places, self._padding)
        self._inputs = np.array(
            [
                np.bincount(entries, row[buckets], self._padding + 1)
                for table, (entries, buckets) in self.features.items()
                for row in model[table]
            ],
            np.float32,
        )
        spare = np.maximum(words.counts - WINDOW_WORDS, 0)
        per_text = -(-spare // WINDOW_STRIDE) + 1
        self._texts, numbers = run_positions(per_text)
        self._last_of_text = np.cumsum(per_text) - 1
        self._starts = run_offsets(words.counts)[self._texts] + np.minimum(
            numbers * WINDOW_STRIDE, spare[self._texts]
        )
        self._lengths = words.counts[self._texts]

    def entries(self, windows: np.ndarray | slice) -> np.ndarray:
        """The vocabulary entry at each step of these windows; one past the vocabulary stands for padding."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        return self._places[
            np.where(steps < self._lengths[windows], self._starts[windows] + steps, -1)
        ]

    def run(self, windows: np.ndarray | slice, learning: bool = False) -> ForwardPass:
        """The network's pass over these windows."""
        entries = self.entries(windows)
        return ForwardPass(
            self._model,
            self._inputs.take(entries, axis=1).swapaxes(0, 1),
            entries != self._padding,
            learning,
        )

    def worst(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the window with the highest logit, and that logit."""
        starts = range(0, len(self._texts), _WINDOW_BATCH_SIZE)
        logits = np.concatenate(
            [
                self.run(slice(start, start + _WINDOW_BATCH_SIZE)).logits
                for start in starts
            ]
        )
        windows = np.lexsort((logits, self._texts))[self._last_of_text]
        return windows, logits[windows]


def _init_embedding_tables(texts: pa.Array, labels: np.ndarray) -> Weights:
    """Embeddings that start at zero, but for a first component that says how strongly a feature marks toxic texts.

    A document's label does not say which words earned it, so from a random start the network would sooner memorise
    rare words than find the insults. The mark is a lower confidence bound on the log ratio of document frequencies.
    """
    found = {
        table: np.zeros((2, 2**BUCKET_BITS), np.int32) for table in _EMBEDDING_TABLES
    }
    for row, label in enumerate(labels):
        for table, features in _extract_features(texts.slice(row, 1))[1].items():
            found[table][label, features.buckets] += 1
    tables, (clean_texts, toxic_texts) = {}, np.bincount(labels, minlength=2) + 1
    for table, (clean, toxic) in found.items():
        ratio = np.log((toxic + 0.5) / toxic_texts * clean_texts / (clean + 0.5))
        doubt = 0.5 + 2.5 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 1))
        tables[table] = np.zeros((EMBEDDING, 2**BUCKET_BITS), np.float32)
        tables[table][0] = np.maximum(0, ratio - doubt) / 2
    return tables


def train(texts: pa.Array, labels: np.ndarray, seed: int) -> Weights:
    """Minimise the cross-entropy of each document's worst window: the network by Adam, the embeddings by plain steps.

    Batches hold both labels equally often, and are weighted back to the labels' true shares.
    """
    random = np.random.default_rng(seed)
    network = init_weights(len(_EMBEDDING_TABLES) * EMBEDDING, HIDDEN, random)
    model = network | _init_embedding_tables(texts, labels)
    optimizer = Adam(network)
    sizes = np.bincount(labels, minlength=2)
    network["bias"][0] = np.log((sizes[1] + 1) / (sizes[0] + 2))
    chances = 1 / (sizes[labels] * np.count_nonzero(sizes))
    steps = max(LEAST_STEPS, len(labels) // BATCH_DOCUMENTS) if len(labels) else 0
    for step in range(steps):
        rows = random.choice(len(labels), BATCH_DOCUMENTS, p=chances)
        windows = _Windows(texts.take(rows), model)
        worst, _ = windows.worst()
        run = windows.run(worst, learning=True)
        pace = min(1, 2 * (1 - step / steps))
        errors = (sigmoid(run.logits) - labels[rows]) / (
            chances[rows] * len(labels) * BATCH_DOCUMENTS
        )
        by_weight, by_input = run.gradients(errors.astype(np.float32))
        optimizer.step(by_weight, LEARNING_RATE * pace)
        components = [
            (row, windows.features[table])
            for table in _EMBEDDING_TABLES
            for row in model[table]
        ]
        read = windows.entries(worst).ravel()
        for (row, (entries, buckets)), gradient in zip(
            components, by_input.swapaxes(0, 1), strict=True
        ):
            by_entry = np.bincount(
                read, gradient.ravel(), entries.max(initial=0) + 1
            ).astype(np.float32)
            np.subtract.at(row, buckets, EMBEDDING_RATE * pace * by_entry[entries])
    return model


def window_scores(texts: pa.Array, model: Weights) -> np.ndarray:
    """The probability of label 1 for each text."""
    return sigmoid(_Windows(texts, model).worst()[1].astype(np.float64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> Weights:
    """Learn ``labels`` (``doc_id``, ``label``; 1 is toxic) on a bounded sample; see :func:`classifiers.fit_on_sample`.

    Without any labelled document, the model scores everything 1/3.
    """
    return fit_on_sample(docs, labels, train, max_examples, max_bytes, seed)


def score_toxicity(docs: DataFrame, model: Weights, output: str = "score") -> DataFrame:
    """Add ``output``, the probability that each whole text is toxic, replacing any column of that name.

    Only ``text`` is read. A null or wordless text is one window without steps. Repeated rows stay repeated.
    """
    return with_scores(docs, partial(window_scores, model=model), output)
