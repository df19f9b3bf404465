"""Tokenization of text batches into numpy arrays, for use inside tasks.

Words are dictionary-encoded, so per-word computations run once for each distinct word in a batch.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 * 2**20

# The two multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_by_weight(
    values: pa.Array, weights: np.ndarray, limit: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total weight of about ``limit``. An oversized value is never split."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(values)]):
        yield values.slice(start, end - start)


def rebatch_by_bytes(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split texts into batches of about ``BATCH_BYTES`` to bound a task's working memory."""
    for texts in batches:
        yield from slice_by_weight(
            texts, pc.binary_length(texts).to_numpy(), BATCH_BYTES
        )


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Given consecutive run lengths, return each run's start offset, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive run lengths, return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - run_offsets(counts)[run_ids]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> np.uint64(31))


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2**bits`` buckets."""
    return (hashes * _HASH_MULTIPLIERS[0] >> np.uint64(64 - bits)).astype(np.int32)


class Words(NamedTuple):
    """Tokenized texts: ``places`` is a flat array of ``vocabulary`` indices, and ``counts`` is the words per text."""

    vocabulary: pa.Array
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.not_equal(words, "")
        encoded = words.filter(non_empty).dictionary_encode()
        counts = np.bincount(
            word_lists.value_parent_indices().filter(non_empty).to_numpy(),
            minlength=len(texts),
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced entry by entry, merging any resulting duplicates."""
        encoded = vocabulary.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.places], self.counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def character_ngrams(
        self, lengths: Iterable[int], bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the vocabulary index and hash bucket of every character n-gram.

        Entries are padded with a space on each side, so that prefixes and suffixes produce distinct n-grams.
        """
        padded_text = "".join(
            f" {entry} " for entry in self.vocabulary.to_numpy(zero_copy_only=False)
        )
        characters = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        padded_lengths = pc.utf8_length(self.vocabulary).to_numpy() + 2
        entries = np.repeat(
            np.arange(len(padded_lengths), dtype=np.int32), padded_lengths
        )
        hashes = np.ones(len(characters), np.uint64)
        for length in range(1, min(max(lengths), len(characters)) + 1):
            last_chars = characters[length - 1 :]
            hashes = hashes[: len(last_chars)] * _HASH_MULTIPLIERS[1] + last_chars
            if length in lengths:
                within_word = entries[: len(last_chars)] == entries[length - 1 :]
                yield entries[length - 1 :][within_word], hash_to_buckets(
                    hashes[within_word], bits
                )
