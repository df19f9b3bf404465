"""Byte-pair encoding (BPE) and decoding with a given vocabulary.

Both run in a single pass without a shuffle. Each task splits its texts at spaces, encodes each distinct chunk once
and gathers the ids with Arrow, so the merge loop runs per distinct word rather than per occurrence.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8

from marketflow.llm.columns import unused_column_name, sanitize_text
from marketflow.llm.pretokenizer import (
    CHAR_TO_BYTE,
    check_supported,
    make_fast_splitter,
)
from marketflow.llm.words import run_offsets, slice_by_weight, rebatch_by_bytes

MAX_CACHED_WORDS = 340_000
_MAX_CACHE_KEY_LENGTH = 64
_DECODE_BATCH_SIZE = 2**20

# Marks a symbol removed by a merge, and acts as the sentinel at both ends of a word.
_TOMBSTONE = -1

# True for bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def merge_symbols(
    symbols: list[int], ranks: Sequence[Mapping[int, int]], merged_ids: Sequence[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no merge applies.

    ``ranks[left][right]`` is a pair's 1-based rank and ``merged_ids[rank]`` its merged symbol. The last entry of
    ``ranks`` must be empty. Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Entries made
    stale by a merge are discarded lazily when popped, giving O(n log n) time for n symbols.
    """
    end = len(symbols)
    symbols = [*symbols, _TOMBSTONE]
    prev_indices = [*range(-1, end)]
    next_indices = [*range(1, end + 2)]
    heap = [
        (rank, left)
        for left in range(end - 1)
        if (rank := ranks[symbols[left]].get(symbols[left + 1]))
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        symbols[left] = merged = merged_ids[rank]
        symbols[right] = _TOMBSTONE
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        if rank := ranks[symbols[prev_idx]].get(merged):
            heappush(heap, (rank, prev_idx))
        if rank := ranks[merged].get(symbols[next_idx]):
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. Memory use depends on the tokenizer file, not on corpus size."""

    inner_ids: list[int]
    final_ids: list[int]
    ranks: list[dict[int, int]]
    products: list[int]
    special: dict[str, int]
    preparation: dict
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``tokenizer.json`` file from ``folder``, by default the one that ``TOKENIZER_DIR`` names.

        Only the machine that submits the job needs the file. Truncation and padding settings in it are ignored.
        """
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
        ) as file:
            spec = json.load(file)
        check_supported(spec)
        model, ids = spec["model"], spec["model"]["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in (ids | special).items()
        }
        if spec["decoder"]:
            id_to_bytes |= {
                ids[token]: bytes(map(CHAR_TO_BYTE.get, token))
                for token in ids.keys() - special.keys()
            }
        ranks = [{} for _ in range(max(id_to_bytes) + 2)]
        merged_ids = [_TOMBSTONE]
        for left, right in merges:
            ranks[ids[left]][ids[right]] = len(merged_ids)
            merged_ids.append(ids[left + right])
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        return cls(
            inner_ids=[ids[character] for character in alphabet],
            final_ids=[
                ids[character + (model.get("end_of_word_suffix") or "")]
                for character in alphabet
            ],
            ranks=ranks,
            products=merged_ids,
            special=special,
            preparation={step: spec[step] for step in ("normalizer", "pre_tokenizer")},
            spellings=pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
            ),
            separator=b"" if spec["decoder"] else b" ",
        )


class _BoundedCache(dict):
    """A cache that computes values on a miss. To bound memory, it stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: str | bytes) -> bytes:
        value = self._compute(key)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


def _make_chunk_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """Build a memoized function that encodes a text chunk as packed 32-bit token ids."""
    pretokenize = make_fast_splitter(vocabulary.preparation)
    byte_to_id = vocabulary.inner_ids.__getitem__
    special = {
        token: array("i", [token_id]).tobytes()
        for token, token_id in vocabulary.special.items()
    }
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})"
    )

    def encode_word(word: bytes) -> bytes:
        symbols = [*map(byte_to_id, word)]
        symbols[-1] = vocabulary.final_ids[word[-1]]
        return array(
            "i", merge_symbols(symbols, vocabulary.ranks, vocabulary.products)
        ).tobytes()

    encode_word_cached = _BoundedCache(encode_word).__getitem__

    def encode_plain(text: str) -> bytes:
        return b"".join(map(encode_word_cached, pretokenize(text)))

    def encode_chunk(chunk: str) -> bytes:
        if special_pattern.search(chunk):
            return b"".join(
                special.get(part) or encode_plain(part)
                for part in special_pattern.split(chunk)
            )
        return encode_plain(chunk)

    return _BoundedCache(encode_chunk).__getitem__


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that precedes a word, since no token can span that boundary.

    Returns a flat array of chunks and each text's offset into it.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    spaces = np.flatnonzero(content[:-1] == 0x20)
    splits = np.sort(
        np.concatenate(
            [bounds, spaces[_IS_WORD_START_BYTE[content[spaces + 1]]] + bounds[0]]
        ),
        kind="stable",
    )
    return pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data
    ), np.searchsorted(splits, bounds)


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    encode_chunk = _make_chunk_encoder(vocabulary)
    for texts in rebatch_by_bytes(batches):
        chunks, text_offsets = _split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        packed_ids = list(
            map(encode_chunk, dict_array.dictionary.to_numpy(zero_copy_only=False))
        )
        offsets = run_offsets(np.fromiter(map(len, packed_ids), np.int64) // 4)
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        ).take(dict_array.indices)
        yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _join_token_strings(
    id_lists: pa.ListArray, token_bytes: pa.Array, separator: bytes
) -> pa.Array:
    in_vocab = np.append(token_bytes.is_valid().to_numpy(zero_copy_only=False), False)
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_mask = in_vocab[np.clip(flat_ids, -1, len(token_bytes))]
    offsets = run_offsets(valid_mask)[run_offsets(id_lists.value_lengths().to_numpy())]
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, token_bytes.take(flat_ids[valid_mask])),
        separator,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Encode each full text as token ids in ``output_col``, replacing any existing column of that name.

    Special tokens present in the text are encoded, but none are added. Null or empty text produces no tokens. Rows are
    encoded independently, so duplicate rows and all other columns are preserved.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary)

    return docs.withColumn(output_col, encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into ``output_col``, replacing any existing column of that name.

    A tokenizer with a byte-level decoder restores the text's bytes, replacing invalid UTF-8 with U+FFFD. Without a
    decoder, the raw vocabulary tokens are joined with spaces. Null and unknown ids are skipped, and a null array
    decodes to an empty string.
    """
    token_bytes = vocabulary.spellings
    separator = vocabulary.separator

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in slice_by_weight(
                batch, batch.value_lengths().to_numpy(), _DECODE_BATCH_SIZE
            ):
                yield _join_token_strings(id_lists, token_bytes, separator)

    ids_or_empty = coalesce(col(ids_col), F.array().cast("array<int>"))
    return df.withColumn(
        output_col, make_valid_utf8(decode_udf(ids_or_empty).cast("string"))
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded: str = "decoded",
) -> DataFrame:
    """Add the ``ids_col`` and ``decoded`` columns, equivalent to :func:`encode` followed by :func:`decode`.

    Fusing the steps uses one Python worker per task instead of two, and transfers the ids out of it only once.
    """

    @arrow_udf("struct<ids: array<int>, spelled: binary>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _encode_batches(batches, vocabulary):
            for id_lists in slice_by_weight(
                batch, batch.value_lengths().to_numpy(), _DECODE_BATCH_SIZE
            ):
                decoded_bytes = _join_token_strings(
                    id_lists, vocabulary.spellings, vocabulary.separator
                )
                yield pa.StructArray.from_arrays(
                    [id_lists, decoded_bytes], ["ids", "spelled"]
                )

    result = col(temp_col := unused_column_name(docs) + "round_trip")
    outputs = {
        ids_col: result["ids"],
        decoded: make_valid_utf8(result["spelled"].cast("string")),
    }
    return (
        docs.withColumn(temp_col, round_trip_udf(sanitize_text(text_col)))
        .withColumns(outputs)
        .drop(temp_col)
    )
