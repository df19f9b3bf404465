"""Deterministic, format-preserving PII pseudonymization: equal values get equal pseudonyms across the corpus.

A pseudonym is a keyed permutation of the value, so no lookup table or shuffle is needed, and results are consistent
when a corpus is processed in several runs. Anyone with the key can reverse the mapping.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from marketflow.llm.pii_formats import PII_PATTERN, PII_FORMATS, PREFILTER_PATTERN

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def _pseudonymize_text(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    input_pos = 0
    output_pos = 0
    search_pos = 0
    while match := PII_PATTERN.search(text, search_pos):
        kind = match.lastgroup
        pseudonym = PII_FORMATS[kind][1](key, match[kind])
        if pseudonym is None:
            search_pos = match.start() + 1
            continue
        start = output_pos + match.start(kind) - input_pos
        parts += [text[input_pos : match.start(kind)], pseudonym]
        output_pos = start + len(pseudonym)
        input_pos = match.end()
        search_pos = match.end()
        spans.append((kind, start, output_pos))
    return "".join(parts) + text[input_pos:], spans


def _pseudonymize_batch(texts: pa.Array, key: bytes) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    replacements, spans = [], [[]] * len(texts)
    for row in np.flatnonzero(candidate_mask.to_numpy(zero_copy_only=False)).tolist():
        text, spans[row] = _pseudonymize_text(texts[row].as_py(), key)
        replacements.append(text)
    pseudonymized = pc.replace_with_mask(
        texts, candidate_mask, pa.array(replacements, texts.type)
    )
    return pa.StructArray.from_arrays(
        [pseudonymized, pa.array(spans, _SPANS_TYPE)], ["text", "spans"]
    )


def pseudonymize(
    docs: DataFrame, key: bytes, text_col: str = "text", spans_col: str = "pii_spans"
) -> DataFrame:
    """Pseudonymize the PII in each full text, and add ``spans_col`` with the kind, start and end of each pseudonym.

    Covers Luhn-valid card numbers, checksum-valid IBANs, plausible social security numbers, phone numbers, IPv4
    addresses, valid dates, email addresses and credentials. Each pseudonym passes the same validation and differs from
    the original; matches that fail validation are left unchanged. Offsets are in code points of the output text.

    Null and empty texts are returned unchanged, with no spans. Duplicate rows and other columns are preserved, except
    that an existing ``spans_col`` column is overwritten.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")

    @arrow_udf(
        "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
    )
    def pseudonymize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _pseudonymize_batch(texts, key)

    result = pseudonymize_udf(make_valid_utf8(text_col))
    return docs.withColumns({text_col: result["text"], spans_col: result["spans"]})
