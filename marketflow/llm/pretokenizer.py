"""From text to the words that byte-pair encoding merges, by the steps that a ``tokenizer.json`` file lists."""

import json
import unicodedata
from collections.abc import Callable, Iterable
from functools import partial

import regex
from tokenizers import Tokenizer

Splitter = Callable[[str], Iterable[bytes]]

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte != 0x20 and chr(byte).isprintable()
]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# The split pattern of a ByteLevel step, applied unless use_regex is false.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Supported steps, each with the settings required for chunked and whole-text processing to give the same result.
_SUPPORTED_STEPS = {
    "NFC": {},
    "NFD": {},
    "Lowercase": {},
    "Replace": {"pattern": {"Regex": r"\s+"}, "content": " "},
    "Split": {"behavior": "Removed", "invert": True},
    "ByteLevel": {"add_prefix_space": False},
}

_IRREGULAR_SPACE_PATTERN = regex.compile(r"\s\s+|[^\S ]")

# The Lowercase step works per character, so unlike str.lower() it does not apply the Greek final sigma rule.
_NORMALIZERS = {
    "NFC": partial(unicodedata.normalize, "NFC"),
    "NFD": partial(unicodedata.normalize, "NFD"),
    "Lowercase": lambda text: text.replace("Σ", "σ").lower(),
    "Replace": lambda text: (
        text
        if text.isprintable() and "  " not in text
        else _IRREGULAR_SPACE_PATTERN.sub(" ", text)
    ),
}


def _steps(stage: dict | None) -> list[dict]:
    if stage and stage["type"] == "Sequence":
        return [
            step
            for child in stage.get("normalizers", stage.get("pretokenizers"))
            for step in _steps(child)
        ]
    return [stage] if stage else []


def _word_patterns(spec: dict) -> list[str]:
    split_steps = [
        step for step in _steps(spec["pre_tokenizer"]) if step.get("use_regex", True)
    ]
    return [
        step.get("pattern", {}).get("Regex", _BYTE_LEVEL_WORD_PATTERN)
        for step in split_steps
    ]


def check_supported(spec: dict) -> None:
    """Raise ``ValueError`` if the tokenizer's token ids cannot be reproduced exactly."""
    steps = _steps(spec["normalizer"]) + _steps(spec["pre_tokenizer"])
    model = spec["model"]
    kinds = [step["type"] for step in steps]
    unsupported = {
        f"an unsupported {kind} step": kind not in _SUPPORTED_STEPS
        or step != step | _SUPPORTED_STEPS[kind]
        for kind, step in zip(kinds, steps, strict=True)
    } | {
        "a model other than byte-level BPE": model["type"] != "BPE"
        or kinds[-1:] != ["ByteLevel"],
        "no split pattern, or several": len(_word_patterns(spec)) != 1,
        "dropout, word prefixes or whole-word lookup": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "added tokens that depend on their surroundings": any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            for token in spec["added_tokens"]
        ),
        "a decoder other than the byte-level one": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"the tokenizer has {' and '.join(violations)}")


def make_reference_splitter(spec: dict) -> Splitter:
    """Build a function that splits text into UTF-8 words, using the ``tokenizers`` library with an empty vocabulary."""
    tokenizer = Tokenizer.from_str(
        json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: (
        bytes(map(CHAR_TO_BYTE.get, word)) for word, _ in split(normalize(text))
    )


def make_fast_splitter(spec: dict) -> Splitter:
    """Build a splitter equivalent to :func:`make_reference_splitter` that runs several times faster.

    The steps are defined by the Unicode tables in ``tokenizers``, which differ from Python's for about 6,000 recent
    characters, so texts containing a character newer than Unicode 3.2 fall back to the reference splitter.
    """
    normalizers = [_NORMALIZERS[step["type"]] for step in _steps(spec["normalizer"])]
    find_words = regex.compile(*_word_patterns(spec)).findall
    reference_splitter = make_reference_splitter(spec)
    stable_chars = frozenset(
        char
        for char in map(chr, range(0x10000))
        if unicodedata.ucd_3_2_0.category(char) != "Cn"
    )

    def split(text: str) -> Iterable[bytes]:
        if not stable_chars.issuperset(text):
            return reference_splitter(text)
        for normalize in normalizers:
            text = normalize(text)
        return map(str.encode, find_words(text))

    return split
