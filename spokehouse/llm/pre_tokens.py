"""Vectorized byte-level pre-tokenization for a batch of texts.

A pre-token is a run of letters, digits, whitespace or other characters. The last whitespace
character before a word is merged into the word if it is a space, and is a separate pre-token
otherwise. English contractions and the tokenizer's special tokens are also separate pre-tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from spokehouse.llm.arrays import from_binary, is_run_start
from spokehouse.llm.words import Words

CONTRACTION_PATTERN = rb"'(?:s|t|re|ve|m|ll|d)"

# Character classes, with an example of each but EDGE, which marks boundaries no run can cross.
LETTER, DIGIT, BLANK, OTHER, EDGE = range(5)
_CHAR_CLASS_EXAMPLES = "a1\n!"

# Safe as a separator because this byte never occurs in valid UTF-8.
_TEXT_SEPARATOR = b"\xff"


def get_special_tokens(tokenizer_json: str) -> list[bytes]:
    """Return the special tokens, longest first. The tokenizer must be plain byte-level."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "The tokenizer is neither plain byte-level nor drops white space."
        )
    return sorted(
        (token["content"].encode() for token in added_tokens), key=len, reverse=True
    )


def byte_level_pre_tokens(texts: pa.Array, special: list[bytes]) -> Words:
    """Split `texts` into pre-tokens. Texts must be non-null, valid UTF-8."""
    empty, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", _TEXT_SEPARATOR)
    )
    prefixed_texts = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()), separator
    )
    joined, text_offsets = from_binary(prefixed_texts, "u1")
    raw = b"".join([joined, _TEXT_SEPARATOR * 8])
    data = np.frombuffer(raw, np.uint8)
    char_classes = _classify_bytes(raw)
    special_matches = (
        list(re.finditer(b"|".join(map(re.escape, special)), raw)) if special else []
    )
    for match in special_matches:
        char_classes[match.start() : match.end()] = EDGE
    is_boundary = is_run_start(char_classes)
    is_boundary[[pos for match in special_matches for pos in match.span()]] = True

    last_whitespace = np.flatnonzero(
        is_boundary[1:] & (char_classes[:-1] == BLANK) & (char_classes[1:] != EDGE)
    )
    last_byte = data.take(last_whitespace)
    is_boundary[last_whitespace + 1] = last_byte != ord(" ")
    multibyte_indices = np.flatnonzero(last_byte > 0x7F)
    last_whitespace[multibyte_indices] -= np.where(
        data[last_whitespace[multibyte_indices] - 1] >= 0xC0, 1, 2
    )
    is_boundary[last_whitespace] = True
    for start, end in (match.span() for match in re.finditer(CONTRACTION_PATTERN, raw)):
        if is_boundary[start] and EDGE not in (
            char_classes[start],
            char_classes[end - 1],
        ):
            is_boundary[start + 1], is_boundary[end] = False, True

    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(data.take(boundaries[:-1]) != ord(_TEXT_SEPARATOR))
    starts = boundaries.take(token_indices)
    return Words(
        data,
        starts,
        boundaries.take(token_indices + 1) - starts,
        np.searchsorted(starts, text_offsets),
    )


def _classify_bytes(raw: bytes) -> np.ndarray:
    """Return each byte's character class, determined by probing the ByteLevel pre-tokenizer."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify_code_point(code_point: int) -> int:
        token_counts = [
            len(pre_tokenizer.pre_tokenize_str(example + chr(code_point)))
            for example in _CHAR_CLASS_EXAMPLES
        ]
        return token_counts.index(1)

    data = np.frombuffer(raw, np.uint8)
    class_table = bytes([*map(classify_code_point, range(128)), *[EDGE] * 128])
    char_classes = np.frombuffer(bytearray(raw.translate(class_table)), np.uint8)
    multibyte_indices = np.flatnonzero((data > 0x7F) & (data != ord(_TEXT_SEPARATOR)))
    code_points = np.frombuffer(
        data[multibyte_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.unique(code_points)
    class_by_code_point = np.zeros(0x110000, np.uint8)
    class_by_code_point[unique_code_points] = [
        classify_code_point(code_point) for code_point in unique_code_points
    ]
    char_classes[multibyte_indices] = class_by_code_point[code_points][
        np.cumsum(data[multibyte_indices] >= 0xC0) - 1
    ]
    return char_classes
