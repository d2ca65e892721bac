"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into the pieces within which merges apply.

A piece is a run of letters, digits or other symbols with at most one leading space, an English contraction,
a run of whitespace, or an added token such as ``<|endoftext|>``.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallyframe.llm.batches import build_binary_array, flatten_binary_array

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pretokenize(
    texts: pa.Array, added_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pieces of all texts and the offset of each text's first piece."""
    data, offsets = flatten_binary_array(texts)
    added_spans = _find_added_tokens(data, offsets, added_tokens)
    # No rule applies across a hard boundary: the end of a text, or either end of an added token.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[[offset for span in added_spans for offset in span]] = True

    char_classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    _split_trailing_whitespace(data, char_classes, is_boundary, is_start)
    _join_contractions(data, is_boundary, is_start)
    for start, stop in added_spans:
        is_start[start + 1 : stop] = False
    starts = np.flatnonzero(is_start)
    return build_binary_array(data, starts), np.searchsorted(starts, offsets)


def _find_added_tokens(
    data: np.ndarray, offsets: np.ndarray, tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    if not tokens:
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    return [
        match.span()
        for start, stop in zip(offsets, offsets[1:])
        for match in pattern.finditer(data, start, stop)
    ]


def _split_trailing_whitespace(
    data: np.ndarray,
    char_classes: np.ndarray,
    is_boundary: np.ndarray,
    is_start: np.ndarray,
) -> None:
    """Split the last character off each whitespace run that precedes other text. A space is attached to that text."""
    is_whitespace = char_classes == _SPACE
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    last_byte = data[run_ends]
    is_start[run_ends + 1] = last_byte != ord(" ")
    is_start[run_ends[last_byte < 0x80]] = True
    # Non-ASCII whitespace takes two or three bytes in UTF-8.
    multibyte_indices = run_ends[last_byte >= 0x80] - 1
    is_start[multibyte_indices - (data[multibyte_indices] < 0xC0)] = True


def _join_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_table = bytes(_classify_codepoint(code) for code in range(0x80)).ljust(256)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    byte_to_char = np.cumsum(data[non_ascii] >= 0xC0) - 1
    char_classes[non_ascii] = np.array(
        [_classify_codepoint(code) for code in unique_codes.tolist()], np.uint8
    )[inverse][byte_to_char]
    return char_classes


@cache
def _classify_codepoint(code: int) -> int:
    """Classify a code point using the ``tokenizers`` library, since Unicode versions disagree on what is a letter."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(split(sample + chr(code))) == 1
        ),
        _SPACE,
    )
