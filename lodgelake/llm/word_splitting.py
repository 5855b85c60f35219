"""Pre-tokenization for byte-pair encoding (BPE). A splitter returns each text's words as UTF-8 bytes."""

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex

Splitter = Callable[[pa.Array], pa.ListArray]

# The split pattern used by common byte-level vocabularies of about 50,000 tokens, and its English contraction suffixes.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def make_regex_splitter(pattern: str) -> Splitter:
    """Build a splitter that returns the non-empty matches of `pattern` as words."""
    compiled = regex.compile(pattern)

    def split(texts: pa.Array) -> pa.ListArray:
        words = [
            [match[0] for match in compiled.finditer(text) if match[0]]
            for text in texts.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.binary()))

    return split


def split_standard(texts: pa.Array) -> pa.ListArray:
    """Split like `make_regex_splitter(STANDARD_PATTERN)`, but much faster, using vectorized character class lookups."""
    strings = texts.to_pylist()
    joined = "".join(strings)
    text_offsets = np.cumsum([0, *map(len, strings)])
    code_points = np.frombuffer(f"{joined}\0\0".encode("utf-32-le"), np.uint32)
    classes = _character_classes().take(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_offsets] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before a word. If it is a space, it becomes that word's prefix.
    is_whitespace = classes == _BLANK
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    is_word_start[:-1] |= is_last_whitespace
    is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES if len(apostrophes) else ():
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )

    encoded = joined.encode()
    word_starts = np.flatnonzero(is_word_start)
    byte_offsets = np.flatnonzero(
        np.frombuffer(encoded + b"\0", np.uint8) & 0xC0 != 0x80
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_starts].astype(np.int32)),
        pa.py_buffer(encoded),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(word_starts) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_starts, text_offsets).astype(np.int32), words
    )


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from each code point to its character class in `STANDARD_PATTERN`."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes
