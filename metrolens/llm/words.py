"""Hashes of words and of five-word shingles, for a whole Arrow array of texts at a time.

A word is a run of letters and digits in lower case; every character outside ASCII counts as a letter.
Words get 64-bit hashes straight from the UTF-8 bytes, so no Python string is made for them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1_500_000

# For these characters, lower case and letter classes are the same in every version of Unicode, and lower case stays below
# U+0300 (unlike that of U+023A and U+023E).
UNCOMMON = re.compile(r"[^\0-\u0239\u023b-\u023d\u023f-\u02ff\u2010-\u2027\u20ac]")
SPACES = r"\t-\r \x85\xa0"


def common_characters(kind: str) -> str:
    """Characters below U+0300 of a general category, such as ``L`` for letters, for a set in a regular expression."""
    return "".join(re.escape(chr(c)) for c in range(0x300) if unicodedata.category(chr(c))[0] == kind)


_random = np.random.default_rng(20170601)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash of its own."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins and the last ends; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of about ``most`` bytes, so that memory doesn't depend on the batch; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield texts.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < len(texts):
        yield texts.slice(begin)
    pa.default_memory_pool().release_unused()  # the next stage may run in the same process


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the index of the first word of each text (with the end as last)."""
    data, ends = utf8(pc.utf8_lower(texts))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    first[heads] = inside[heads]
    kept = np.flatnonzero(inside)
    if not len(kept):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    begin = np.flatnonzero(first[kept])
    place = np.arange(len(kept)) - np.repeat(begin, np.diff(begin, append=len(kept)))
    hashes = mix(np.add.reduceat(_BYTE[data[kept]] * _PLACE[place & 4095], begin))
    return hashes, np.searchsorted(kept[begin], ends)


def hash_shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every five consecutive words of a text, and the bounds of the texts in them.

    A text of one to four words has one shingle of all its words, and a text without words has none.
    """
    counts = np.diff(bounds)
    number = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(number)])
    start = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], number)
    end = np.repeat(bounds[1:], number)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(len(start), np.uint64)
    for k in range(SHINGLE_WORDS):
        total += np.where(start + k < end, padded[start + k], np.uint64(0)) * _ORDER[k]
    return mix(total), out
