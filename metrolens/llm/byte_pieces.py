"""Token ids of many texts at a time, by a tokenizer that splits texts in the usual way of byte-level BPE.

Such a tokenizer cuts a text into pieces (words, numbers, signs, white space) and encodes each on its own. The pieces are
found here in the UTF-8 bytes, and the ids of those seen before are looked up by a 64-bit hash in numpy arrays. Only new
pieces become Python strings and go through the tokenizers library. The library also gets the whole text wherever it holds
special tokens or characters whose class may differ between versions of Unicode, and all texts if the tokenizer is of another
kind.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from metrolens.llm.words import utf8

KNOWN_PIECES = 500_000
BLOCK_PIECES = 200_000  # looked up at once, so that memory doesn't depend on the length of a text
GROUP_PIECES = 500  # encoded as one text
SLOT_BITS = 21

_SPLITS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

OTHER, LETTER, NUMBER, SPACE = range(4)


def _kind(character: str) -> int:
    if character in "\t\n\v\f\r \x85\xa0":
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(character)[0], OTHER)


_KIND = np.array([_kind(chr(c)) for c in range(0x300)], np.uint8)
_BYTE_KIND = np.where(np.arange(256) < 128, _KIND[:256], OTHER).astype(np.uint8)

_random = np.random.default_rng(50257)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def only_common(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text has only characters below U+0300, dashes and quotation marks from U+2010 to U+2027, and the euro sign."""
    lead = np.flatnonzero(data >= 0xCC)
    code = np.zeros(len(lead), np.int64)
    for k in range(3):
        code = code << 8 | data[(lead + k).clip(max=len(data) - 1)]
    rare = lead[((code < 0xE28090) | (code > 0xE280A7)) & (code != 0xE282AC)]
    common = np.ones(len(bounds) - 1, bool)
    common[np.searchsorted(bounds, rare, "right") - 1] = False
    return common


def piece_begins(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces begin in the bytes of texts of common characters.

    A piece is a run of letters, numbers or other signs with one space before it, if there is one; or white space up to the
    last character before such a run; or one of 's 't 're 've 'm 'll 'd.
    """
    kind = _BYTE_KIND[data]
    two = np.flatnonzero((data >= 0xC2) & (data < 0xCC))
    kind[two] = kind[two + 1] = _KIND[(data[two].astype(np.int64) & 31) << 6 | data[two + 1] & 63]
    head = np.zeros(len(data) + 3, bool)
    head[bounds] = True
    head[len(data) :] = True
    begin = head[: len(data)].copy()
    begin[1:] |= kind[1:] != kind[:-1]

    after = np.flatnonzero(begin & ~head[: len(data)] & (kind != SPACE))
    after = after[kind[after - 1] == SPACE]
    begin[after - 1 - (data[after - 1] >= 0x80)] = True
    begin[after[data[after - 1] == ord(" ")]] = False

    mark = np.flatnonzero(data == ord("'"))
    mark = mark[begin[mark] & ~head[mark + 1]]
    mark = mark[begin[mark + 1]]
    first, second = data[mark + 1], np.where(head[mark + 2], 0, data[(mark + 2).clip(max=len(data) - 1)])
    length = np.isin(first, list(b"stmd")).astype(np.int64)
    for pair in (b"re", b"ve", b"ll"):
        length[(first == pair[0]) & (second == pair[1])] = 2
    mark, length = mark[length > 0], length[length > 0]
    begin[mark + 1] = False
    rest = mark + 1 + length
    rest = rest[~head[rest]]
    begin[rest[kind[rest] == LETTER]] = True
    return np.flatnonzero(begin)


def _hash(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """64-bit hashes of the pieces that begin there; the last ends with ``data``."""
    place = np.arange(len(data)) - np.repeat(begins, np.diff(begins, append=len(data)))
    factor = _PLACE[place & 4095]
    if place.max() > 4095:
        factor += (place >> 12).astype(np.uint64)
    return np.add.reduceat(_BYTE[data] * factor, begins)


def _spans(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The parts of ``values`` that have these begins and sizes, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)]


class Encoder:
    """Token ids of texts, as little-endian bytes of type ``dtype``, by any file of the tokenizers library."""

    def __init__(self, tokenizer: str, end_id: int = 0) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer)
        splits = spec["pre_tokenizer"] or {}
        self.usual = spec["normalizer"] is None and all(splits.get(name) == value for name, value in _SPLITS.items())
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.size = max([*self.tokenizer.get_vocab(with_added_tokens=True).values(), end_id]) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        # Known piece i has the hash hashes[i] and the ids from bounds[i] to bounds[i + 1]; the first stands for none.
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.hashes, self.bounds, self.ids = np.zeros(1, np.uint64), np.zeros(2, np.int64), np.zeros(0, self.dtype)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        number = np.arange(len(hashes), dtype=np.int32) + np.int32(len(self.hashes))
        self.slots[self._slot(hashes)] = number
        self.hashes = np.concatenate([self.hashes, hashes])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def _encode_pieces(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids. No piece ends in white space, so many are encoded as lines of one text."""
        lines = _spans(np.append(data, np.uint8(0)), begins, sizes + 1)
        ends = np.cumsum(sizes + 1)
        lines[ends - 1] = ord("\n")
        cuts = [0, *ends[GROUP_PIECES - 1 : -1 : GROUP_PIECES].tolist(), len(lines)]
        texts = [lines[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])]
        line_end, *found = self._whole(["\n", *texts])
        ids = np.concatenate(found)
        at = np.flatnonzero(ids == line_end[0])
        return np.diff(at, prepend=-1) - 1, ids[ids != line_end[0]]

    def _learn(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Encode new pieces and remember them; returns their numbers."""
        last = data[begins + sizes - 1]
        blank = (_BYTE_KIND[last] == SPACE) | ((last == 0x85) | (last == 0xA0)) & (data[begins + sizes - 2] == 0xC2)
        words, blanks = np.flatnonzero(~blank), np.flatnonzero(blank)
        number = np.empty(len(begins), np.int64)
        number[np.concatenate([words, blanks])] = np.arange(len(begins)) + len(self.hashes)
        if len(words):
            self._remember(hashes[words], *self._encode_pieces(data, begins[words], sizes[words]))
        if len(blanks):
            ids = self._whole([data[begins[i] : begins[i] + sizes[i]].tobytes().decode() for i in blanks])
            self._remember(hashes[blanks], np.array([len(x) for x in ids]), np.concatenate(ids))
        return number

    def _block(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids."""
        hashes = _hash(data, begins)
        number = self.slots[self._slot(hashes)].astype(np.int64)
        if len(new := np.flatnonzero(self.hashes[number] != hashes)):
            unique, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            sizes = np.diff(begins, append=len(data))
            number[new] = self._learn(data, begins[new[first]], sizes[new[first]], unique)[which]
        sizes = self.bounds[number + 1] - self.bounds[number]
        ids = _spans(self.ids, self.bounds[number], sizes)
        if len(self.hashes) > KNOWN_PIECES:  # common pieces are in every block
            kept = np.unique(number)
            old = self.hashes[kept], self.bounds[kept + 1] - self.bounds[kept]
            old_ids = _spans(self.ids, self.bounds[kept], old[1])
            self.slots[:] = 0
            self.hashes, self.bounds, self.ids = self.hashes[:1], self.bounds[:2], self.ids[:0]
            self._remember(*old, old_ids)
        return sizes, ids

    def _split(self, texts: pa.Array) -> list[bytes]:
        data, bounds = utf8(texts)
        if not len(data):
            return [b""] * len(texts)
        begins = piece_begins(data, bounds)
        sizes, ids = [], []
        for i in range(0, len(begins), BLOCK_PIECES):
            some = begins[i : i + BLOCK_PIECES]
            end = begins[i + BLOCK_PIECES] if i + BLOCK_PIECES < len(begins) else len(data)
            for out, part in zip((sizes, ids), self._block(data[some[0] : end], some - some[0]), strict=True):
                out.append(part)
        before = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) * self.dtype.itemsize
        cuts = before[np.searchsorted(begins, bounds)].tolist()
        whole = np.concatenate(ids).tobytes()
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        easy = only_common(*utf8(texts)) if self.usual else np.zeros(len(texts), bool)
        for special in self.special if self.usual else []:
            easy &= ~pc.fill_null(pc.match_substring(texts, special), False).to_numpy(zero_copy_only=False)
        split = iter(self._split(texts.filter(pa.array(easy))))
        rare = iter(self._whole([x or "" for x in texts.filter(pa.array(~easy)).to_pylist()]))
        return [next(split) if x else next(rare).tobytes() for x in easy]
