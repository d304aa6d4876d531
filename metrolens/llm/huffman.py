"""Canonical Huffman codes of limited length for token ids, written and read a whole block at a time.

Codes are ordered by length and then by id, so the lengths alone define them. A block keeps the bit offset of every
``STRIDE``-th id. Decoding starts at all these checkpoints at once and looks up the next ``MAX_BITS`` bits in a table.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
STRIDE = 128


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``most`` bits, by package-merge; 0 for ids without a count."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids don't fit codes of {most} bits")
    weights = counts[used].astype(np.int64)
    row, single = weights, []
    for _ in range(most - 1):
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        order = np.argsort(np.concatenate([weights, packages]), kind="stable")
        row = np.concatenate([weights, packages])[order]
        single.append(order < len(weights))
    depth, take = np.zeros(len(used), np.uint8), 2 * len(used) - 2
    for is_single in reversed(single):
        own = int(is_single[:take].sum())
        depth[:own] += 1
        take = 2 * (take - own)
    depth[:take] += 1
    lengths[used] = depth
    return lengths


class Code:
    """The code that the lengths of all ids define."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        width = np.int64(1) << (MAX_BITS - self.lengths[used])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = (np.cumsum(width) - width) >> (MAX_BITS - self.lengths[used])
        self.table = np.zeros(1 << MAX_BITS, np.uint32)
        self.table[: width.sum()] = np.repeat(used, width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of the ids, and the bit offset of every ``STRIDE``-th of them."""
        size = self.lengths[ids]
        at = np.cumsum(size) - size
        shifted = self.codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
        words = int(at[-1] + size[-1]) // 32 + 2 if len(ids) else 0
        high = np.bincount(at >> 5, (shifted >> np.uint64(32)).astype(float), words)
        low = np.bincount((at >> 5) + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(float), words)
        return (high + low).astype(">u4").tobytes(), at[::STRIDE]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        data = np.frombuffer(bits + bytes(MAX_BITS * STRIDE // 8 + 8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = checkpoints.astype(np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        for k in range(STRIDE):
            ahead = window[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & ((1 << MAX_BITS) - 1)
            out[k] = self.table[ahead]
            at += self.lengths[out[k]]
        return out.T.ravel()[:n]
