"""Find passages of a benchmark in documents.

A document leaks an item if one of its windows, as long as the item, has a weighted similarity of at least 0.8
to it over five-word shingles. A shingle weighs more the fewer items hold it.

1. A window that shares no shingle with the benchmark has similarity 0. So windows are laid only where a shingle of
   some item occurs, aligned as that item has it.
2. Each window gets a 64-bit SimHash of its words. The fingerprints of the items are indexed in 8 blocks of 8 bits.
   Two fingerprints that differ in at most 23 bits differ in at most 2 bits of some block, so looking up each block
   with up to 2 flipped bits finds every item within that radius.
3. The weighted shingle similarity of window and item decides.

The work is local to each document: nothing is shuffled. The index holds ``ITEMS_PER_PASS`` items at most; a larger
benchmark gets several indexes, each applied to all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.tables import read_table
from metrolens.llm.words import SHINGLE_WORDS, chunks, hash_shingles, hash_words

MIN_SIMILARITY = 0.8
RADIUS = 23
BLOCKS = 8
ITEMS_PER_PASS = 8192
LEAKS = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"

_LEAK = pa.list_(
    pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
)


def simhash(words: np.ndarray) -> np.ndarray:
    """Fingerprints of windows, one a row of word hashes; a hash of 0 marks a place without a word."""
    votes = np.unpackbits(words.view(np.uint8).reshape(*words.shape, 8), axis=2).sum(axis=1, dtype=np.int32)
    most = (words != 0).sum(axis=1)[:, None]
    return np.packbits(2 * votes > most, axis=1).view(np.uint64)[:, 0]


class Index:
    """Shingles and fingerprints of some benchmark items."""

    def __init__(self, ids: list[int | None], texts: list[str | None]) -> None:
        words, bounds = hash_words(pa.array(texts, pa.large_string()))
        long = np.flatnonzero(np.diff(bounds) >= SHINGLE_WORDS)
        self.ids = [ids[i] for i in long]
        self.sizes = np.diff(bounds)[long]
        shingles, cuts = hash_shingles(words, bounds)
        own = [shingles[cuts[i] : cuts[i + 1]] for i in long]
        self.prints = np.array([simhash(words[None, bounds[i] : bounds[i + 1]])[0] for i in long], np.uint64)
        self.items = [np.unique(x) for x in own]
        self.known, held_by = np.unique(np.concatenate([*self.items, np.zeros(0, np.uint64)]), return_counts=True)
        self.rare = np.log(1.0 + len(own))
        self.weights = np.log(1.0 + len(own) / held_by)
        self.totals = np.array([self.weigh(x).sum() for x in self.items])
        # Each place of a known shingle in an item: which window to lay when a document holds that shingle.
        every = np.concatenate([*own, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.place_of = np.searchsorted(every[order], self.known), np.searchsorted(every[order], self.known, "right")
        self.place = np.concatenate([*(np.arange(len(x)) for x in own), np.zeros(0, np.int64)])[order]
        self.place_size = np.repeat(self.sizes, [len(x) for x in own])[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.known >> np.uint64(44)] = True
        # For each block and each value of its 8 bits, one bit per item that is at most 2 bits away there.
        value = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ value[None])
        self.near = np.packbits(apart <= RADIUS // BLOCKS, axis=1)

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, shingles).clip(max=len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weights[at], self.rare)

    def windows(self, shingles: np.ndarray, cuts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Document, first word and length of each window to look at, without repeats."""
        maybe = np.flatnonzero(self.seen[shingles >> np.uint64(44)])
        at = np.searchsorted(self.known, shingles[maybe]).clip(max=len(self.known) - 1)
        found = self.known[at] == shingles[maybe]
        maybe, at = maybe[found], at[found]
        doc = np.searchsorted(cuts, maybe, "right") - 1
        number = self.place_of[1][at] - self.place_of[0][at]
        which = np.arange(number.sum()) + np.repeat(self.place_of[0][at] - np.cumsum(number) + number, number)
        word = np.repeat(maybe - cuts[doc] + bounds[doc], number) - self.place[which]
        return np.unique(np.stack([np.repeat(doc, number), word, self.place_size[which]], axis=1), axis=0)

    def candidates(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of window and item whose fingerprints differ in at most ``RADIUS`` bits."""
        for begin in range(0, len(prints), 1024):
            some = prints[begin : begin + 1024]
            value = some.view(np.uint8).reshape(-1, BLOCKS)
            close = self.near[value[:, 0], :, 0]
            for b in range(1, BLOCKS):
                close = close | self.near[value[:, b], :, b]
            window, item = np.nonzero(np.unpackbits(close, axis=1, count=len(self.ids)))
            within = np.bitwise_count(some[window] ^ self.prints[item]) <= RADIUS
            yield window[within] + begin, item[within]

    def similarity(self, shingles: np.ndarray, item: int) -> np.ndarray:
        """Weighted similarity of each row of shingles (0: none) to an item, as sets."""
        rows = np.sort(shingles, axis=1)
        fresh = rows != 0
        fresh[:, 1:] &= rows[:, 1:] != rows[:, :-1]
        weight = self.weigh(rows) * fresh
        own = self.items[item]
        common = (weight * (own[np.searchsorted(own, rows).clip(max=len(own) - 1)] == rows)).sum(axis=1)
        return common / (self.totals[item] + weight.sum(axis=1) - common)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        words, bounds = hash_words(texts)
        shingles, cuts = hash_shingles(words, bounds)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(self.ids) or not len(windows := self.windows(shingles, cuts, bounds)):
            return out
        doc, word, size = windows.T
        prints = np.zeros(len(windows), np.uint64)
        for length in np.unique(size):
            rows = np.flatnonzero(size == length)
            for part in np.array_split(rows, 1 + len(rows) * length // 100_000):
                at = word[part, None] + np.arange(length)
                there = (at >= bounds[doc[part], None]) & (at < bounds[doc[part] + 1, None])
                prints[part] = simhash(np.where(there, words[at.clip(0, len(words) - 1)], np.uint64(0)))
        pairs = [np.stack(x) for x in self.candidates(prints)]
        window, item = np.concatenate(pairs, axis=1)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for one in np.unique(item):
            rows = window[item == one]
            for length in np.unique(size[rows]):
                some = rows[size[rows] == length]
                first = word[some] - bounds[doc[some]] + cuts[doc[some]]
                at = first[:, None] + np.arange(length - SHINGLE_WORDS + 1)
                there = (at >= cuts[doc[some], None]) & (at < cuts[doc[some] + 1, None])
                score = self.similarity(np.where(there, shingles[at.clip(0, len(shingles) - 1)], np.uint64(0)), one)
                for w, s in zip(some[score >= MIN_SIMILARITY], score[score >= MIN_SIMILARITY], strict=True):
                    key = int(doc[w]), int(one)
                    best[key] = max(best.get(key, (0.0, -1)), (float(s), int(w)))
        for (d, one), (score, w) in sorted(best.items()):
            first = max(int(word[w] - bounds[d]), 0)
            last = min(int(word[w] - bounds[d] + size[w]), int(bounds[d + 1] - bounds[d]))
            out[d].append(
                {"item_id": self.ids[one], "similarity": score, "first_word": first, "n_words": last - first}
            )
        return out


def _scanner(index: Index) -> Callable[[Column], Column]:
    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        found = [row for part in chunks(texts) for row in index.leaks(part)]
        return pa.array(found, _LEAK)

    return leaks


def leak_finder(benchmark: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to the array of benchmark items that the text leaks.

    ``benchmark`` has ``item_id`` and ``text``. Items that are null or shorter than five words are never found;
    repeated items are found each. A null or short text leaks nothing and gives an empty array.
    """
    rows = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator()
    scanners = [_scanner(Index(*zip(*part, strict=True))) for part in batched(rows, ITEMS_PER_PASS)]
    return lambda text: F.concat(F.array().cast(LEAKS), *(scan(text) for scan in scanners))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item that it leaks: ``doc_id, item_id, similarity, first_word, n_words``."""
    return docs.select("doc_id", F.inline(leak_finder(benchmark)(F.col("text"))))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no item, with all their columns."""
    return docs.where(F.size(leak_finder(benchmark)(F.col("text"))) == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
