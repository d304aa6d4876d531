"""Find the phrases of each language whose words occur together far more often than by chance.

Every word of a text begins one window: the word and the four after it, padded with nulls where the piece of text ends.
Counts of these longest windows say how often every shorter phrase occurs as well, since each occurrence of a phrase begins
exactly one window. So the texts are counted once at full length, and a ROLLUP over the window's words sums the rest.

Most windows of real text occur once. A first pass therefore counts words, pairs and triples in a fixed number of buckets, and
a window ends before one whose bucket holds too few for any phrase to be kept. This can't change the result. It saves less the
more pairs share a bucket: beyond about a billion words, raise ``buckets``, which take three bits each in every task.

Null texts are empty, and null languages are ``und``. Texts may be of any length, and repeated rows count each time. Other
columns are ignored. Tables without a phrase that is frequent enough give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.llm.tables import read_table, stored
from metrolens.llm.words import chunks, mix, utf8

WORDS = [f"word{i}" for i in range(1, 6)]
LEAST = 100
BUCKETS = 1 << 24
BLOCK = 1 << 16
CHUNK_BYTES = 3_000_000
COUNTED = 3  # sizes of phrases that the first pass counts

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_IN_WORD = ~(_ENDS_PIECE | np.isin(np.arange(256), [*b" \t"]))


class Words:
    """The words of some texts in order: ``ids`` into ``names``, the text of each, and whether the next is in its piece."""

    def __init__(self, texts: pa.Array) -> None:
        data, ends = utf8(texts)
        data = _LOWER[data]
        inside = _IN_WORD[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = ends[:-1][np.diff(ends) > 0]
        first[heads] = inside[heads]
        starts = np.flatnonzero(first)
        breaks = np.cumsum(_ENDS_PIECE[data])[starts]
        self.text = np.searchsorted(ends, starts, "right") - 1
        letters = data[inside]
        bounds = np.append((np.cumsum(inside) - 1)[starts], len(letters)).astype(np.int64)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
        found = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        self.ids, self.names = found.indices.to_numpy(), found.dictionary
        self.goes_on = (np.diff(breaks, append=-1) == 0) & (np.diff(self.text, append=-1) == 0)

    def buckets(self, langs: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one, two and three words from each word on: whether they are in one piece, and their bucket.

        ``langs`` are hashes of the texts' languages. Each size has buckets of its own.
        """
        hashes = pd.util.hash_array(self.names.to_numpy(zero_copy_only=False), categorize=False)[self.ids]
        joined, whole = langs[self.text] + hashes, np.ones(len(self.ids), bool)
        for size in range(COUNTED):
            if size:
                joined = joined * np.uint64(3) + _ahead(hashes, size, 0)
                whole = whole & _ahead(self.goes_on, size - 1, False)
            yield whole, (mix(joined) % np.uint64(buckets)).astype(np.int64) + size * buckets


def _ahead(values: np.ndarray, places: int, end: object) -> np.ndarray:
    """For each place the value so many places later."""
    return np.append(values[places:], np.full(min(places, len(values)), end, values.dtype))


def _each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array, np.ndarray]]:
    """Words, languages and hashes of the languages of some texts at a time."""
    for batch in batches:
        begin = 0
        for texts in chunks(batch["text"], CHUNK_BYTES):
            lang = batch["lang"].slice(begin, len(texts))
            begin += len(texts)
            yield Words(texts), lang, pd.util.hash_array(lang.to_numpy(zero_copy_only=False))


def _count(buckets: int, least: int) -> Callable:
    """Per task and block of buckets: how often each was met, up to ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTED * buckets, np.min_scalar_type(least))
        for words, _, langs in _each_chunk(batches):
            for whole, bucket in words.buckets(langs, buckets):
                seen, n = np.unique(bucket[whole], return_counts=True)
                counts[seen] = np.minimum(counts[seen] + n, least)
        for block, part in enumerate(counts.reshape(-1, min(BLOCK, buckets))):
            if part.any():
                packed = zstandard.compress(part.tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed])], ["block", "counts"])

    return run


def _frequent(rows: DataFrame, buckets: int, least: int) -> np.ndarray:
    """A bit for each bucket: whether it was met at least ``least`` times."""
    kind = np.min_scalar_type(least)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                part = np.frombuffer(zstandard.decompress(packed), kind)
                sums[block] = np.minimum(sums.get(block, 0) + part.astype(np.int64), least).astype(kind)
        full = [np.packbits(x >= least).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int64()), pa.array(full, pa.binary())], ["block", "full"])

    parts = rows.mapInArrow(_count(buckets, least), "block bigint, counts binary")
    block = min(BLOCK, buckets)
    out = np.zeros((COUNTED * buckets // block, block // 8), np.uint8)
    for number, full in parts.repartition("block").mapInArrow(add, "block bigint, full binary").collect():  # a bit a bucket
        out[number] = np.frombuffer(full, np.uint8)
    return out.reshape(-1)


def _windows(frequent: np.ndarray) -> Callable:
    """The window of each word: the word and those that follow it, with null after the end."""
    buckets = 8 * len(frequent) // COUNTED
    ids = ["lang", *WORDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, langs in _each_chunk(batches):
            often = [
                whole & (frequent[bucket >> 3] >> (7 - (bucket & 7)) & 1).astype(bool)
                for whole, bucket in words.buckets(langs, buckets)
            ]
            lang = lang.dictionary_encode()
            columns, reaches = [lang.indices.to_numpy()[words.text]], np.ones(len(words.ids), bool)
            for place in range(len(WORDS)):
                size = min(place + 1, COUNTED)
                reaches = reaches & _ahead(often[size - 1], place + 1 - size, False)
                columns.append(np.where(reaches, _ahead(words.ids, place, -1), -1))
            names = [lang.dictionary] + [words.names] * len(WORDS)
            found = [name.take(pa.array(c, mask=c < 0)).cast(pa.string()) for name, c in zip(names, columns, strict=True)]
            yield from pa.table(found, ids).to_batches(max_chunksize=100_000)

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST, buckets: int = BUCKETS) -> DataFrame:
    """How often every phrase of one to five words occurs in a language, from ``least`` times on.

    Returns ``lang, size, phrase, n``; the row of size 0 has the number of all words.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    kinds = ", ".join(f"{name} string" for name in ["lang", *WORDS])
    windows = rows.mapInArrow(_windows(_frequent(rows, buckets, least)), kinds)
    longest = windows.groupBy("lang", *WORDS).agg(F.count("*").alias("n"))
    sums = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    size = F.lit(len(WORDS)) - F.length(F.regexp_replace(F.bin("level"), "0", ""))
    counts = sums.select("lang", size.alias("size"), F.concat_ws(" ", *WORDS).alias("phrase"), "n", F.array(*WORDS).alias("words"))
    padded = (F.col("size") > 0) & F.get("words", F.col("size") - 1).isNull()
    return counts.where((F.col("size") >= 0) & ~padded & ((F.col("n") >= least) | (F.col("size") == 0))).drop("words")


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST, buckets: int = BUCKETS) -> DataFrame:
    """The ``most`` phrases of two to five words of each language with the highest score.

    A phrase that occurs ``a`` times is cut in two where its score ``1000 * a * n / (l * r)`` is lowest, rounded down: ``l`` and
    ``r`` count the parts and ``n`` all words. Phrases that only occur inside one longer phrase are left out.
    """
    counts = stored(phrase_counts(docs, least, buckets), "phrase-counts")
    some = counts.where("size >= 2").select("lang", "size", "phrase", F.col("n").alias("a"))
    longer = some.where("size >= 3").select(
        "lang", F.expr("explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))").alias("phrase"), "a"
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = some.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")
    cuts = kept.select("lang", "size", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.selectExpr(
        "*", "substring_index(phrase, ' ', k) as left_part", "substring_index(phrase, ' ', k - size) as right_part"
    )
    for part, count in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.join(counts.where("size = 0").select("lang", "n"), "lang")
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "anlr"}
    cuts = cuts.withColumn("over", 1000 * (exact["a"] * exact["n"])).withColumn("under", exact["l"] * exact["r"])
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")
    )
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
