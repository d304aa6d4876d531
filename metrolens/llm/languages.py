"""Tell the language of a text from Bloom filters of n-grams that answer for all languages at once.

An n-gram is four bytes of the lower-case text, with everything in ASCII that isn't a letter taken as a space. Each slot
of the filter holds one bit for each language. Looking up an n-gram in two slots and keeping the common bits gives every
language that has it. A language wins by the share of the text's n-grams that it has, less the share that its filter
would report by chance.

The filter is fitted on about ``FIT_DOCS`` labelled documents. Predictions are local to each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.folds import about, remainder
from metrolens.llm.tables import read_table
from metrolens.llm.words import chunks, utf8

FIT_DOCS = 20_000
MIN_RATE = 1e-5  # an n-gram below this share of a language's n-grams isn't kept, so a language has 100,000 at most
RELATIVE_RATE = 0.2  # a language has an n-gram if its rate is at least this part of the highest rate of any language
UNKNOWN = "und"
GUESS = "struct<lang: string, score: double>"

_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
_SLOT = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams with a letter, and the index of the first of each text (with the end as last)."""
    data, ends = utf8(pc.utf8_lower(texts))
    # One space before each text and two after it, so that a single letter has an n-gram.
    padded = np.full(len(data) + 3 * (len(ends) - 1) + 1, 32, np.uint32)
    padded[np.arange(len(data)) + 3 * np.repeat(np.arange(len(ends) - 1), np.diff(ends)) + 1] = _LETTER[data]
    grams = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    begin = ends + 3 * np.arange(len(ends))
    keep = grams != 0x20202020
    keep[(begin[1:-1, None] - np.array([1, 2])).ravel()] = False  # those that reach into the next text
    count = np.concatenate([[0], np.cumsum(keep)])
    return grams[keep], count[begin.clip(max=len(grams))]


class Filter:
    """One Bloom filter for all languages: a bit per language in every slot."""

    def __init__(self, languages: list[str], grams: np.ndarray, language: np.ndarray) -> None:
        self.languages = languages
        self.shift = np.uint64(64 - max(10, int(16 * len(grams)).bit_length()))
        slots = np.zeros((1 << 64 - int(self.shift), -(-len(languages) // 8)), np.uint8)
        for at in self.slots(grams):
            np.bitwise_or.at(slots, (at, language // 8), (1 << language % 8).astype(np.uint8))
        self.bits = slots
        filled = np.unpackbits(slots, axis=1, bitorder="little")[:, : len(languages)].mean(axis=0)
        self.by_chance = filled ** len(_SLOT)

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        mixed = (grams.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        return [(mixed * odd) >> self.shift for odd in _SLOT]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of n-grams that the language has, corrected for chance."""
        grams, begin = ngrams(texts)
        one, two = self.slots(grams)
        total = np.maximum(np.diff(begin), 1)
        out = np.zeros((len(texts), len(self.languages)))
        for byte in range(self.bits.shape[1]):
            column = np.ascontiguousarray(self.bits[:, byte])
            found = column[one] & column[two]
            for k in range(8 * byte, min(8 * byte + 8, len(self.languages))):
                hits = np.concatenate([[0], np.cumsum(found >> (k - 8 * byte) & 1, dtype=np.int64)])
                out[:, k] = (hits[begin[1:]] - hits[begin[:-1]]) / total
        return ((out - self.by_chance) / np.maximum(1 - self.by_chance, 1e-9)).clip(0, 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for texts in chunks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                grams, n = np.unique(ngrams(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.astype(np.int64), "n": n}
                )


def fit_language_filter(docs: DataFrame, fit_docs: int = FIT_DOCS) -> Filter | None:
    """Filter of the languages in ``docs`` (``doc_id, text, lang``; null languages don't count); None if there are none."""
    ids = about(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"), fit_docs)
    counts = ids.select("lang", "text").mapInArrow(_count, "lang string, gram bigint, n bigint")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
    table = rates.where(F.col("rate") >= MIN_RATE).toPandas()
    if table.empty:
        return None
    table = table[table.rate >= RELATIVE_RATE * table.groupby("gram").rate.transform("max")]
    languages = sorted(table.lang.unique())
    return Filter(languages, table.gram.to_numpy(np.uint32), np.searchsorted(languages, table.lang))


def language_teller(model: Filter | None) -> Callable[[Column], Column]:
    """A function from a text column to the language and its score, from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is every text without a model. Of equal
    languages the first by name wins.
    """

    @F.arrow_udf(GUESS)
    def tell(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in chunks(texts):
            known = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model is None:
                known, best, score = known & False, np.zeros(len(part), int), np.zeros(len(part))
            else:
                shares = model.shares(part)
                best, score = shares.argmax(axis=1), shares.max(axis=1)
            langs += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, score, 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["lang", "score"]
        )

    return tell


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    tell = language_teller(fit_language_filter(docs.where(~held_out)))
    told = docs.select("doc_id", held_out.alias("held_out"), tell(F.col("text")).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")
