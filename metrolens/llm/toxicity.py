"""Score how toxic a text is, also where insults are disguised.

Disguises are taken as a noisy channel: letters become look-alike digits or signs, are repeated, or stand apart. A
suspicious piece of text opens a lattice of readings, and the Viterbi path through it under a letter trigram model is the
restored word. The text and its restored words are then scored by the words that tell toxic from other labelled documents:
naive Bayes weights, corrected by a logistic regression.

The trigram model counts the letters of all documents. The words are learned from about ``FIT_DOCS`` labelled documents.
Scores are local to each document.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.folds import about, remainder
from metrolens.llm.tables import read_table
from metrolens.llm.words import chunks, hash_words, utf8

FIT_DOCS = 20_000
MIN_RATE = 4
STEPS, HOLD = 400, 0.02  # of the regression; HOLD ties weights to where they start
THRESHOLD = 0.5

# Letters that a sign or digit can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SUBSTITUTED, REPEATED, EXTRA = 1.0, 0.5, 12.0  # costs of the channel, as negative logarithms

_LETTER = np.array([b - 96 if 97 <= b <= 122 else 0 for b in range(256)], np.int32)
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][ .\-_*/]{1,2}){2,}[^\W_](?![^\W_])")
_DISGUISED = re.compile(r"[a-z][*._-]*[0-9@$!|+(€£]|[a-z][*._-]+[a-z]|[0-9@$!|+(€£][a-z]|([a-z])\1\1")
_PUNCTUATION = re.compile(r"[\W_]+$")
_END = re.compile(r"[^\w@$!|+(€£]+$|_+$")


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(27**3, np.int64)
    for batch in batches:
        for texts in chunks(batch["text"]):
            letters = _LETTER[utf8(pc.utf8_lower(texts))[0]]
            total += np.bincount(letters[:-2] * 729 + letters[1:-1] * 27 + letters[2:], minlength=27**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"trigram": seen, "n": total[seen]})


class LetterModel:
    """Costs of letters after two others; 0 stands for any other character, 1 to 26 for a to z."""

    def __init__(self, counts: np.ndarray) -> None:
        three = counts.reshape(27, 27, 27).astype(float)
        two = three.sum(axis=0) + 0.1
        short = two / two.sum(axis=1, keepdims=True)
        self.cost = (-np.log((three + 5 * short) / (three.sum(axis=2, keepdims=True) + 5))).ravel().tolist()
        self.known: dict[str, str] = {}

    def restore(self, piece: str) -> str:
        """The likeliest word behind a disguised piece of lower-case text, whose signs at the end are punctuation."""
        return self._likeliest(_PUNCTUATION.sub("", piece))

    def readings(self, piece: str) -> set[str]:
        """The likeliest words if signs at the end are punctuation, and if they stand for letters."""
        return {self.restore(piece), self._likeliest(_END.sub("", piece))}

    def _likeliest(self, piece: str) -> str:
        if piece not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[piece] = self._viterbi(piece)
        return self.known[piece]

    def _viterbi(self, piece: str) -> str:
        paths = {(0, 0): (0.0, None)}  # last two letters: cost, and the letters so far as a chain
        before = ""
        for c in unicodedata.normalize("NFKD", piece):
            if "a" <= c <= "z":
                letters, cost, gone = c, 0.0, REPEATED if c == before else None
            else:
                letters, cost, gone = LOOKALIKES.get(c, ""), SUBSTITUTED, EXTRA if c in LOOKALIKES else 0.0
            before = c
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (so_far, chain) in paths.items():
                if gone is not None and ((a, b) not in after or so_far + gone < after[a, b][0]):
                    after[a, b] = so_far + gone, chain
                for letter in letters:
                    k = ord(letter) - 96
                    now = so_far + cost + self.cost[a * 729 + b * 27 + k]
                    if (b, k) not in after or now < after[b, k][0]:
                        after[b, k] = now, (chain, letter)
            paths = after
        _, chain = min(
            ((cost + self.cost[a * 729 + b * 27], chain) for (a, b), (cost, chain) in paths.items()), key=lambda x: x[0]
        )
        word = []
        while chain:
            chain, letter = chain
            word.append(letter)
        return "".join(reversed(word))

    def restored(self, texts: pa.Array) -> pa.Array:
        """Each text followed by the words restored from its suspicious pieces."""
        lowered = pc.fill_null(pc.utf8_lower(texts), "")
        more = []
        for text in lowered.to_pylist():
            pieces = {x[0] for x in _SPACED.finditer(text)} | {x for x in text.split() if _DISGUISED.search(x)}
            more.append(" ".join(sorted({word for piece in pieces for word in self.readings(piece)})))
        return pc.binary_join_element_wise(lowered, pa.array(more, lowered.type), " ")


def fit_letter_model(docs: DataFrame) -> LetterModel:
    """Letter trigrams of the ``text`` of all ``docs``; at most 27**3 counts reach the driver."""
    parts = docs.select("text").mapInArrow(_trigrams, "trigram bigint, n bigint")
    counts = np.zeros(27**3, np.int64)
    for trigram, n in parts.groupBy("trigram").agg(F.sum("n")).collect():
        counts[trigram] = n
    return LetterModel(counts)


class ToxicWords:
    """Hashes of telling words, ascending, and what each adds to the log-odds; ``base`` is that of a text without any."""

    def __init__(self, words: np.ndarray, add: np.ndarray, base: float) -> None:
        order = np.argsort(words)
        self.words, self.add, self.base = words[order], add[order], base

    def present(self, texts: pa.Array) -> np.ndarray:
        """Pairs of text and telling word, without repeats."""
        words, bounds = hash_words(texts)
        if not len(self.words):
            return np.zeros((2, 0), np.int64)
        at = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
        hit = np.flatnonzero(self.words[at] == words)
        return np.unique(np.stack([np.searchsorted(bounds, hit, "right") - 1, at[hit]]), axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        doc, word = self.present(texts)
        odds = self.base + np.bincount(doc, self.add[word], len(texts))
        return 1 / (1 + np.exp(-odds.clip(-500, 500)))

    def correct(self, doc: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression that starts from the present values and is held near them.

        Words that come together would otherwise count as evidence of their own each. Insults keep their full weight, and
        ``base`` stays as it is, so that one insult is enough.
        """
        start = now = self.add
        mean, square = np.zeros(len(now)), np.zeros(len(now))
        for step in range(1, STEPS + 1):
            odds = self.base + np.bincount(doc, now[word], len(toxic))
            error = 1 / (1 + np.exp(-odds.clip(-500, 500))) - toxic
            slope = np.bincount(word, error[doc], len(now)) + HOLD * (now - start)
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            now = now - 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.add = now


def fit_toxic_words(docs: DataFrame, labels: DataFrame, letters: LetterModel, fit_docs: int = FIT_DOCS) -> ToxicWords:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``), of which nulls don't count.

    A word is kept if toxic documents hold it ``MIN_RATE`` times as often as others and its likelihood ratio is beyond what
    chance gives among that many words. The sample bounds their number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                for texts in chunks(batch["text"].filter(pc.equal(batch["toxic"], toxic))):
                    words, bounds = hash_words(letters.restored(texts))
                    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
                    words = words[np.lexsort((words, doc))]  # the bounds still hold
                    new = np.ones(len(words), bool)
                    new[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
                    word, n = np.unique(words[new], return_counts=True)
                    zero = np.zeros(len(n), np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"word": word.view(np.int64), "toxic": n if toxic else zero, "other": zero if toxic else n}
                    )

    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = about(known, fit_docs).checkpoint()
    n = {toxic: rows for toxic, rows in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = n.get(1, 0), n.get(0, 0)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by fit_docs
    counts = texts.select("text", "toxic").mapInArrow(count, "word bigint, toxic bigint, other bigint")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).checkpoint()

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    total = F.col("toxic") + F.col("other")
    share = n_toxic / max(n_toxic + n_other, 1)
    ratio = F.lit(0.0)
    for column, of, p in (("toxic", n_toxic, share), ("other", n_other, 1 - share)):
        ratio += part(F.col(column), total * p) + part(of - F.col(column), (n_toxic + n_other - total) * p)
    telling = counts.select("word", "toxic", "other", ratio.alias("ratio"))
    rate = (F.col("toxic") + 0.5) * (n_other + 1) / ((F.col("other") + 0.5) * (n_toxic + 1))
    telling = telling.where((rate >= MIN_RATE) & (F.col("ratio") > 2 * float(np.log(max(counts.count(), 2)))))
    rows = telling.toPandas()
    p, q = (rows.toxic.to_numpy(float) + 0.5) / (n_toxic + 1), (rows.other.to_numpy(float) + 0.5) / (n_other + 1)
    words = rows.word.to_numpy(np.int64).view(np.uint64)
    model = ToxicWords(words, np.log(p / q), float(np.log((n_toxic + 0.5) / (n_other + 0.5))))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for part in chunks(batch["text"]):
                doc, word = model.present(letters.restored(part))
                held = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(part) + 1)), pa.int32()), word)
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(begin, len(part)), held], ["toxic", "words"])
                begin += len(part)

    seen = texts.select("text", F.col("toxic").cast("int")).mapInArrow(present, "toxic int, words array<bigint>").toArrow()
    if len(seen) and len(words):
        sizes = pc.list_value_length(seen["words"]).to_numpy()
        doc, word = np.repeat(np.arange(len(seen)), sizes), pc.list_flatten(seen["words"]).to_numpy()
        model.correct(doc, word, seen["toxic"].to_numpy().astype(float))
    return model


def toxicity_scorer(letters: LetterModel, words: ToxicWords) -> Callable[[Column], Column]:
    """A function from a text column to a score from 0 to 1; null counts as empty and gets the score of neutral text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*(words.score(letters.restored(x)) for x in chunks(texts)), np.zeros(0)]))

    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Scorer fitted on ``docs`` and on the labels outside the held-out fifth."""
    letters = fit_letter_model(docs)
    return toxicity_scorer(letters, fit_toxic_words(docs, labels.where(remainder(F.col("doc_id"), 5) != 0), letters))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return docs.where(fit_toxicity(docs, labels)(F.col("text")) < THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
