"""Group documents that are copies or near copies of each other.

Two texts are linked if their sequences of five-word shingles align well: with c shingles matched in the same order,
c / (n1 + n2 - c) is at least 0.8. Moved passages lower this similarity, as an edit distance would. A class holds all
documents that links connect; its id is the smallest ``doc_id`` in it.

Candidates come from Order MinHash. Each of 30 tables orders the shingles of a text, labelled with the number of their
occurrence, by a hash of its own, takes the six smallest and hashes them in text order to a key. Texts of similarity
0.8 share the key of one table with a chance of about 0.26, so all 30 miss about one pair in 10,000, and fewer above.
Texts of under 12 shingles have one-shingle keys instead; from 12 to 14 they have both kinds.

Copies collapse to one text first. A key may still be held by a third of the texts, so its texts are compared in rounds.
First each meets two leaders of the key: the one that shares most keys with others (in a group of edited copies usually the
original) and one picked by a hash per key. Later rounds take ever more leaders among the rest, until any two texts of a key
were compared or are in one class already. Groups of copies join early, so their pairs grow in proportion to the texts. Only
texts that share keys but stay apart, such as forms filled in differently, go further. Those that share a shingle which few
others have are paired by it. Any other two texts can't match such shingles, so they are compared only if the rest of their
shingles suffice for a similarity of 0.8. Heavily edited copies of one text thus meet only if they have edits in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from metrolens.llm.tables import read_table, stored
from metrolens.llm.words import chunks, hash_shingles, hash_words, mix
from metrolens.operators.graph import connected_components

MIN_SIMILARITY = 0.8
TABLES = 30
MINIMA = 6
SHORT, MIDDLE = 12, 15
FEW = 8  # texts at most that have a shingle by which they are paired
LEADERS = 12  # of a key in the second round; each further round has so many times more
SHINGLE = np.dtype("<u4")  # as texts are compared; a chance match among four billion hashes can only add to a similarity
KEPT = 32  # shingles expected under a table's limit; fewer than six come under it about once in 10**8 texts

_random = np.random.default_rng(8)
_TABLE = _random.integers(1, 2**62, TABLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RANK = _random.integers(1, 2**62, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def label_occurrences(shingles: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that tell the first, second and later occurrences of a shingle in its text apart."""
    own = shingles + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order[1:]] != own[order[:-1]]
    begin = np.flatnonzero(new)
    number = np.empty(len(own), np.uint64)
    number[order] = np.arange(len(own)) - np.repeat(begin, np.diff(begin, append=len(own)))
    return mix(shingles + number * np.uint64(0xC2B2AE3D27D4EB4F))


def order_keys(shingles: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
    """The Order MinHash keys of each text; none for a text without words."""
    size = np.diff(cuts)
    doc = np.repeat(np.arange(len(size)), size)
    labelled = label_occurrences(shingles, doc)
    limit = np.where(size > KEPT, KEPT / np.maximum(size, 1) * 2.0**64, 2.0**64 - 2048).astype(np.uint64)[doc]
    long, single = np.zeros((len(size), TABLES), np.uint64), np.zeros((len(size), TABLES), np.uint64)
    for t in range(TABLES):
        value = labelled * _TABLE[t]
        low = np.flatnonzero(value < limit)
        low = low[np.lexsort((value[low], doc[low]))]
        number = np.bincount(doc[low], minlength=len(size))
        at = (np.cumsum(number) - number)[:, None] + np.arange(MINIMA)
        there = np.arange(MINIMA) < number[:, None]
        place = np.where(there, np.append(low, 0)[np.where(there, at, len(low))], len(labelled))
        hashes = np.append(labelled, np.uint64(0))
        single[:, t] = mix(hashes[place[:, 0]] + np.uint64(2 * t))
        long[:, t] = mix((hashes[np.sort(place, axis=1)] * _RANK).sum(axis=1, dtype=np.uint64) + np.uint64(2 * t + 1))
    return [
        np.concatenate([single[i, : TABLES if 0 < n < MIDDLE else 0], long[i, : TABLES if n >= SHORT else 0]]).view(np.int64)
        for i, n in enumerate(size)
    ]


def text_keys(texts: pa.Array, words: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """128 bits that equal texts share, whatever their case and punctuation; None for null.

    Texts without words are compared as they are.
    """
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
    key = np.zeros((len(texts), 2), np.uint64)
    some = np.diff(bounds) > 0
    for k, odd in enumerate((np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))):
        if some.any():
            key[some, k] = np.add.reduceat(mix(words ^ (place + np.uint64(1)) * odd), bounds[:-1][some])
    raw = [f"_{x}".encode() if not w and x is not None else None for w, x in zip(some, _plain(texts, ~some), strict=True)]
    null = texts.is_null().to_numpy(zero_copy_only=False)
    return [None if n else r if r is not None else key[i].tobytes() for i, (n, r) in enumerate(zip(null, raw, strict=True))]


def _plain(texts: pa.Array, wanted: np.ndarray) -> list[str | None]:
    return [texts[i].as_py() if w else None for i, w in enumerate(wanted)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = 0
        for texts in chunks(batch["text"]):
            words, bounds = hash_words(texts)
            ids = batch.select(["doc_id", "row_key", "row_check"]).slice(begin, len(texts))
            begin += len(texts)
            shingles, cuts = hash_shingles(words, bounds)
            keys = pa.array(order_keys(shingles, cuts), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(text_keys(texts, words, bounds), pa.binary()), keys, pa.array(np.diff(cuts))],
                ["doc_id", "row_key", "row_check", "text_key", "keys", "size"],
            )


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """Matched shingles over all shingles of the best alignment within the band that similarity 0.8 allows.

    Exact from 0.8 on; below, it may be too low. Bit i of ``row`` is 0 where the longest common subsequence grows.
    """
    total, ends = len(a) + len(b), 0
    for _ in range(2):  # equal beginnings, then equal ends
        other = np.flatnonzero(a[: len(b)] != b[: len(a)])
        same = int(other[0]) if len(other) else min(len(a), len(b))
        a, b, ends = a[same:][::-1], b[same:][::-1], ends + same
    band = int(total * (1 - 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY))) + 1
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    window = (1 << 2 * band + 1) - 1
    for j, x in enumerate(b.tolist()):
        if (hit := where.get(x)) and (hit := hit & (window << j - band if j > band else window >> band - j)):
            step = row & hit
            row = (row + step | row - step) & full
    common = ends + len(a) - row.bit_count()
    return common / (total - common) if total else 1.0


@F.arrow_udf(DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity of texts given as bytes of shingles; 0 where they have too few shingles in common for ``MIN_SIMILARITY``."""
    out = []
    for x, y in zip(left, right, strict=True):
        a, b = np.frombuffer(x.as_py(), SHINGLE), np.frombuffer(y.as_py(), SHINGLE)
        some, others = set(a.tolist()), set(b.tolist())
        common = len(some & others) + min(len(a) - len(some), len(b) - len(others))
        out.append(aligned(a, b) if common >= MIN_SIMILARITY * (len(a) + len(b) - common) else 0.0)
    return pa.array(out, pa.float64())


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with 96 bits that tell rows apart by id and text, also where ids are null or repeated."""
    return docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "text",
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.hash("doc_id", "text").alias("row_check"),
    )


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``u, v`` of text keys whose texts are similar enough."""
    return (
        pairs.join(texts.select(F.col("text_key").alias("u"), F.col("shingles").alias("a")), "u")
        .join(texts.select(F.col("text_key").alias("v"), F.col("shingles").alias("b")), "v")
        .where(similarity("a", "b") >= MIN_SIMILARITY)
        .select("u", "v")
        .checkpoint()
    )


def _roots(links: DataFrame) -> DataFrame:
    """``text_key`` and ``root`` of every linked text."""
    linked = links.select(F.col("u").alias("station")).union(links.select("v"))
    found = connected_components(linked, links)
    return found.select(F.col("station").alias("text_key"), F.col("component").alias("root")).checkpoint()


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text in their order, as bytes."""
    for batch in batches:
        begin = 0
        for texts in chunks(batch["text"]):
            shingles, cuts = hash_shingles(*hash_words(texts))
            data = (shingles >> np.uint64(32)).astype(SHINGLE).tobytes()
            held = [data[SHINGLE.itemsize * a : SHINGLE.itemsize * b] for a, b in zip(cuts, cuts[1:])]
            keys = batch["text_key"].slice(begin, len(texts))
            begin += len(texts)
            yield pa.RecordBatch.from_arrays([keys, pa.array(held, pa.binary())], ["text_key", "shingles"])


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of a text, which tells the first, second and later occurrences apart."""
    for batch in batches:
        for key, held in zip(batch["text_key"], batch["shingles"], strict=True):
            shingles = np.frombuffer(held.as_py(), SHINGLE).astype(np.uint64)
            labels = label_occurrences(shingles, np.zeros(len(shingles), np.int64))
            yield pa.RecordBatch.from_arrays([pa.repeat(key, len(labels)), pa.array(labels.view(np.int64))], ["text_key", "shingle"])


def _few_holders(texts: DataFrame) -> DataFrame:
    """``holders``, the keys of the texts that have a shingle, for every shingle that at most ``FEW`` of the ``texts`` have."""
    held = texts.select("text_key", "shingles").mapInArrow(_labelled, "text_key binary, shingle bigint")
    few = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= FEW).select("shingle")
    return held.join(few, "shingle").groupBy("shingle").agg(F.collect_list("text_key").alias("holders")).select("holders").checkpoint()


def _pairs_of_few(holders: DataFrame, rest: DataFrame) -> DataFrame:
    """The pairs ``u, v`` of texts in different classes that share both a key in ``rest`` and a shingle in ``holders``."""
    ends = holders.where(F.size("holders") > 1).select(F.explode("holders").alias("u"), "holders")
    pairs = ends.select("u", F.explode("holders").alias("v")).where("u < v").distinct()
    keys = rest.groupBy("text_key").agg(F.first("root").alias("root"), F.collect_list("key").alias("keys"))
    return (
        pairs.join(keys.withColumnRenamed("text_key", "u"), "u")
        .join(keys.select(F.col("text_key").alias("v"), F.col("root").alias("root_1"), F.col("keys").alias("keys_1")), "v")
        .where((F.col("root") != F.col("root_1")) & F.arrays_overlap("keys", "keys_1"))
        .select("u", "v")
    )


def _at_most(matched: Column, size: Column, other: Column) -> Column:
    """The similarity of texts of two sizes if as many shingles are matched."""
    return matched / (size + other - matched)


def _apart(held: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows ``key, text_key, size, common`` of keys whose texts aren't all in one class, with ``root`` and the key's ``n``.

    Texts that have too few shingles in common with others for the smallest text of the key are left out.
    """
    rows = held.join(roots, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    keys = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"), F.min("size").alias("smallest")
    )
    rows = rows.join(keys.where("low != high").select("key", "n", "smallest"), "key")
    return rows.where(_at_most(F.col("common"), F.col("size"), F.col("smallest")) >= MIN_SIMILARITY).drop("smallest").checkpoint()


def _joined(roots: DataFrame, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``roots`` after the classes of similar ``pairs`` became one."""
    links = _linked(pairs, texts)
    return roots if links.isEmpty() else _roots(links.union(roots.select("text_key", "root")))


def _join_rest(held: DataFrame, roots: DataFrame, compared: DataFrame, texts: DataFrame) -> DataFrame:
    """``roots`` after all texts that share a key in ``held`` were compared, except within classes.

    First, texts that share a shingle of few texts are compared. Later pairs can't match such shingles, which bounds their
    similarity; those bounded below 0.8 are left out. A leader has met all others of its key and leaves it. The last round of
    a key makes all its texts leaders.
    """
    columns = ["key", "text_key", "size", "common"]
    rest, leaders = _apart(held.withColumn("common", F.col("size")), roots), LEADERS
    if not rest.isEmpty():
        holders = _few_holders(texts.join(rest.select("text_key").distinct(), "text_key"))
        pairs = _pairs_of_few(holders, rest).join(compared, ["u", "v"], "left_anti").checkpoint()
        roots, compared = _joined(roots, pairs, texts), compared.union(pairs)
        few = holders.select(F.explode("holders").alias("text_key")).groupBy("text_key").agg(F.count(F.lit(1)).alias("few"))
        common = F.col("size") - F.coalesce("few", F.lit(0))
        rest = _apart(rest.drop("common", "root", "n").join(few, "text_key", "left").withColumn("common", common).select(columns), roots)
    while not rest.isEmpty():
        leads = F.pmod(F.xxhash64("text_key"), F.lit(1 << 30)) * F.col("n") < leaders * (1 << 30)
        first = rest.where(leads).select("key", *(F.col(c).alias(f"{c}_1") for c in ("text_key", "root", "size", "common")))
        pairs = (
            rest.join(first, "key")
            .where("root != root_1")
            .where(_at_most(F.least("common", "common_1"), F.col("size"), F.col("size_1")) >= MIN_SIMILARITY)
            .select(F.least("text_key", "text_key_1").alias("u"), F.greatest("text_key", "text_key_1").alias("v"))
            .distinct()
            .join(compared, ["u", "v"], "left_anti")
            .checkpoint()
        )
        roots, compared = _joined(roots, pairs, texts), compared.union(pairs)
        rest = _apart(rest.where(~leads).select(columns), roots)
        leaders *= LEADERS
    return roots


def _classes(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, row_check, text_key`` of every row, with the ``root`` that all texts of its class share."""
    rows = _keyed(docs).drop("row")
    kinds = "doc_id bigint, row_key bigint, row_check int, text_key binary, keys array<bigint>, size bigint"
    sketches = stored(rows.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(_sketch, kinds), "sketches")

    texts = sketches.where("text_key is not null").groupBy("text_key").agg(
        F.min(F.struct("row_key", "row_check")).alias("one"), F.min("keys").alias("keys"), F.min("size").alias("size")
    )
    held = texts.select("text_key", "size", F.explode("keys").alias("key"))
    common = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    held = held.join(common, "key").checkpoint()
    shared = held.groupBy("text_key").agg(F.sum("n").alias("shared"))
    leaders = (
        held.join(shared, "text_key")
        .groupBy("key")
        .agg(
            F.max(F.struct("shared", "text_key"))["text_key"].alias("hub"),
            F.min(F.struct(F.xxhash64("key", "text_key"), "text_key"))["text_key"].alias("other"),
        )
        .checkpoint()
    )
    pairs = (
        held.join(leaders, "key")
        .select("text_key", F.explode(F.array("hub", "other")).alias("leader"))
        .where("text_key != leader")
        .select(F.least("text_key", "leader").alias("u"), F.greatest("text_key", "leader").alias("v"))
        .distinct()
        .checkpoint()
    )
    ends = pairs.select(F.col("u").alias("text_key")).union(pairs.select("v")).distinct()
    wanted = texts.join(ends, "text_key").select("text_key", "one.*")
    full = rows.join(wanted, ["row_key", "row_check"]).groupBy("text_key").agg(F.min("text").alias("text"))
    full = full.mapInArrow(_shingles, "text_key binary, shingles binary").checkpoint()
    rest = held.where("n > 3").join(leaders, "key").where("text_key not in (hub, other)").select("key", "text_key", "size")
    roots = _join_rest(rest, _roots(_linked(pairs, full)), pairs, full)
    return (
        sketches.drop("keys", "size")
        .join(roots, "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key", F.encode(F.concat_ws(":", "row_key", "row_check"), "UTF-8")))
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Empty texts are copies of each other. A row without text is alone in its class. A class whose ids are all null
    has a null id.
    """
    rows = _classes(docs)
    first = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(first, "root").select("doc_id", "class_id")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class, with all its columns; null ids come last.

    Of rows that repeat both id and text, one stays.
    """
    stays = (
        _classes(docs)
        .groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "row_check")).alias("first"))
        .select("first.row_key", "first.row_check")
    )
    keys = ["row_key", "row_check"]
    return _keyed(docs).select("row", *keys).join(stays, keys, "left_semi").dropDuplicates(keys).select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of copies and near copies of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
