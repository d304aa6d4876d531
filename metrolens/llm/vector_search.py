"""Exact search for the largest inner products.

Candidates are sorted by length and cut into blocks, and every block of queries meets every block of candidates. A query
knows a score that its k-th best result reaches at least, from the longest vectors. Within a block of candidates that
score sets the cosine needed:

- above 1: the whole block is skipped;
- high: only candidates are taken whose value in the query's largest coordinate, relative to their length, lies in the
  range that such a cosine allows;
- lower: only candidates are taken that are long enough to reach the score.

The products of the vectors taken decide, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.llm.tables import read_table, stored

K = 20
SCALE = 64
BLOCK = 8192
QUERY_BLOCK = 2048
COORDINATE_FROM = 0.5  # needed cosine from which the coordinate rule leaves fewer candidates than the length rule

_PACKED = "block bigint, ids binary, vectors binary, floors binary"


def _array(rows: pa.Array) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows; doubles do up to 2**53."""
    width = min(a.shape[-1], b.shape[-1])
    a, b = a[..., :width], b[..., :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _pack(rows: DataFrame, size: int, longest: tuple[np.ndarray, np.ndarray], k: int) -> DataFrame:
    """Blocks of up to ``size`` rows. ``floors`` holds what the k-th score of each row is at least, if it is a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), size):
                part = batch.slice(begin, size)
                ids, vectors = part["vec_id"].to_numpy(), _array(part["vector"])
                floors = np.full(len(ids), np.iinfo(np.int64).min)
                if len(longest[0]) > k:
                    scores = _products(vectors, longest[1])
                    scores[ids[:, None] == longest[0]] = np.iinfo(np.int64).min
                    floors = np.partition(scores, -k, axis=1)[:, -k]
                columns = [pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, floors)]
                yield pa.RecordBatch.from_arrays([pa.array([int(ids[0])]), *columns], ["block", "ids", "vectors", "floors"])

    return rows.select("vec_id", "vector").mapInArrow(run, _PACKED)


def search_block(
    queries: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (ids, vectors, floors) its id, and the ids and scores of its best candidates in this block."""
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    length = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.maximum(length, 1e-300)[:, None]
    by_value = np.argsort(unit, axis=0)
    ranked = np.take_along_axis(unit, by_value, axis=0)
    for query, vector, floor in zip(*queries, strict=True):
        own = float(np.linalg.norm(vector))
        needed = floor / max(own * length[0], 1e-300)
        if needed > 1 + 1e-9:
            continue
        if needed > COORDINATE_FROM and own:
            f = int(np.abs(vector).argmax())
            at, slack = vector[f] / own, np.sqrt(max(0.0, 1 - needed**2) * (1 - (vector[f] / own) ** 2))
            high = 1.0 if at >= needed else at * needed + slack
            low = -1.0 if at <= -needed else at * needed - slack
            begin, end = np.searchsorted(ranked[:, f], [low - 1e-9, high + 1e-9])
            taken = by_value[begin:end, f]
        else:
            enough = floor / own if own and floor > 0 else 0.0
            taken = slice(0, int(np.searchsorted(-length, -enough * (1 - 1e-9), "right")))
        scores = _products(vector[None], vectors[taken])[0]
        others = ids[taken]
        good = np.flatnonzero((scores >= floor) & (others != query))
        best = good[np.lexsort((others[good], -scores[good]))[:k]]
        yield int(query), others[best], scores[best]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def matrix(row: dict, name: str) -> np.ndarray:
        n = len(row[f"{name}ids"]) // 8
        return np.frombuffer(row[f"{name}vectors"]).reshape(n, -1)

    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            asked = np.frombuffer(row["q_ids"], np.int64), matrix(row, "q_"), np.frombuffer(row["q_floors"], np.int64)
            found = list(search_block(asked, np.frombuffer(row["ids"], np.int64), matrix(row, ""), k))
            if found:
                query, ids, scores = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query, [len(x) for x in ids])), *(pa.array(np.concatenate(x)) for x in (ids, scores))],
                    ["query_id", "vec_id", "score"],
                )


def integer_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the components of ``embedding`` times ``scale``, rounded down.

    Rows with a null id, vector or component, or one that isn't finite, are left out. Of rows that repeat an id, the
    smallest vector counts.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = table.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_products(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has unique ``vec_id`` and ``vector`` with whole numbers. Every row but the query itself is a candidate.
    Of equal scores the smaller id comes first.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(vectors.withColumn("length", length), "vectors")
    top = rows.orderBy(F.desc("length"), "vec_id").limit(BLOCK).select("vec_id", "vector").toArrow()  # bounded
    longest = top["vec_id"].to_numpy(), _array(top["vector"].combine_chunks())
    none = np.zeros(0, np.int64), np.zeros((0, 0))

    queries = stored(_pack(rows.where(is_query), QUERY_BLOCK, longest, k), "query-blocks")
    blocks = [row.block for row in queries.select("block").collect()]  # a number for each block of queries
    by_length = rows.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    packed = _pack(by_length, BLOCK, none, k).select("ids", "vectors")
    packed = packed.withColumn("block", F.explode(F.array(*map(F.lit, blocks)).cast("array<bigint>")))
    asked = queries.select("block", *(F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "floors")))
    found = packed.join(asked, "block").mapInArrow(
        lambda batches: _search(batches, k), "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_products(integer_vectors(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
