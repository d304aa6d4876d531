"""Write the token ids of all documents as compact files, and read them back.

A token folder has two Parquet tables:

- ``code``: the length of each id's Huffman code (see ``huffman``), made from the counts of all ids written.
- ``blocks``: documents in ascending ``doc_id`` order, null first. A block has whole documents of ``BLOCK_IDS`` ids or
  just over, and can be decoded alone. ``part`` and ``block`` give the order.

Documents are tokenized once. Their ids wait in an intermediate table in the shared folder, since the code needs the
counts of all documents before the first block can be written.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.llm.byte_pieces import Encoder
from metrolens.llm.huffman import Code, code_lengths
from metrolens.llm.tables import new_folder, read_table, stored
from metrolens.llm.words import chunks

END_ID = 0
BLOCK_IDS = 65_536
TOKENIZER = "byte_bpe_50k.json"


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer, END_ID)


def _tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Rows with ``doc_id, n_ids, packed``, and from each task rows with ``id, n``: how often it wrote that id."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_ids", pa.int64()), ("packed", pa.binary()), ("id", pa.int64()), ("n", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = _encoder(tokenizer), zstandard.ZstdCompressor(1)
        end = np.array([END_ID], encoder.dtype).tobytes()
        total = np.zeros(encoder.size, np.int64)
        for batch in batches:
            begin = 0
            for texts in chunks(batch["text"]):
                ids = [x + end for x in encoder.encode(texts)]
                total += np.bincount(np.frombuffer(b"".join(ids), encoder.dtype), minlength=len(total))
                none = pa.nulls(len(ids), pa.int64())
                sizes = pa.array([len(x) // encoder.dtype.itemsize for x in ids], pa.int64())
                packed = pa.array([pack.compress(x) for x in ids], pa.binary())
                doc_id = batch["doc_id"].slice(begin, len(ids))
                yield pa.RecordBatch.from_arrays([doc_id, sizes, packed, none, none], schema=schema)
                begin += len(ids)
        seen = np.flatnonzero(total)
        none = pa.nulls(len(seen), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, pa.nulls(len(seen), pa.binary()), pa.array(seen), pa.array(total[seen])], schema=schema
        )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, n_ids bigint, packed binary, id bigint, n bigint")


def _to_blocks(rows: DataFrame, lengths: np.ndarray, dtype: np.dtype) -> DataFrame:
    """Blocks from rows that are in order within their ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, unpack = Code(lengths), zstandard.ZstdDecompressor()
        block, before, held, part = 0, 0, 0, 0
        doc_ids, sizes, ids = [], [], []

        def made() -> pa.RecordBatch:
            bits, checkpoints = code.encode(np.frombuffer(b"".join(ids), dtype))
            return pa.RecordBatch.from_pylist(
                [
                    {"part": part, "block": block, "ids_before": before, "n_ids": held, "doc_ids": doc_ids}
                    | {"sizes": sizes, "checkpoints": checkpoints.tolist(), "bits": bits}
                ],
                schema=pa.schema(
                    [("part", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64())]
                    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "sizes", "checkpoints")]
                    + [("bits", pa.binary())]
                ),
            )

        for batch in batches:
            for doc_id, n, packed, part in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_ids", "packed", "part"))):
                doc_ids.append(doc_id)
                sizes.append(n)
                ids.append(unpack.decompress(packed))
                held += n
                if held >= BLOCK_IDS:
                    yield made()
                    before += held
                    block += 1
                    held, doc_ids, sizes, ids = 0, [], [], []
        if sizes:
            yield made()

    kinds = "part int, block int, ids_before bigint, n_ids bigint, "
    kinds += "doc_ids array<bigint>, sizes array<bigint>, checkpoints array<bigint>, bits binary"
    return rows.mapInArrow(run, kinds)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Encode ``docs`` (``doc_id, text``; null text: empty) and write them to the new folder ``folder``.

    Every document ends with id 0. Rows that repeat an id stay apart, the shorter first.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = stored(_tokenize(docs, tokenizer), "token-ids")
    counts = np.zeros(_encoder(tokenizer).size, np.int64)
    for token, n in rows.where("id is not null").groupBy("id").agg(F.sum("n")).collect():  # bounded by the vocabulary
        counts[token] = n
    lengths = code_lengths(np.trim_zeros(counts, "b"))
    used = np.flatnonzero(lengths)
    code = [(int(i), int(lengths[i])) for i in used]
    spark.createDataFrame(code, "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")
    order = ["doc_id", "n_ids", "packed"]
    ordered = rows.where("packed is not null").select(order).repartitionByRange("doc_id").sortWithinPartitions(*order)
    blocks = _to_blocks(ordered.withColumn("part", F.spark_partition_id()), lengths, _encoder(tokenizer).dtype)
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    code = spark.read.parquet(f"{folder}/code").toPandas()  # bounded by the vocabulary
    lengths = np.zeros(int(code.id.max()) + 1 if len(code) else 1, np.uint8)
    lengths[code.id] = code.bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Code(lengths)
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch[name][row].as_py() for name in ("start", "n_ids", "bits")}
                at = batch["checkpoints"][row].values.to_numpy()
                sizes = batch["sizes"][row].values
                ids = book.decode(one["bits"], at, one["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(sizes.to_numpy())
                starts = ends - sizes.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_ids"][row].values,
                        pa.array(starts + one["start"]),
                        sizes,
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row per written part
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    blocks = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("ids_before"))
    blocks = blocks.select("start", "n_ids", "doc_ids", "sizes", "checkpoints", "bits")
    return blocks.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def tokens_of(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to a new token folder in the shared folder, and read from it where each document lies.

    Returns ``doc_id, start, n_tokens`` and ``ids_crc32``, the checksum of its ids.
    """
    folder = new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_file or default_tokenizer())
    return read_tokens(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return tokens_of(read_table(spark, data_dir, "documents"))
