"""Deal documents into shards that all have the mixture of the whole.

Documents are shuffled within their source by a seeded hash. The r-th of a source's n documents gets the fractional rank
(r - 1 + u) / n, where u in [0, 1) is fixed for the source. In the order of fractional ranks every source is spread
evenly, so cutting that order into equal pieces gives each shard its share of every source, to within two documents.

Ranks are counted in buckets of hashes and of fractional ranks. With the square root of the row count as their number,
neither a bucket nor the table of bucket sizes outgrows a task, even if one source holds most rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.llm.tables import read_table, stored

SHARDS = 16


def uniform(*columns: Column | str) -> Column:
    """A repeatable number in [0, 1) from the hash of some columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _rank(rows: DataFrame, group: list[str], bucket: str, order: list[str], sizes: DataFrame) -> DataFrame:
    """Add ``rank``, from 0, within a group by bucket and then ``order``; ``sizes`` has the count ``n`` of each bucket."""
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = sizes.select(
        *group, bucket, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("all")
    )
    inside = Window.partitionBy(*group, bucket).orderBy(*order)
    placed = rows.withColumn("inside", F.row_number().over(inside) - 1).join(offsets, [*group, bucket])
    return placed.withColumn("rank", F.col("before") + F.col("inside")).drop("before", "inside")


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with the new columns ``shard``, from 0, and ``slot``, the gapless place in the shard from 0.

    Shard sizes differ by one row at most. ``docs`` has the id column and ``source``; a null source is a source of its
    own, and null or repeated ids are rows like others. Columns named ``shard`` or ``slot`` are replaced. All columns
    travel through two shuffles, so pass narrow rows and join or write texts afterwards.
    """
    n = docs.count()
    buckets = max(1, math.isqrt(n))
    hashed = F.xxhash64(F.lit(seed), F.col(id_column))
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    keyed = docs.select(
        F.struct("*").alias("row"), source.alias("source"), hashed.alias("hash"), F.pmod(hashed, F.lit(buckets)).alias("bucket")
    )
    tie = F.xxhash64("row").alias("tie")
    sizes = keyed.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"))
    ranked = _rank(keyed.select("*", tie), ["source"], "bucket", ["hash", "tie"], sizes)
    fraction = (F.col("rank") + uniform(F.lit(seed), "source")) / F.col("all")
    spread = ranked.select("row", "source", "hash", "tie", fraction.alias("fraction"))
    spread = spread.withColumn("piece", F.least(F.floor(F.col("fraction") * buckets), F.lit(buckets - 1)))
    spread = stored(spread.withColumn("one", F.lit(0)), "shard-ranks")

    pieces = spread.groupBy("one", "piece").agg(F.count(F.lit(1)).alias("n"))
    placed = _rank(spread, ["one"], "piece", ["fraction", "source", "hash", "tie"], pieces)
    placed = placed.withColumn("shard", F.expr(f"cast(rank * {shards} div {max(n, 1)} as int)"))
    first = F.expr(f"(cast(shard as bigint) * {n} + {shards - 1}) div {shards}")
    old = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*(F.col("row")[c].alias(c) for c in old), "shard", (F.col("rank") - first).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write all columns of ``docs`` to one folder per shard, each file in slot order."""
    placed = assign_shards(docs, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
