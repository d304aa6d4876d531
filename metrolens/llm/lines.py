"""Drop lines that an earlier document already has.

Documents come in batches of ascending ``doc_id``. The store of lines seen so far is a set of runs: tables of line hashes,
each sorted. A batch is joined against the runs. Lines that they hold belong to earlier documents and go; lines that they
don't hold stay in the smallest document of the batch, and are what the batch's own run adds. When ``FANOUT`` runs of a level have
gathered, they are merged into one of the next level, so that a batch meets few runs however many came before.

Only 128-bit hashes of lines are shuffled and stored. Texts are shuffled once, to meet the numbers of their dropped lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.tables import new_folder, read_table, stored

MIN_CHARS = 10
BATCHES = 6
FANOUT = 3
WHITE_SPACE = " \t\n\x0b\f\r"
KEY = ["hash", "check"]
RUN = "hash bigint, check bigint, first bigint, more boolean, old boolean"


def line_key(line: Column) -> list[Column]:
    """Two hashes of a line, without white space at its ends and with A to Z in lower case.

    Each byte is read as a Latin-1 character before ``lower``. That changes first bytes of other letters too, but never
    makes two of them equal, because the number of bytes that follow still tells them apart.
    """
    low = F.lower(F.decode(F.encode(line, "UTF-8"), "ISO-8859-1"))
    return [F.xxhash64(F.lit(1), low).alias("hash"), F.xxhash64(F.lit(2), low).alias("check")]


class LineRuns:
    """Hashes of all lines seen, in sorted runs by level.

    A run has ``hash, check``, the smallest holder in its batch as ``first``, whether there are ``more`` holders in it, and
    whether the line was ``old`` already. Old lines belong to an earlier run.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = new_folder(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> DataFrame:
        path = f"{self.folder}/{self.written:06d}"
        self.written += 1
        run.sortWithinPartitions(*KEY).write.option("compression", "none").parquet(path)  # hashes don't get smaller
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            merged, self.levels[level] = self._new_lines(self.levels[level]), []
            self._write(merged.repartitionByRange(*KEY), level + 1)
        return self.spark.read.schema(RUN).parquet(path)

    def _new_lines(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN).parquet(*paths).where("not old")

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch with ``hash, check, holder``; return the lines of it that an earlier holder has."""
        run = lines.groupBy(*KEY).agg(F.min("holder").alias("first"), (F.min("holder") < F.max("holder")).alias("more"))
        if paths := [path for level in self.levels for path in level]:
            seen = self._new_lines(paths).select(*KEY, F.lit(True).alias("old"))
            run = run.join(seen, KEY, "left").withColumn("old", F.coalesce("old", F.lit(False)))
        else:
            run = run.withColumn("old", F.lit(False))
        repeated = self._write(run, 0).where("old or more")
        return lines.join(repeated, KEY).where("old or holder > first").select(*lines.columns)


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines of these numbers, from 0. Time is in proportion to the lines."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return F.transform(F.array(F.split(text, "\n")), rest)[0]  # in an array of one, the text is split only once


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` with repeated lines gone from ``text``, and the new columns ``n_lines`` (before) and ``n_dropped``.

    A line of at least 10 characters that several documents have stays in the one with the smallest ``doc_id`` only, there
    as often as it occurs. A null text is one empty line. Rows without id count as one document that comes last; rows that
    repeat an id count as one document too. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    last = F.lit((1 << 63) - 1)
    row = [F.coalesce(F.col("doc_id").cast("bigint"), last).alias("holder"), F.xxhash64("text").alias("text_hash")]
    text = F.coalesce("text", F.lit(""))

    parts = [i / batches for i in range(1, batches)]
    bounds = docs.approxQuantile("doc_id", parts, 0.01) if parts else []
    batch = reduce(lambda a, b: a + b, [(F.col("holder") > b).cast("int") for b in sorted(set(bounds))], F.lit(0))
    hashed = docs.select(*row, text.alias("text"))  # before the lines part, so that a text is hashed once and not for each line
    lines = hashed.select("holder", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_number", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= MIN_CHARS)
    lines = lines.select("holder", "text_hash", "line_number", *line_key(F.col("line")), batch.alias("batch"))
    lines = stored(lines, "lines")

    runs = LineRuns(docs.sparkSession)
    dropped = [runs.add(lines.where(F.col("batch") == i).drop("batch")) for i in range(len(set(bounds)) + 1)]
    numbers = reduce(DataFrame.unionByName, dropped).groupBy("holder", "text_hash")
    numbers = numbers.agg(F.collect_set("line_number").alias("dropped"))

    kept = without_lines(F.col("text"), F.col("dropped"))
    old = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    whole = docs.select(F.struct(*old).alias("row"), text.alias("text"), *row).join(numbers, ["holder", "text_hash"], "left")
    return whole.select(
        *(F.col("row")[c].alias(c) for c in old if c != "text"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, and the checksum of what stays."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
