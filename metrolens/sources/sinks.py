"""Table writers: whole-table replacement, date-partition replacement and own-folder cleanup.

Tables are Parquet folders. Facts are partitioned by ``date`` so that the window filter
prunes partitions and corrections rewrite only the dates they touch (dynamic partition
overwrite). Writes go through Spark's commit protocol, so a failed task never leaves a
partial file behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


OPEN_FILES = 256


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write up to ``OPEN_FILES`` partitions side by side, unless the session has a bound of its own.

    By default a task sorts its rows by partition first, which takes memory or spills in proportion to them. A task with
    more partitions still sorts the rows of the rest.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    own = spark.conf.get(setting, None)
    if own is None:
        spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(setting)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.save(path)


def gathered(df: DataFrame, column: str) -> DataFrame:
    """Rows with equal ``column`` brought together, for few files per partition; adaptive execution splits large groups."""
    return df.hint("rebalance", F.col(column))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for; others stay as they are."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format("parquet")
    with unsorted_writes(df.sparkSession):
        writer.partitionBy(*partition_by).save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging data)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def staging_path(base: str) -> str:
    """A fresh folder name under ``base`` for one run's staging data."""
    return f"{base.rstrip('/')}/_staging/{uuid.uuid4().hex}"
