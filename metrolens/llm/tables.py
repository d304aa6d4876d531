"""Reading the text tables of a data folder, and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from metrolens.session import shared_dir


BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of about 4 MB, unless it has a bound of its own.

    By default a batch has 10,000 rows or 64 MB, which long texts fill. Spark and Python both hold it.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_dir(spark)}/metrolens/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a new shared folder and read back, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
