"""Where jobs keep intermediate and output tables.

Jobs that write (ingest, publish, corrections, streams) put their tables under the shared
folder that the cluster names in ``spark.checkpoint.dir``, so every executor can read them
and a lost executor never takes a table with it. The same folder backs ``checkpoint()``
in iterative jobs. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared work folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = _LOCAL_FALLBACK.get(master)
        if root is None:
            root = tempfile.mkdtemp(prefix="metrolens-")
            _LOCAL_FALLBACK[master] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for a small table that several later steps read."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder; a rerun replaces it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/metrolens/{tag}/{job}"
