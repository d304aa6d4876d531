"""Delivery-by-delivery ingestion of the OD feed that can stop and resume at any point.

A delivery is the set of raw rows sharing ``source_file``; deliveries are taken in order of
their first ``loaded_at``. Each run:

1. lists the deliveries and reads the progress log (a table of finished deliveries),
2. ingests the next group of unfinished deliveries into the clean table, one partition per
   delivery, with dynamic partition overwrite,
3. appends the group to the progress log, and repeats.

A stop before step 3 leaves the group unrecorded; the next run ingests it again and its
partitions are overwritten, not appended, so no row is ever counted twice. The clean table
holds every valid raw row exactly once, repeats inside and across files included.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.plans import tables
from metrolens.plans.ingest import CLEAN_OD_SCHEMA
from metrolens.session import job_dir
from metrolens.sources.feeds import CLEAN_OD_COLUMNS, clean_od, od_reject_reason, rejected
from metrolens.sources.sinks import append_table, read_table, replace_partitions, table_exists

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("first_loaded_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


def delivery_order(raw: DataFrame) -> list[tuple[str, datetime.datetime]]:
    """(source_file, first loaded_at) of every delivery, in arrival order.

    One row per delivered file, so the list grows with the number of files, not rows.
    """
    firsts = raw.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    return sorted(((r[0], r[1]) for r in firsts.collect()), key=lambda x: (x[1], x[0]))


def finished_deliveries(spark: SparkSession, progress_path: str) -> set[str]:
    if not table_exists(spark, progress_path):
        return set()
    return {r[0] for r in read_table(spark, progress_path, PROGRESS_SCHEMA).select("source_file").collect()}


def ingest_deliveries(spark: SparkSession, raw: DataFrame, names: list[str], clean_path: str, quarantine_path: str) -> None:
    """Ingest the given deliveries, replacing whatever an interrupted run left for them."""
    rows = raw.where(F.col("source_file").isin(names))
    replace_partitions(clean_od(rows), clean_path, ["source_file"])
    replace_partitions(rejected(rows, od_reject_reason(rows)), quarantine_path, ["source_file"])


def record_progress(spark: SparkSession, progress_path: str, done: list[tuple[str, datetime.datetime]]) -> None:
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(name, first, now) for name, first in done], PROGRESS_SCHEMA)
    append_table(log.coalesce(1), progress_path)


def run_incremental_ingest(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    deliveries_per_commit: int = 50,
    max_deliveries: int | None = None,
) -> int:
    """Ingest unfinished deliveries in arrival order; return how many were ingested.

    ``max_deliveries`` stops the run early (after that many deliveries), as an operator or a
    scheduler would; the next run resumes from the progress log.
    """
    clean_path, progress_path = f"{out_dir}/od_hourly", f"{out_dir}/_progress"
    quarantine_path = f"{out_dir}/quarantine/od_hourly"
    done = finished_deliveries(spark, progress_path)
    pending = [d for d in delivery_order(raw) if d[0] not in done]
    if max_deliveries is not None:
        pending = pending[:max_deliveries]
    for i in range(0, len(pending), deliveries_per_commit):
        group = pending[i : i + deliveries_per_commit]
        ingest_deliveries(spark, raw, [name for name, _ in group], clean_path, quarantine_path)
        record_progress(spark, progress_path, group)
    return len(pending)


def read_incremental_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([f for f in CLEAN_OD_SCHEMA.fields if f.name != "source_file"]).add(
        "source_file", T.StringType()
    )
    return read_table(spark, f"{out_dir}/od_hourly", schema).select(*CLEAN_OD_COLUMNS)


def incremental_od_ingest_restart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the clean OD table up to date with every delivery of the raw feed, resuming
    from the progress log of earlier runs, and return it."""
    out = out_dir or job_dir(spark, data_dir, "incremental")
    run_incremental_ingest(spark, tables.raw_od(spark, data_dir), out)
    return read_incremental_table(spark, out)
