"""Corrections jobs: upsert the corrections feed into the stored facts, then refresh activity.

Both stored tables are partitioned by date. Only the dates that winning corrections touch
are rewritten; every other date keeps exactly its files. The list of touched dates is small
(bounded by the calendar, not by the data), so it is brought to the driver to drive
partition pruning and partition replacement.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.config import DEFAULT, Config
from metrolens.operators.activity import station_activity
from metrolens.operators.fixes import apply_fixes, ignored_fixes, winning_fixes
from metrolens.plans import tables
from metrolens.plans.ingest import ingest_od, read_clean_od
from metrolens.session import job_dir
from metrolens.sources.feeds import window_rows
from metrolens.sources.sinks import (
    gathered,
    read_table,
    remove_own_folder,
    replace_partitions,
    staging_path,
    table_exists,
    write_table,
)

ACTIVITY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("total_r", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def read_activity_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ACTIVITY_TABLE_SCHEMA).select("station", "day_type", "hour", "date", "total_r")


def _empty_emptied_dates(path: str, touched: list[datetime.date], written: DataFrame) -> None:
    """Overwrite with no rows the partitions of touched dates that lost all their rows.

    Dynamic partition overwrite only replaces partitions that receive rows, so a date whose
    every cell was withdrawn is overwritten on its own with an empty table.
    """
    present = {r[0] for r in written.select("date").distinct().collect()}
    empty = written.drop("date").limit(0)
    for d in touched:
        if d not in present:
            write_table(empty, f"{path}/date={d.isoformat()}")


def _finish_swap(spark: SparkSession, path: str) -> None:
    """Put the dates in ``<path>_pending`` in place of the stored ones, if that table is complete.

    Spark deletes the old partitions before it moves the new ones in. The pending table stays until that is done, so a run
    that stops in between loses nothing: the next run starts here.
    """
    pending = f"{path}_pending"
    if table_exists(spark, f"{pending}/dates/_SUCCESS"):
        fresh = read_table(spark, f"{pending}/rows")
        replace_partitions(fresh, path, ["date"])
        _empty_emptied_dates(path, [r[0] for r in read_table(spark, f"{pending}/dates").collect()], fresh)
        remove_own_folder(spark, pending)


def _swap_dates(spark: SparkSession, rows: DataFrame, dates: list[datetime.date], path: str) -> None:
    """Replace the given dates of the stored table with ``rows``, which may read from that table."""
    write_table(gathered(rows, "date"), f"{path}_pending/rows")
    write_table(spark.createDataFrame([(d,) for d in dates], "date date"), f"{path}_pending/dates")
    _finish_swap(spark, path)


def upsert_fixes(spark: SparkSession, clean_path: str, fixes: DataFrame, quarantine_path: str) -> list[datetime.date]:
    """Merge corrections into the stored clean OD table; return the dates they touched.

    Winning corrections are staged once; the touched dates are read (partition pruning), merged and swapped in.
    Ignored corrections are written to the quarantine table.
    """
    _finish_swap(spark, clean_path)
    stage = staging_path(clean_path)
    write_table(winning_fixes(fixes), f"{stage}/winners")
    winners = read_table(spark, f"{stage}/winners")
    touched = sorted(r[0] for r in winners.select("date").distinct().collect())
    if touched:
        facts = read_clean_od(spark, clean_path).where(F.col("date").isin(touched))
        _swap_dates(spark, apply_fixes(facts, winners), touched, clean_path)
    write_table(ignored_fixes(fixes), quarantine_path)
    remove_own_folder(spark, stage)
    return touched


def refresh_activity(
    spark: SparkSession, clean_path: str, activity_path: str, dates: list[datetime.date], cfg: Config = DEFAULT
) -> None:
    """Recompute stored activity for the given dates (inside the window) from the clean facts."""
    _finish_swap(spark, activity_path)
    start, end = datetime.date.fromisoformat(cfg.start), datetime.date.fromisoformat(cfg.end)
    in_window = [d for d in dates if start <= d <= end]
    if in_window:
        facts = read_clean_od(spark, clean_path).where(F.col("date").isin(in_window))
        _swap_dates(spark, station_activity(facts), in_window, activity_path)


def apply_od_fixes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the OD feed, merge the corrections feed into it, and return the corrected facts."""
    out = out_dir or job_dir(spark, data_dir, "corrections")
    clean_path = f"{out}/od_hourly"
    ingest_od(spark, tables.raw_od(spark, data_dir), clean_path, f"{out}/quarantine/od_hourly")
    upsert_fixes(spark, clean_path, tables.fixes(spark, data_dir), f"{out}/quarantine/od_fixes")
    return read_clean_od(spark, clean_path).select("date", "hour", "from_station", "to_station", "ridership", "day_type")


def refresh_activity_after_fixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT
) -> DataFrame:
    """Store activity from the uncorrected facts, merge corrections, refresh touched dates only."""
    out = out_dir or job_dir(spark, data_dir, "activity-refresh")
    clean_path, activity_path = f"{out}/od_hourly", f"{out}/station_activity"
    clean = ingest_od(spark, tables.raw_od(spark, data_dir), clean_path, f"{out}/quarantine/od_hourly")
    write_table(station_activity(window_rows(clean, cfg)), activity_path, ["date"])
    touched = upsert_fixes(spark, clean_path, tables.fixes(spark, data_dir), f"{out}/quarantine/od_fixes")
    refresh_activity(spark, clean_path, activity_path, touched, cfg)
    return read_activity_table(spark, activity_path)
