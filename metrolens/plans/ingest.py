"""Ingest and publish jobs: validate raw feeds into clean fact tables and write dashboard results.

Clean fact tables are partitioned by service date. Invalid rows go to a quarantine table with
the first rule they break, so nothing is dropped silently: raw rows = clean rows + quarantined
rows, per feed. Each raw feed is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.config import DEFAULT, Config
from metrolens.functions.calendar import day_type
from metrolens.operators import activity as act
from metrolens.operators import network, profiles, scores
from metrolens.operators.names import both_feeds
from metrolens.plans import tables
from metrolens.session import job_dir, saved
from metrolens.sources.feeds import (
    CLEAN_OD_COLUMNS,
    CLEAN_STATION_COLUMNS,
    OD_TEXT_HEADERS,
    RAW_OD_SCHEMA,
    RAW_STATION_SCHEMA,
    STATION_TEXT_HEADERS,
    read_delimited_feed,
    validated_od,
    validated_station,
    window_rows,
)
from metrolens.sources.sinks import gathered, read_table, write_table

CLEAN_OD_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("from_station", T.StringType()),
        T.StructField("to_station", T.StringType()),
        T.StructField("ridership", T.LongType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
    ]
)

CLEAN_STATION_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("station", T.StringType()),
        T.StructField("ridership", T.LongType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
    ]
)


def read_clean_od(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CLEAN_OD_SCHEMA).where("date is not null").select(*CLEAN_OD_COLUMNS)


def read_clean_station(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CLEAN_STATION_SCHEMA).where("date is not null").select(*CLEAN_STATION_COLUMNS)


def _ingest(rows: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write validated rows by date. Rejected ones have no date, so they land in a partition of their own.

    The quarantine table is made from that partition alone: the raw feed is read and validated once.
    """
    write_table(gathered(rows, "date"), clean_path, ["date"])
    stored = read_table(rows.sparkSession, clean_path, T.StructType([rows.schema["rejected"], rows.schema["date"]]))
    write_table(stored.where("date is null").select("rejected.*"), quarantine_path)


def ingest_od(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid OD rows (partitioned by date) and quarantine the rest; return the clean table."""
    _ingest(validated_od(raw), clean_path, quarantine_path)
    return read_clean_od(spark, clean_path)


def ingest_station(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid station rows (partitioned by date) and quarantine the rest; return the clean table."""
    _ingest(validated_station(raw), clean_path, quarantine_path)
    return read_clean_station(spark, clean_path)


def ingest_od_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw OD feed of ``data_dir`` into a clean typed fact table."""
    out = out_dir or job_dir(spark, data_dir, "ingest")
    return ingest_od(spark, tables.raw_od(spark, data_dir), f"{out}/od_hourly", f"{out}/quarantine/od_hourly")


def ingest_station_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw station feed of ``data_dir`` into a clean typed fact table."""
    out = out_dir or job_dir(spark, data_dir, "ingest")
    return ingest_station(
        spark, tables.raw_station(spark, data_dir), f"{out}/station_hourly", f"{out}/quarantine/station_hourly"
    )


def _write_and_count(spark: SparkSession, df: DataFrame, path: str) -> int:
    write_table(df, path)
    return read_table(spark, path).count()


def od_corridors(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Write the directed corridor table and return it."""
    path = f"{out_dir or job_dir(spark, data_dir, 'results')}/od_corridors"
    write_table(network.od_corridors(tables.od(spark, data_dir, cfg)), path)
    return read_table(spark, path)


def revenue_score(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Write the ranked revenue table and return it."""
    path = f"{out_dir or job_dir(spark, data_dir, 'results')}/revenue_score"
    od = tables.od(spark, data_dir, cfg)
    activity = act.station_activity(od, with_departures=True)
    write_table(scores.revenue_score(tables.st(spark, data_dir, cfg), od, activity, cfg), path)
    return read_table(spark, path)


def publish_dashboard_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT
) -> DataFrame:
    """Start-up job of the dashboard: every result table from both raw feeds of ``data_dir``; see ``publish``."""
    out = out_dir or job_dir(spark, data_dir, "dashboard")
    return publish(spark, tables.raw_od(spark, data_dir), tables.raw_station(spark, data_dir), out, cfg)


def publish_text_files(
    spark: SparkSession, od_path: str, station_path: str, out_dir: str, cfg: Config = DEFAULT
) -> DataFrame:
    """Publish everything from the dashboard's two semicolon-separated text files, and return the valid rows of both.

    A path may be a file or a folder of files with the same header. ``day_type`` follows from the date.
    """
    raw_od = read_delimited_feed(spark, od_path, OD_TEXT_HEADERS, RAW_OD_SCHEMA)
    publish(spark, raw_od, read_delimited_feed(spark, station_path, STATION_TEXT_HEADERS, RAW_STATION_SCHEMA), out_dir, cfg)
    feeds = both_feeds(
        read_clean_od(spark, f"{out_dir}/clean/od_hourly"), read_clean_station(spark, f"{out_dir}/clean/station_hourly")
    )
    return feeds.withColumn("day_type", day_type(F.col("date")))


def publish(spark: SparkSession, raw_od: DataFrame, raw_station: DataFrame, out: str, cfg: Config = DEFAULT) -> DataFrame:
    """Validate both raw feeds into clean tables below ``out`` and write every result of the dashboard from them.

    Station activity, its statistics and the totals per corridor and per day are computed once, and all other results are made
    from them instead of the feeds' rows. Each result replaces its earlier table. Returns one row per result with the number of
    rows written.
    """
    od_all = ingest_od(spark, raw_od, f"{out}/clean/od_hourly", f"{out}/quarantine/od_hourly")
    st_all = ingest_station(spark, raw_station, f"{out}/clean/station_hourly", f"{out}/quarantine/station_hourly")
    od = window_rows(od_all, cfg).drop("source_file", "loaded_at")
    st = window_rows(st_all, cfg).drop("source_file", "loaded_at")
    write_table(act.station_activity(od, with_departures=True), f"{out}/station_activity")
    activity = read_table(spark, f"{out}/station_activity")
    totals = {
        "hourly_share_profile": profiles.hourly_share_profile(activity.drop("dep_sum", "dep_rows")),
        "od_corridors": network.od_corridors(od),
        "station_trend": network.station_trend(st),
    }
    for name, df in totals.items():
        write_table(df, f"{out}/results/{name}")
    profile, corridors, trend = (read_table(spark, f"{out}/results/{name}") for name in totals)
    corridors, trend = corridors.withColumnRenamed("total", "ridership"), trend.withColumnRenamed("total", "ridership")
    stats = saved(scores.station_stats(activity, cfg))
    results = {
        "hourly_share_profile": None,
        "station_peak_order": profiles.station_peak_order(profile, cfg),
        "pickup_hotspots": scores.pickup_hotspots(activity, cfg, stats),
        "directionality": scores.directionality(activity, cfg, stats),
        "pickup_risk": scores.pickup_risk(activity, cfg, stats),
        "weekend_intensity": scores.weekend_intensity(activity, cfg, stats),
        "revenue_score": scores.revenue_score(trend, od, activity, cfg, stats),
        "linked_stations": network.linked_stations(corridors),
        "od_corridors": None,
        "station_trend": None,
    }
    counts = []
    for name, df in results.items():
        path = f"{out}/results/{name}"
        n = read_table(spark, path).count() if df is None else _write_and_count(spark, df, path)
        counts.append((name, n))
    return spark.createDataFrame(counts, "result string, rows bigint")
