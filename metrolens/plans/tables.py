"""Input tables of a data folder.

A data folder holds one Parquet table per feed: ``od_hourly``, ``station_hourly`` and
``od_fixes`` (each ``<name>.parquet``). Every job reads the raw feeds through the same
validation, so all results agree on which rows count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.config import DEFAULT, Config
from metrolens.operators.activity import station_activity
from metrolens.sources.feeds import (
    clean_od,
    clean_station,
    od_rows,
    read_fixes,
    read_raw_od,
    read_raw_station,
    station_rows,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_od(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_od(spark, table_path(data_dir, "od_hourly"))


def raw_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_station(spark, table_path(data_dir, "station_hourly"))


def fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fixes(spark, table_path(data_dir, "od_fixes"))


def clean_od_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_od(raw_od(spark, data_dir))


def clean_station_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_station(raw_station(spark, data_dir))


def od(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Valid OD rows in the analysis window."""
    return od_rows(spark, table_path(data_dir, "od_hourly"), cfg)


def st(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Valid station rows in the analysis window."""
    return station_rows(spark, table_path(data_dir, "station_hourly"), cfg)


def activity(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Station activity cells of the analysis window."""
    return station_activity(od(spark, data_dir, cfg))
