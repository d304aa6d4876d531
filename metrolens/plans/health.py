"""Feed health jobs over a data folder: rejected rows, duplicates, lateness, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.operators import quality
from metrolens.plans import tables


def invalid_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_row_counts(tables.raw_od(spark, data_dir), tables.raw_station(spark, data_dir))


def duplicate_od_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_od_rows(tables.raw_od(spark, data_dir))


def late_rows_by_date(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    return quality.late_rows_by_date(tables.clean_od_all_dates(spark, data_dir), lag_days)


def day_type_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.day_type_disagreements(tables.raw_od(spark, data_dir), tables.raw_station(spark, data_dir))


def coverage_grid(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return quality.coverage_grid(tables.od(spark, data_dir, cfg), tables.st(spark, data_dir, cfg), cfg)


def od_vs_station_reconciliation(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return quality.od_vs_station_reconciliation(tables.od(spark, data_dir, cfg), tables.st(spark, data_dir, cfg))


def station_name_mismatch(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    od_names = tables.od(spark, data_dir, cfg).select(F.explode(F.array("from_station", "to_station")).alias("station"))
    st_names = tables.st(spark, data_dir, cfg).select("station").distinct()
    return quality.station_name_mismatch(od_names, st_names)


def delivery_completeness(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return quality.delivery_completeness(tables.raw_od(spark, data_dir), cfg)
