"""Dashboard result tables and the metrics they are built from, as jobs over a data folder.

Each function takes a ``SparkSession`` and the folder of raw feed tables, and returns a lazy
DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.functions.calendar import weekday_label, weekday_number
from metrolens.operators import activity as act
from metrolens.operators import documented, network, profiles, scores
from metrolens.plans import tables


def add_calendar(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """OD rows of the window with weekday label, weekday number and day type."""
    od = tables.od(spark, data_dir, cfg)
    return od.select(
        "date",
        "hour",
        "from_station",
        "to_station",
        "ridership",
        weekday_label(F.col("date")).alias("wday"),
        weekday_number(F.col("date")).alias("wday_num"),
        "day_type",
    )


def origin_totals(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return act.origin_totals(tables.od(spark, data_dir, cfg))


def destination_totals(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return act.destination_totals(tables.od(spark, data_dir, cfg))


def station_activity(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return tables.activity(spark, data_dir, cfg)


def station_daily_activity(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return act.station_daily_activity(tables.activity(spark, data_dir, cfg))


def hourly_net_flow(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return act.hourly_net_flow(tables.od(spark, data_dir, cfg))


def hourly_median(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return profiles.hourly_median(tables.activity(spark, data_dir, cfg))


def typical_day_total(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return profiles.typical_day_total(profiles.hourly_median(tables.activity(spark, data_dir, cfg)))


def hourly_share_profile(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return profiles.hourly_share_profile(tables.activity(spark, data_dir, cfg))


def station_peak_order(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    profile = profiles.hourly_share_profile(tables.activity(spark, data_dir, cfg))
    return profiles.station_peak_order(profile, cfg)


def share_heatmap(spark: SparkSession, data_dir: str, day_type: str = "Weekday", cfg: Config = DEFAULT) -> DataFrame:
    profile = profiles.hourly_share_profile(tables.activity(spark, data_dir, cfg))
    return profiles.share_heatmap(profile, profiles.station_peak_order(profile, cfg), day_type)


def station_hour_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.5, cfg: Config = DEFAULT
) -> DataFrame:
    return profiles.station_hour_anomalies(tables.activity(spark, data_dir, cfg), threshold)


def weekday_hour_profile(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return profiles.weekday_hour_profile(tables.activity(spark, data_dir, cfg))


def pickup_hotspots(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return scores.pickup_hotspots(tables.activity(spark, data_dir, cfg), cfg)


def directionality(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return scores.directionality(tables.activity(spark, data_dir, cfg), cfg)


def pickup_risk(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return scores.pickup_risk(tables.activity(spark, data_dir, cfg), cfg)


def weekend_intensity(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return scores.weekend_intensity(tables.activity(spark, data_dir, cfg), cfg)


def trip_length_proxy(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return scores.trip_length_proxy(tables.od(spark, data_dir, cfg))


def station_base_ridership(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return scores.station_base_ridership(tables.st(spark, data_dir, cfg))


def revenue_score(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    od = tables.od(spark, data_dir, cfg)
    activity = act.station_activity(od, with_departures=True)
    return scores.revenue_score(tables.st(spark, data_dir, cfg), od, activity, cfg)


def zone_risk_counts(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return scores.zone_risk_counts(tables.activity(spark, data_dir, cfg), cfg)


def hotspot_median(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return documented.hotspot_median(tables.activity(spark, data_dir, cfg), cfg)


def net_directionality(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return documented.net_directionality(tables.od(spark, data_dir, cfg), cfg)


def peakiness_ratio(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return documented.peakiness_ratio(tables.activity(spark, data_dir, cfg), cfg)


def weekend_avg_ratio(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return documented.weekend_avg_ratio(tables.activity(spark, data_dir, cfg), cfg)


def peak_pressure(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return documented.peak_pressure(tables.activity(spark, data_dir, cfg), cfg)


def profitability_proxy(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return documented.profitability_proxy(tables.st(spark, data_dir, cfg), tables.od(spark, data_dir, cfg))


def station_scorecard(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    od = tables.od(spark, data_dir, cfg)
    activity = act.station_activity(od, with_departures=True)
    return documented.station_scorecard(tables.st(spark, data_dir, cfg), od, activity, cfg)


def linked_stations(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.linked_stations(tables.od(spark, data_dir, cfg))


def station_links_treemap(
    spark: SparkSession, data_dir: str, station: str = "Central Interchange", cfg: Config = DEFAULT
) -> DataFrame:
    return network.station_links(tables.od(spark, data_dir, cfg), station)


def od_corridors(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.od_corridors(tables.od(spark, data_dir, cfg))


def od_matrix(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.od_matrix(tables.od(spark, data_dir, cfg))


def top_corridors(spark: SparkSession, data_dir: str, k: int = 10, cfg: Config = DEFAULT) -> DataFrame:
    return network.top_corridors(tables.od(spark, data_dir, cfg), k)


def top_linked_stations(spark: SparkSession, data_dir: str, k: int = 5, cfg: Config = DEFAULT) -> DataFrame:
    return network.top_linked_stations(tables.od(spark, data_dir, cfg), k)


def corridor_symmetry(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.corridor_symmetry(tables.od(spark, data_dir, cfg))


def corridor_peak_shift(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.corridor_peak_shift(tables.od(spark, data_dir, cfg), cfg)


def corridor_daily_trend(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.corridor_daily_trend(tables.od(spark, data_dir, cfg))


def od_station_list(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.od_station_list(tables.od(spark, data_dir, cfg))


def station_list(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.station_list(tables.st(spark, data_dir, cfg))


def station_trend(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return network.station_trend(tables.st(spark, data_dir, cfg))


def trend_for_station(
    spark: SparkSession, data_dir: str, station: str = "Central Interchange", cfg: Config = DEFAULT
) -> DataFrame:
    return network.trend_for_station(tables.st(spark, data_dir, cfg), station)
