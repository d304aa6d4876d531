"""Metrics as the project documentation defines them.

The documentation and the dashboard disagree on several formulas. The dashboard's versions
live in ``scores``; these are the documented ones, kept side by side under their own names
so both can be compared. ``station_scorecard`` puts every headline metric in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.functions.columns import ratio_or_null, zero_if_null
from metrolens.operators.activity import ACTIVITY_SQL
from metrolens.operators.ranking import with_position, with_position_in_groups
from metrolens.operators.scores import (
    REVENUE_INPUTS_SQL,
    STATS_SQL,
    revenue_values,
    risk_values,
    station_base_ridership,
    station_stats,
    trip_length_proxy,
    weekend_values,
    zone_values,
)
from metrolens.session import saved
from metrolens.sources.feeds import CLEAN_OD_SQL, CLEAN_STATION_SQL


def hotspot_median(activity: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Exact median of a station's peak-hour cells, both day types pooled, ranked."""
    stats = station_stats(activity, cfg).where(F.col("peak_cells") > 0)
    scored = stats.select("station", F.col("peak_median").alias("hotspot_score"))
    return with_position(scored, [F.desc("hotspot_score"), F.asc("station")])


def net_directionality(od: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(AM in - AM out) - (PM in - PM out); 'In' means the station is the destination.

    Negative is 'Residential' (riders leave in the morning and return in the evening),
    positive 'Commercial', zero 'Balanced'. A self-trip counts as both in and out.
    """
    ends = od.select(
        F.explode(
            F.array(
                F.struct(F.col("to_station").alias("station"), F.lit(True).alias("inbound")),
                F.struct(F.col("from_station").alias("station"), F.lit(False).alias("inbound")),
            )
        ).alias("end"),
        "hour",
        "ridership",
    )
    am, pm = F.col("hour").isin(*cfg.am_hours), F.col("hour").isin(*cfg.pm_hours)
    inbound, r = F.col("end.inbound"), F.col("ridership")
    sums = ends.groupBy(F.col("end.station").alias("station")).agg(
        zero_if_null(F.sum(F.when(am & inbound, r))).alias("am_in"),
        zero_if_null(F.sum(F.when(am & ~inbound, r))).alias("am_out"),
        zero_if_null(F.sum(F.when(pm & inbound, r))).alias("pm_in"),
        zero_if_null(F.sum(F.when(pm & ~inbound, r))).alias("pm_out"),
    )
    net = (F.col("am_in") - F.col("am_out")) - (F.col("pm_in") - F.col("pm_out"))
    category = (
        F.when(F.col("net") < 0, F.lit("Residential"))
        .when(F.col("net") > 0, F.lit("Commercial"))
        .otherwise(F.lit("Balanced"))
    )
    return sums.withColumn("net", net).withColumn("category", category)


def peakiness_ratio(activity: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mean peak cell over mean off-peak cell, unsmoothed; NULL when undefined."""
    stats = station_stats(activity, cfg)
    return stats.select("station", ratio_or_null(F.col("peak_mean"), F.col("offpeak_mean")).alias("peakiness"))


def weekend_avg_ratio(activity: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mean weekend cell over mean weekday cell; NULL when undefined."""
    stats = station_stats(activity, cfg)
    return stats.select(
        "station", ratio_or_null(F.col("weekend_mean"), F.col("weekday_mean")).alias("weekend_ratio")
    )


def peak_pressure(activity: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mean cell per station in the morning ('AM') and evening ('PM') rush, ranked in each band."""
    band = F.when(F.col("hour").isin(*cfg.am_hours), F.lit("AM")).when(
        F.col("hour").isin(*cfg.pm_hours), F.lit("PM")
    )
    loads = (
        activity.where(F.col("hour").isin(*cfg.peak_hours))
        .groupBy("station", band.alias("band"))
        .agg(F.avg("total_r").alias("load"))
    )
    return with_position_in_groups(loads, ["band"], [F.desc("load"), F.asc("station")])


def profitability_proxy(st: DataFrame, od: DataFrame) -> DataFrame:
    """Station-feed ridership times the trip-length proxy (0 for a station never an origin)."""
    joined = station_base_ridership(st).join(trip_length_proxy(od), "station", "left")
    return joined.select(
        "station", (F.col("base") * F.coalesce(F.col("avg_len"), F.lit(0.0))).alias("profitability")
    )


def station_scorecard(st: DataFrame, od: DataFrame, activity: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every headline metric of a station side by side, one row per activity station.

    The activity-based metrics come from one grouped pass; the net flow and the revenue
    score are one row per station and are matched by exact name. The statistics are saved first;
    with departure sums on the activity cells the OD rows are then scanned once for the whole table.
    """
    stats = saved(station_stats(activity, cfg))
    hot = stats.select("station", F.when(F.col("peak_cells") > 0, F.col("peak_mean")).alias("peak_load"))
    zones = zone_values(stats, cfg).select("station", "dir_ratio", "category")
    risks = risk_values(stats, cfg).select("station", "peakness", "risk")
    wis = weekend_values(stats, cfg).select("station", "wis")
    med = stats.select("station", F.when(F.col("peak_cells") > 0, F.col("peak_median")).alias("hotspot_score"))
    if "dep_sum" in activity.columns:
        net = stats.select("station", "net")
    else:
        net = net_directionality(od, cfg).select("station", "net")
    revenue = revenue_values(st, od, stats, cfg).select("station", "score")
    return (
        hot.join(zones, "station")
        .join(risks, "station")
        .join(wis, "station")
        .join(med, "station")
        .join(net, "station", "left")
        .join(revenue, "station", "left")
        .select(
            "station", "peak_load", "dir_ratio", "category", "peakness", "risk", "wis", "hotspot_score", "net", "score"
        )
    )


# Expected results stated as DuckDB SQL over the raw feed views, used by the tests.
HOTSPOT_MEDIAN_SQL = f"""WITH {STATS_SQL}
SELECT station, peak_median AS hotspot_score,
  CAST(ROW_NUMBER() OVER (ORDER BY peak_median DESC, station) AS INTEGER) AS position
FROM stats WHERE peak_cells > 0"""

NET_SQL = f"""{CLEAN_OD_SQL},
ends AS (
  SELECT to_station AS station, hour, ridership, TRUE AS inbound FROM od
  UNION ALL SELECT from_station, hour, ridership, FALSE FROM od
),
net_sums AS (
  SELECT station,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE hour IN (8,9,10) AND inbound), 0) AS BIGINT) AS am_in,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE hour IN (8,9,10) AND NOT inbound), 0) AS BIGINT) AS am_out,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE hour IN (17,18,19) AND inbound), 0) AS BIGINT) AS pm_in,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE hour IN (17,18,19) AND NOT inbound), 0) AS BIGINT) AS pm_out
  FROM ends GROUP BY station
),
net_flows AS (
  SELECT *, (am_in - am_out) - (pm_in - pm_out) AS net FROM net_sums
)"""

NET_DIRECTIONALITY_SQL = f"""WITH {NET_SQL}
SELECT *, CASE WHEN net < 0 THEN 'Residential' WHEN net > 0 THEN 'Commercial' ELSE 'Balanced' END AS category
FROM net_flows"""

PEAKINESS_RATIO_SQL = f"""WITH {STATS_SQL}
SELECT station, CASE WHEN offpeak_mean <> 0 THEN peak_mean / offpeak_mean END AS peakiness FROM stats"""

WEEKEND_AVG_RATIO_SQL = f"""WITH {STATS_SQL}
SELECT station, CASE WHEN weekday_mean <> 0 THEN weekend_mean / weekday_mean END AS weekend_ratio FROM stats"""

PEAK_PRESSURE_SQL = f"""WITH {ACTIVITY_SQL},
loads AS (
  SELECT station, CASE WHEN hour IN (8,9,10) THEN 'AM' ELSE 'PM' END AS band,
    CAST(SUM(total_r) AS DOUBLE) / COUNT(*) AS load
  FROM activity WHERE hour IN (8,9,10,17,18,19) GROUP BY ALL
)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY band ORDER BY load DESC, station) AS INTEGER) AS position FROM loads"""

PROFITABILITY_PROXY_SQL = f"""WITH {CLEAN_OD_SQL}, {CLEAN_STATION_SQL},
trip_len AS (SELECT from_station AS station, CAST(SUM(ridership) AS DOUBLE) / COUNT(*) AS avg_len FROM od GROUP BY from_station),
base AS (SELECT station, CAST(SUM(ridership) AS BIGINT) AS base FROM st GROUP BY station)
SELECT b.station, b.base * COALESCE(t.avg_len, 0.0) AS profitability
FROM base b LEFT JOIN trip_len t ON b.station = t.station"""

STATION_SCORECARD_SQL = f"""WITH {REVENUE_INPUTS_SQL},
net_ends AS (
  SELECT to_station AS station, hour, ridership, TRUE AS inbound FROM od
  UNION ALL SELECT from_station, hour, ridership, FALSE FROM od
),
net AS (
  SELECT station,
    (COALESCE(SUM(ridership) FILTER (WHERE hour IN (8,9,10) AND inbound), 0)
     - COALESCE(SUM(ridership) FILTER (WHERE hour IN (8,9,10) AND NOT inbound), 0))
    - (COALESCE(SUM(ridership) FILTER (WHERE hour IN (17,18,19) AND inbound), 0)
     - COALESCE(SUM(ridership) FILTER (WHERE hour IN (17,18,19) AND NOT inbound), 0)) AS net
  FROM net_ends GROUP BY station
)
SELECT s.station, CASE WHEN s.peak_cells > 0 THEN s.peak_mean END AS peak_load, z.dir_ratio, z.category,
  r.peakness, r.risk, w.wis, CASE WHEN s.peak_cells > 0 THEN s.peak_median END AS hotspot_score,
  CAST(n.net AS BIGINT) AS net, v.score
FROM stats s JOIN zones_labelled z ON s.station = z.station JOIN risks_labelled r ON s.station = r.station
JOIN weekend_scored w ON s.station = w.station LEFT JOIN net n ON s.station = n.station
LEFT JOIN revenue v ON s.station = v.station"""
