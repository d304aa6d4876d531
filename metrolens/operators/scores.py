"""Station scorecards: hotspots, zones, pickup risk, weekend intensity and revenue opportunity.

Every scorecard is one row per station. They all read the same per-station statistics,
which ``station_stats`` computes in a single grouped pass over activity cells with
conditional aggregates; Catalyst drops the aggregates a query does not use. A job that needs
several scorecards saves these statistics and passes them as ``stats``. Averages run
over the cells that exist: an absent cell is not a zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.functions.calendar import WEEKDAY, WEEKEND
from metrolens.functions.columns import labelled_by_cuts, rescale, smoothed_ratio, zero_if_null
from metrolens.operators.activity import ACTIVITY_SQL
from metrolens.operators.ranking import with_position
from metrolens.session import saved
from metrolens.sources.feeds import CLEAN_OD_SQL, CLEAN_STATION_SQL

RESIDENTIAL = "Residential Zone"
OFFICE = "Office Zone"
MIXED = "Mixed"


def station_stats(activity: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per-station aggregates of activity cells that the scorecards are made of."""
    hour, r = F.col("hour"), F.col("total_r")
    peak = hour.isin(*cfg.peak_hours)
    weekend = F.col("day_type") == F.lit(WEEKEND)
    weekday = F.col("day_type") == F.lit(WEEKDAY)
    extra = []
    if "dep_sum" in activity.columns:
        # Arrivals minus departures of a cell is total_r - 2 * dep_sum.
        inflow = r - F.lit(2) * F.col("dep_sum")
        extra = [
            F.sum("dep_sum").alias("dep_sum"),
            F.sum("dep_rows").alias("dep_rows"),
            (
                zero_if_null(F.sum(F.when(hour.isin(*cfg.am_hours), inflow)))
                - zero_if_null(F.sum(F.when(hour.isin(*cfg.pm_hours), inflow)))
            ).alias("net"),
        ]
    return activity.groupBy("station").agg(
        *extra,
        F.count(F.when(peak, F.lit(1))).alias("peak_cells"),
        F.avg(F.when(peak, r)).alias("peak_mean"),
        F.avg(F.when(peak & weekend, r)).alias("weekend_peak_mean"),
        F.median(F.when(peak, r)).cast("double").alias("peak_median"),
        F.sum(F.when(hour.isin(*cfg.am_hours), r)).alias("am_sum"),
        F.sum(F.when(hour.isin(*cfg.pm_hours), r)).alias("pm_sum"),
        F.avg(F.when(hour.isin(*cfg.offpeak_hours), r)).alias("offpeak_mean"),
        F.max(F.when(weekday, r)).alias("weekday_max"),
        F.sum(F.when(weekday, r)).alias("weekday_sum"),
        F.avg(F.when(weekday, r)).alias("weekday_mean"),
        F.max(F.when(weekend, r)).alias("weekend_max"),
        F.sum(F.when(weekend, r)).alias("weekend_sum"),
        F.avg(F.when(weekend, r)).alias("weekend_mean"),
    )


def hotspot_values(stats: DataFrame) -> DataFrame:
    """Mean peak cell and mean weekend peak cell (0 if none); stations without a peak cell drop."""
    return stats.where(F.col("peak_cells") > 0).select(
        "station",
        F.col("peak_mean").alias("peak_load"),
        F.coalesce(F.col("weekend_peak_mean"), F.lit(0.0)).alias("weekend_load"),
    )


def pickup_hotspots(activity: DataFrame, cfg: Config = DEFAULT, stats: DataFrame | None = None) -> DataFrame:
    """Stations ranked by mean activity in peak hours, where waiting vehicles find most pickups."""
    stats = station_stats(activity, cfg) if stats is None else stats
    return with_position(hotspot_values(stats), [F.desc("peak_load"), F.asc("station")])


def zone_values(stats: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Morning and evening sums, their smoothed ratio and the zone label."""
    am = zero_if_null(F.col("am_sum")).alias("morning_inbound")
    pm = zero_if_null(F.col("pm_sum")).alias("evening_outbound")
    out = stats.select("station", am, pm)
    ratio = smoothed_ratio(F.col("evening_outbound"), F.col("morning_inbound"), cfg.smoothing, True)
    out = out.withColumn("dir_ratio", ratio)
    category = labelled_by_cuts(
        F.col("dir_ratio"), [(RESIDENTIAL, ">", cfg.residential_above), (OFFICE, "<", cfg.office_below)], MIXED
    )
    return out.withColumn("category", category)


def directionality(activity: DataFrame, cfg: Config = DEFAULT, stats: DataFrame | None = None) -> DataFrame:
    """Residential zone, office zone or mixed, from evening over morning activity."""
    stats = station_stats(activity, cfg) if stats is None else stats
    return with_position(zone_values(stats, cfg), [F.desc("dir_ratio"), F.asc("station")])


def risk_values(stats: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Peak and off-peak means, peakness = peak / (offpeak + 1), and the risk label.

    A station without peak or without off-peak cells has no peakness and is 'Low'.
    """
    out = stats.select("station", F.col("peak_mean").alias("peak"), F.col("offpeak_mean").alias("offpeak"))
    peakness = F.when(
        F.col("peak").isNotNull() & F.col("offpeak").isNotNull(),
        smoothed_ratio(F.col("peak"), F.col("offpeak"), cfg.smoothing, False),
    )
    out = out.withColumn("peakness", peakness)
    risk = labelled_by_cuts(
        F.col("peakness"), [("High", ">", cfg.high_risk_above), ("Medium", ">", cfg.medium_risk_above)], "Low"
    )
    return out.withColumn("risk", risk)


def pickup_risk(activity: DataFrame, cfg: Config = DEFAULT, stats: DataFrame | None = None) -> DataFrame:
    """How sharply peak activity exceeds off-peak activity, labelled High, Medium or Low."""
    stats = station_stats(activity, cfg) if stats is None else stats
    return with_position(risk_values(stats, cfg), [F.desc_nulls_last("peakness"), F.asc("station")])


def weekend_values(stats: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Weekend peak strength, weekend demand ratio and their rescaled blend.

    The rescaling bounds are the minimum and maximum over all stations. They arrive as one
    scalar subquery (a single struct), not as a join.
    """
    base = stats.select(
        "station",
        zero_if_null(F.col("weekday_max")).alias("peak_weekday"),
        zero_if_null(F.col("weekend_max")).alias("peak_weekend"),
        zero_if_null(F.col("weekday_sum")).alias("total_weekday"),
        zero_if_null(F.col("weekend_sum")).alias("total_weekend"),
    )
    base = base.withColumn(
        "wdr", smoothed_ratio(F.col("peak_weekend"), F.col("peak_weekday"), cfg.smoothing, False)
    ).withColumn("wps", F.col("peak_weekend"))
    bounds = base.agg(
        F.struct(
            F.min("wps").alias("wps_lo"),
            F.max("wps").alias("wps_hi"),
            F.min("wdr").alias("wdr_lo"),
            F.max("wdr").alias("wdr_hi"),
        )
    ).scalar()
    wis = F.lit(cfg.wps_weight) * rescale(F.col("wps"), bounds["wps_lo"], bounds["wps_hi"]) + F.lit(
        cfg.wdr_weight
    ) * rescale(F.col("wdr"), bounds["wdr_lo"], bounds["wdr_hi"])
    return base.withColumn("wis", wis)


def weekend_intensity(activity: DataFrame, cfg: Config = DEFAULT, stats: DataFrame | None = None) -> DataFrame:
    """Weekend intensity per station, ranked by the blended score."""
    stats = station_stats(activity, cfg) if stats is None else stats
    return with_position(weekend_values(stats, cfg), [F.desc("wis"), F.asc("station")])


def trip_length_proxy(od: DataFrame) -> DataFrame:
    """Mean ridership of the OD rows leaving each station, as delivered (not pre-summed)."""
    return od.groupBy(F.col("from_station").alias("station")).agg(F.avg("ridership").alias("avg_len"))


def station_base_ridership(st: DataFrame) -> DataFrame:
    """Total station-feed ridership per station over the window, all hours."""
    return st.groupBy("station").agg(F.sum("ridership").alias("base"))


def revenue_values(st: DataFrame, od: DataFrame, stats: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """base * (avg_len + 1) * (wis + offset) for the stations of the station feed.

    The weekend score is rescaled over all activity stations before it is matched by name.
    When ``stats`` (from ``station_stats``) carry departure sums the trip-length proxy comes from
    them, without another scan of the OD rows.
    All three inputs are one row per station; adaptive execution broadcasts them when their
    measured size allows and falls back to a sort-merge join otherwise.
    """
    wis = weekend_values(stats, cfg).select("station", "wis")
    if "dep_sum" in stats.columns:
        # Mean ridership of the rows leaving each station, from the activity cells.
        trip_len = stats.where(F.col("dep_rows") > 0).select(
            "station", (F.col("dep_sum").cast("double") / F.col("dep_rows").cast("double")).alias("avg_len")
        )
    else:
        trip_len = trip_length_proxy(od)
    joined = (
        station_base_ridership(st)
        .join(trip_len, "station", "left")
        .join(wis, "station", "left")
        .select(
            "station",
            "base",
            F.coalesce(F.col("avg_len"), F.lit(0.0)).alias("avg_len"),
            F.coalesce(F.col("wis"), F.lit(0.0)).alias("wis"),
        )
    )
    score = F.col("base") * (F.col("avg_len") + F.lit(cfg.smoothing)) * (F.col("wis") + F.lit(cfg.wis_offset))
    return joined.withColumn("score", score)


def revenue_score(
    st: DataFrame, od: DataFrame, activity: DataFrame, cfg: Config = DEFAULT, stats: DataFrame | None = None
) -> DataFrame:
    """Revenue opportunity per station of the station feed, ranked."""
    stats = saved(station_stats(activity, cfg)) if stats is None else stats
    return with_position(revenue_values(st, od, stats, cfg), [F.desc("score"), F.asc("station")])


def zone_risk_counts(activity: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Number of stations per (zone category, pickup risk)."""
    stats = station_stats(activity, cfg)
    zones = zone_values(stats, cfg).select("station", "category")
    risks = risk_values(stats, cfg).select("station", "risk")
    return zones.join(risks, "station").groupBy("category", "risk").agg(F.count(F.lit(1)).alias("stations"))


# Expected results stated as DuckDB SQL over the raw feed views, used by the tests.
STATS_SQL = f"""{ACTIVITY_SQL},
stats AS (
  SELECT station,
    COUNT(*) FILTER (WHERE hour IN (8,9,10,17,18,19)) AS peak_cells,
    CAST(SUM(total_r) FILTER (WHERE hour IN (8,9,10,17,18,19)) AS DOUBLE)
      / COUNT(*) FILTER (WHERE hour IN (8,9,10,17,18,19)) AS peak_mean,
    CAST(SUM(total_r) FILTER (WHERE hour IN (8,9,10,17,18,19) AND day_type = 'Weekend') AS DOUBLE)
      / COUNT(*) FILTER (WHERE hour IN (8,9,10,17,18,19) AND day_type = 'Weekend') AS weekend_peak_mean,
    CAST(median(total_r) FILTER (WHERE hour IN (8,9,10,17,18,19)) AS DOUBLE) AS peak_median,
    CAST(COALESCE(SUM(total_r) FILTER (WHERE hour IN (8,9,10)), 0) AS BIGINT) AS am_sum,
    CAST(COALESCE(SUM(total_r) FILTER (WHERE hour IN (17,18,19)), 0) AS BIGINT) AS pm_sum,
    CAST(SUM(total_r) FILTER (WHERE hour BETWEEN 11 AND 16) AS DOUBLE)
      / COUNT(*) FILTER (WHERE hour BETWEEN 11 AND 16) AS offpeak_mean,
    CAST(COALESCE(MAX(total_r) FILTER (WHERE day_type = 'Weekday'), 0) AS BIGINT) AS weekday_max,
    CAST(COALESCE(SUM(total_r) FILTER (WHERE day_type = 'Weekday'), 0) AS BIGINT) AS weekday_sum,
    CAST(COALESCE(MAX(total_r) FILTER (WHERE day_type = 'Weekend'), 0) AS BIGINT) AS weekend_max,
    CAST(COALESCE(SUM(total_r) FILTER (WHERE day_type = 'Weekend'), 0) AS BIGINT) AS weekend_sum,
    CAST(SUM(total_r) FILTER (WHERE day_type = 'Weekday') AS DOUBLE)
      / COUNT(*) FILTER (WHERE day_type = 'Weekday') AS weekday_mean,
    CAST(SUM(total_r) FILTER (WHERE day_type = 'Weekend') AS DOUBLE)
      / COUNT(*) FILTER (WHERE day_type = 'Weekend') AS weekend_mean
  FROM activity GROUP BY station
),
zones AS (
  SELECT station, am_sum AS morning_inbound, pm_sum AS evening_outbound,
    (CAST(pm_sum AS DOUBLE) + 1.0) / (CAST(am_sum AS DOUBLE) + 1.0) AS dir_ratio
  FROM stats
),
zones_labelled AS (
  SELECT *, CASE WHEN dir_ratio > 1.3 THEN 'Residential Zone' WHEN dir_ratio < 0.8 THEN 'Office Zone'
                 ELSE 'Mixed' END AS category FROM zones
),
risks AS (
  SELECT station, peak_mean AS peak, offpeak_mean AS offpeak,
    CASE WHEN peak_mean IS NOT NULL AND offpeak_mean IS NOT NULL THEN peak_mean / (offpeak_mean + 1.0) END AS peakness
  FROM stats
),
risks_labelled AS (
  SELECT *, CASE WHEN peakness > 3.0 THEN 'High' WHEN peakness > 1.5 THEN 'Medium' ELSE 'Low' END AS risk FROM risks
),
weekend AS (
  SELECT station, weekday_max AS peak_weekday, weekend_max AS peak_weekend, weekday_sum AS total_weekday,
    weekend_sum AS total_weekend, CAST(weekend_max AS DOUBLE) / (CAST(weekday_max AS DOUBLE) + 1.0) AS wdr,
    weekend_max AS wps
  FROM stats
),
bounds AS (SELECT MIN(wps) AS a, MAX(wps) AS b, MIN(wdr) AS c, MAX(wdr) AS d FROM weekend),
weekend_scored AS (
  SELECT w.*,
    0.5 * (CASE WHEN CAST(b AS DOUBLE) = CAST(a AS DOUBLE) THEN 0.5
                ELSE (CAST(wps AS DOUBLE) - CAST(a AS DOUBLE)) / (CAST(b AS DOUBLE) - CAST(a AS DOUBLE)) END)
    + 0.5 * (CASE WHEN d = c THEN 0.5 ELSE (wdr - c) / (d - c) END) AS wis
  FROM weekend w CROSS JOIN bounds
)"""

REVENUE_INPUTS_SQL = f"""{STATS_SQL}, {CLEAN_STATION_SQL},
trip_len AS (SELECT from_station AS station, CAST(SUM(ridership) AS DOUBLE) / COUNT(*) AS avg_len FROM od GROUP BY from_station),
base AS (SELECT station, CAST(SUM(ridership) AS BIGINT) AS base FROM st GROUP BY station),
revenue AS (
  SELECT b.station, b.base, COALESCE(t.avg_len, 0.0) AS avg_len, COALESCE(w.wis, 0.0) AS wis,
    b.base * (COALESCE(t.avg_len, 0.0) + 1.0) * (COALESCE(w.wis, 0.0) + CAST(0.1 AS DOUBLE)) AS score
  FROM base b LEFT JOIN trip_len t ON b.station = t.station LEFT JOIN weekend_scored w ON b.station = w.station
)"""

PICKUP_HOTSPOTS_SQL = f"""WITH {STATS_SQL}
SELECT station, peak_mean AS peak_load, COALESCE(weekend_peak_mean, 0.0) AS weekend_load,
  CAST(ROW_NUMBER() OVER (ORDER BY peak_mean DESC, station) AS INTEGER) AS position
FROM stats WHERE peak_cells > 0"""

DIRECTIONALITY_SQL = f"""WITH {STATS_SQL}
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY dir_ratio DESC, station) AS INTEGER) AS position FROM zones_labelled"""

PICKUP_RISK_SQL = f"""WITH {STATS_SQL}
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY peakness DESC NULLS LAST, station) AS INTEGER) AS position
FROM risks_labelled"""

WEEKEND_INTENSITY_SQL = f"""WITH {STATS_SQL}
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY wis DESC, station) AS INTEGER) AS position FROM weekend_scored"""

TRIP_LENGTH_PROXY_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT from_station AS station, CAST(SUM(ridership) AS DOUBLE) / COUNT(*) AS avg_len FROM od GROUP BY from_station"""

STATION_BASE_RIDERSHIP_SQL = f"""WITH {CLEAN_STATION_SQL}
SELECT station, CAST(SUM(ridership) AS BIGINT) AS base FROM st GROUP BY station"""

REVENUE_SCORE_SQL = f"""WITH {REVENUE_INPUTS_SQL}
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY score DESC, station) AS INTEGER) AS position FROM revenue"""

ZONE_RISK_COUNTS_SQL = f"""WITH {STATS_SQL}
SELECT z.category, r.risk, COUNT(*) AS stations
FROM zones_labelled z JOIN risks_labelled r ON z.station = r.station GROUP BY z.category, r.risk"""
