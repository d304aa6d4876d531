"""Planning jobs over a data folder: fares, fleets, distances, holidays, dependable corridors and owed deliveries."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.operators import activity, balance, fare_changes, graph, medians, names, network, periods, planning, rebalancing, zones
from metrolens.plans import tables
from metrolens.session import job_dir, saved
from metrolens.sources.feeds import STATION_FEED
from metrolens.sources.sinks import read_table, write_table


def reference(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(data_dir, name))


def corridor_reliability(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return planning.corridor_reliability(tables.od(spark, data_dir, cfg), cfg)


def fare_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Write the ranked revenue and the pairs without a fare; return the ranking."""
    out = out_dir or job_dir(spark, data_dir, "fare-revenue")
    write_table(planning.priced_rides(tables.od(spark, data_dir, cfg), reference(spark, data_dir, "fares")), f"{out}/rides")
    rides = read_table(spark, f"{out}/rides")
    write_table(planning.unpriced_pairs(rides), f"{out}/unpriced_pairs")
    write_table(planning.fare_revenue(rides), f"{out}/revenue")
    return read_table(spark, f"{out}/revenue")


def fare_change_response(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return fare_changes.fare_change_response(tables.od(spark, data_dir, cfg), reference(spark, data_dir, "fares"), cfg)


def fleet_plan(
    spark: SparkSession, data_dir: str, fleet: int = 1000, out_dir: str | None = None, cfg: Config = DEFAULT
) -> DataFrame:
    """Write the plan and return it."""
    path = f"{out_dir or job_dir(spark, data_dir, 'results')}/fleet_plan"
    write_table(planning.fleet_plan(activity.destination_totals(tables.od(spark, data_dir, cfg)), fleet), path)
    return read_table(spark, path)


def holiday_effect(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return planning.holiday_effect(tables.activity(spark, data_dir, cfg), reference(spark, data_dir, "holidays"), cfg)


def trip_distance(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return planning.trip_distance(tables.od(spark, data_dir, cfg), reference(spark, data_dir, "stations"))


def delivery_schedule(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    feeds = [tables.raw_od(spark, data_dir), tables.raw_station(spark, data_dir)]
    return planning.delivery_schedule(reference(spark, data_dir, "delivery_plan"), feeds, cfg)


def conform_station_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both feeds with the stations' own names, and the names that match no station; return both feeds."""
    out = out_dir or job_dir(spark, data_dir, "conformed")
    feeds = names.both_feeds(tables.clean_od_all_dates(spark, data_dir), tables.clean_station_all_dates(spark, data_dir))
    write_table(names.station_matches(feeds, reference(spark, data_dir, "stations")), f"{out}/names")
    matches = read_table(spark, f"{out}/names")
    write_table(matches.where("station_id is null").select("name"), f"{out}/unmatched")
    write_table(names.conform(feeds, matches), f"{out}/facts", ["feed"])
    return read_table(spark, f"{out}/facts").select(*names.COLUMNS)


def vehicle_moves(spark: SparkSession, data_dir: str, fleet: int = 1000, cfg: Config = DEFAULT) -> DataFrame:
    """Moves between the hours of a plan that is shared out over stations with a known place only."""
    places = planning.station_places(reference(spark, data_dir, "stations")).where("lat is not null")
    arrivals = activity.destination_totals(tables.od(spark, data_dir, cfg)).join(places.select("station"), "station", "left_semi")
    return rebalancing.vehicle_moves(planning.fleet_plan(arrivals, fleet), places)


def pooling_zones(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return zones.pooling_zones(saved(network.linked_stations(tables.od(spark, data_dir, cfg))))


def balanced_corridors(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Write the balanced corridors, and the difference that remains at each destination; return the corridors.

    Both feeds are summed under their delivered names, and only the sums get the stations' own names.
    """
    out = out_dir or job_dir(spark, data_dir, "balanced-corridors")
    rides = tables.od(spark, data_dir, cfg).groupBy("from_station", "to_station").agg(F.sum("ridership").alias("ridership"))
    counted = tables.st(spark, data_dir, cfg).groupBy("station").agg(F.sum("ridership").alias("ridership"))
    none = F.lit(None)
    feeds = saved(names.both_feeds(rides.withColumns({"date": none, "hour": none}), counted.withColumns({"date": none, "hour": none})))
    known = names.conform(feeds, names.station_matches(feeds, reference(spark, data_dir, "stations"))).where("from_id is not null")
    corridors = known.where("to_id is not null").groupBy("from_station", "to_station").agg(F.sum("ridership").alias("total"))
    counts = known.where(F.col("feed") == STATION_FEED).groupBy(F.col("from_station").alias("station"))
    balanced, remaining = balance.balanced_corridors(corridors, counts.agg(F.sum("ridership").alias("count")))
    write_table(remaining, f"{out}/remaining_differences")
    write_table(balanced, f"{out}/corridors")
    return read_table(spark, f"{out}/corridors")


def rush_periods(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return periods.rush_periods(saved(tables.activity(spark, data_dir, cfg)), cfg)


def trend_breaks(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return periods.trend_breaks(network.station_trend(tables.st(spark, data_dir, cfg)), cfg)


def activity_subtotals(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    places = planning.station_places(reference(spark, data_dir, "stations"))
    return periods.activity_subtotals(saved(tables.activity(spark, data_dir, cfg)), places)


def add_month(spark: SparkSession, data_dir: str, month: datetime.date, store: str, cfg: Config = DEFAULT) -> None:
    """Summarise the activity of one calendar month within the window and store it with that of the months before.

    Only rows of the month and the stored summaries of the previous one are read. Adding a month again replaces it.
    """
    after = (month + datetime.timedelta(31)).replace(day=1)
    last = min(str(after - datetime.timedelta(1)), cfg.end)
    cells = tables.activity(spark, data_dir, replace(cfg, start=max(str(month), cfg.start), end=last))
    previous = f"{store}/month={(month - datetime.timedelta(1)).replace(day=1)}"
    earlier = read_table(spark, previous) if str(month) > cfg.start else None
    write_table(medians.month_summaries(cells, earlier), f"{store}/month={month}")


def monthly_typical_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Add the months of the window one after the other, and return the typical activity at the end of each."""
    store = f"{out_dir or job_dir(spark, data_dir, 'monthly')}/summaries"
    month = datetime.date.fromisoformat(cfg.start).replace(day=1)
    while str(month) <= cfg.end:
        add_month(spark, data_dir, month, store, cfg)
        month = (month + datetime.timedelta(31)).replace(day=1)
    return medians.typical_activity(read_table(spark, store))


def shuttle_corridors(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    stops = reference(spark, data_dir, "stations").select("station", F.explode("lines").alias("line"))
    return graph.shuttle_corridors(network.od_corridors(tables.od(spark, data_dir, cfg)), stops)
