"""Planning jobs against DuckDB on the sample tables, and by hand where SQL says too little."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from metrolens.operators import fare_changes, names, planning
from metrolens.plans import dashboard, tables
from metrolens.plans import planning as jobs
from tests.compare import assert_same

CASES = [
    (jobs.corridor_reliability, planning.CORRIDOR_RELIABILITY_SQL),
    (jobs.fare_revenue, planning.FARE_REVENUE_SQL),
    (jobs.fare_change_response, fare_changes.FARE_CHANGE_RESPONSE_SQL),
    (jobs.holiday_effect, planning.HOLIDAY_EFFECT_SQL),
    (jobs.delivery_schedule, planning.DELIVERY_SCHEDULE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_fleet_is_used_up_every_hour(spark, sf0001):
    plan = jobs.fleet_plan(spark, sf0001).collect()
    hours = {}
    for r in plan:
        hours.setdefault((r.day_type, r.hour), []).append(r)
    for rows in hours.values():
        demand = sum(r.demand for r in rows)
        assert sum(r.vehicles for r in rows) == (1000 if demand else 0)
        assert all(abs(r.vehicles - 1000 * r.demand / demand) < 1 for r in rows if demand)
    assert len(plan) == dashboard.destination_totals(spark, sf0001).select("station", "day_type", "hour").distinct().count()


def test_fleet_remainders_go_to_the_largest_fraction_then_by_name(spark):
    rows = [(s, "Weekday", 8, n) for s, n in (("A", 1), ("B", 1), ("C", 1), ("D", 4))] + [("A", "Weekend", 8, 0)]
    plan = planning.fleet_plan(spark.createDataFrame(rows, "station string, day_type string, hour int, total_r bigint"), 10)
    got = {(r.station, r.day_type): r.vehicles for r in plan.collect()}
    # Quotas are 1.43 three times and 5.71: two vehicles are left, for D and then A.
    assert got == {("A", "Weekday"): 2, ("B", "Weekday"): 1, ("C", "Weekday"): 1, ("D", "Weekday"): 6, ("A", "Weekend"): 0}


def test_distances_and_changes_by_hand(spark):
    stations = spark.createDataFrame(
        [(1, "A", 0.0, 0.0, ["x", None]), (2, "B", 0.0, 90.0, ["y"]), (3, "C", None, 5.0, ["x"]), (4, "B", 9.0, 9.0, None)],
        "station_id bigint, station string, latitude double, longitude double, lines array<string>",
    )
    od = spark.createDataFrame(
        [("A", "B", 2), ("A", "A", 3), ("A", "C", 5), ("C", "B", 1), ("Z", "A", 4)],
        "from_station string, to_station string, ridership bigint",
    )
    got = {r.station: tuple(r)[1:] for r in planning.trip_distance(od, stations).collect()}
    quarter = 6371 * 3.141592653589793 / 2
    assert got["A"] == (10, 5, pytest.approx(2 * quarter), pytest.approx(2 * quarter / 5), 2)
    assert got["C"] == (1, 0, 0.0, None, 1) and got["Z"] == (4, 0, 0.0, None, 0)


def test_spelling_variants_meet(spark, sf0001):
    stations = spark.createDataFrame([(2, "Straße"), (1, "STRASSE"), (3, "Nord"), (4, "nord ")], "station_id bigint, station string")
    od = spark.createDataFrame([("Straße", "strasse "), ("NORD", "Süd")], "from_station string, to_station string")
    found = {r.name: (r.station_id, r.station) for r in names.station_matches(od, stations).collect()}
    assert found == {"Straße": (2, "Straße"), "strasse ": (1, "STRASSE"), "NORD": (3, "Nord"), "Süd": (None, "Süd")}
    got = jobs.conform_station_names(spark, sf0001)
    riders = {r.feed: (r.n, r.riders) for r in got.groupBy("feed").agg(F.count("*").alias("n"), F.sum("ridership").alias("riders")).collect()}
    for feed, rows in (("od_hourly", tables.clean_od_all_dates), ("station_hourly", tables.clean_station_all_dates)):
        assert riders[feed] == tuple(rows(spark, sf0001).agg(F.count("*"), F.sum("ridership")).first())
    assert got.where(F.col("date") < datetime.date(2025, 8, 1)).count() > 0
