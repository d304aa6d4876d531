"""Vehicle moves, pooling zones and balanced corridors against plain searches and their own laws."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from metrolens.operators import balance, planning, rebalancing
from metrolens.plans import planning as jobs


def least_distance(km, spare, wanted):
    """Tries every assignment of single vehicles."""
    give = [i for i, n in enumerate(spare) for _ in range(n)]
    take = [i for i, n in enumerate(wanted) for _ in range(n)]
    return min(sum(km[a, b] for a, b in zip(give, order)) for order in itertools.permutations(take))


def test_flows_have_the_least_distance():
    pick = np.random.default_rng(1)
    for _ in range(60):
        give = np.bincount(pick.integers(0, 4, 6), minlength=4)
        take = np.bincount(pick.integers(0, 3, 6), minlength=3)
        km = pick.integers(0, 9, (4, 3)).astype(float)  # with many ties, and stations at the same place
        flows = rebalancing.cheapest_flows(km, give, take)
        assert (flows >= 0).all() and (flows.sum(1) == give).all() and (flows.sum(0) == take).all()
        assert (flows * km).sum() == pytest.approx(least_distance(km, give, take))


def test_moves_turn_each_plan_into_the_next(spark, sf0001):
    places = planning.station_places(jobs.reference(spark, sf0001, "stations")).where("lat is not null")
    located = {row.station for row in places.collect()}
    moves = jobs.vehicle_moves(spark, sf0001).collect()
    plan = defaultdict(Counter)
    arrivals = jobs.activity.destination_totals(jobs.tables.od(spark, sf0001)).where("station in ('" + "','".join(located) + "')")
    for row in planning.fleet_plan(arrivals).collect():
        plan[row.day_type, row.hour][row.station] = row.vehicles
    after = {(day_type, hour): Counter(plan[day_type, hour]) for day_type, hour in list(plan) if 0 <= hour < 23}
    for row in moves:
        assert row.vehicles > 0 and row.km >= 0 and row.from_station != row.to_station
        after[row.day_type, row.hour][row.from_station] -= row.vehicles
        after[row.day_type, row.hour][row.to_station] += row.vehicles
    for (day_type, hour), stations in after.items():
        wanted = plan.get((day_type, hour + 1), Counter())
        if sum(wanted.values()) and sum(plan[day_type, hour].values()):
            assert +stations == +wanted


def test_hours_without_vehicles_move_none(spark):
    rows = [("A", "Weekday", 1, 5), ("B", "Weekday", 2, 0), ("A", "Weekday", 3, 5), ("B", "Weekday", 4, 5), ("B", "Weekday", 24, 5)]
    plan = spark.createDataFrame(rows, "station string, day_type string, hour int, vehicles bigint")
    places = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 0.001)], "station string, lat double, lon double")
    moves = rebalancing.vehicle_moves(plan, places).collect()
    assert [tuple(row)[:5] for row in moves] == [("Weekday", 3, "A", "B", 5)]
    assert moves[0].km == pytest.approx(6.371)


def test_every_station_of_the_feed_has_a_zone(spark, sf0001):
    stations = jobs.network.od_station_list(jobs.tables.od(spark, sf0001))
    found = jobs.pooling_zones(spark, sf0001)
    assert found.count() == stations.count() == found.join(stations, "station").count()


def test_balanced_corridors_match_both_margins(spark):
    pick = random.Random(2)
    names = [f"s{i}" for i in range(15)]
    rows = [(a, b, pick.randrange(1, 1000)) for a in names for b in names] + [("s1", "uncounted", 5), ("s1", "zero", 5)]
    counts = {name: pick.randrange(100, 10_000) for name in names}
    balanced, remaining = balance.balanced_corridors(
        spark.createDataFrame(rows, "from_station string, to_station string, total bigint"),
        spark.createDataFrame([*counts.items(), ("zero", 0)], "station string, count bigint"),
    )
    got = balanced.collect()
    assert len(got) == 15 * 15 and remaining.count() == 15
    for end in ("from_station", "to_station"):
        sums = Counter()
        for row in got:
            sums[row[end]] += row.balanced
        assert all(sums[name] == pytest.approx(n, rel=1e-6) for name, n in counts.items())
    ratio = {(row.from_station, row.to_station): row.balanced / row.total for row in got}
    assert ratio["s1", "s2"] * ratio["s3", "s4"] == pytest.approx(ratio["s1", "s4"] * ratio["s3", "s2"])  # a factor per end


def test_contradictory_counts_end_with_the_origins_met(spark, caplog):
    rows = [("a", "b", 10), ("b", "b", 10)]  # nobody arrives at a
    balanced, remaining = balance.balanced_corridors(
        spark.createDataFrame(rows, "from_station string, to_station string, total bigint"),
        spark.createDataFrame([("a", 30), ("b", 50)], "station string, count bigint"),
    )
    assert {row.from_station: row.balanced for row in balanced.collect()} == pytest.approx({"a": 30, "b": 50})
    assert [row.difference for row in remaining.collect()] == pytest.approx([30])
    assert "can't all be met" in caplog.text


def test_jobs_run_on_odd_and_empty_feeds(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert jobs.balanced_corridors(spark, odd).count() > 0
    assert jobs.vehicle_moves(spark, odd).count() > 0
    for name in ("od_hourly", "station_hourly", "stations"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.balanced_corridors, jobs.vehicle_moves, jobs.pooling_zones):
        assert job(spark, str(tmp_path)).count() == 0
