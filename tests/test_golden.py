"""Small hand-made feeds whose results were worked out by hand.

Station A sends riders out in the morning and takes them back in the evening, B the reverse,
C has a self-trip, D only a zero count at night, E is never an origin and has no off-peak
cell, F appears only in the station feed. The rows dated 2025-07-31 and 2025-10-01 lie just
outside the window. All names and counts are made up for the test.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from metrolens.operators import activity as act
from metrolens.operators import documented, network, scores
from metrolens.sources.feeds import RAW_OD_SCHEMA, RAW_STATION_SCHEMA, clean_od, clean_station, window_rows

OD_ROWS = [
    ("2025-07-31", 8, "A", "B", 999.0),
    ("2025-08-01", 8, "A", "B", 10.0),
    ("2025-08-04", 8, "A", "B", 20.0),
    ("2025-09-30", 8, "A", "B", 90.0),
    ("2025-08-01", 18, "B", "A", 30.0),
    ("2025-08-04", 18, "B", "A", 15.0),
    ("2025-08-01", 12, "A", "C", 4.0),
    ("2025-08-01", 13, "B", "C", 14.0),
    ("2025-08-02", 9, "A", "C", 6.0),
    ("2025-08-03", 19, "C", "C", 5.0),
    ("2025-08-01", 23, "D", "A", 0.0),
    ("2025-08-01", 17, "B", "E", 8.0),
    ("2025-10-01", 8, "A", "B", 999.0),
]

STATION_ROWS = [
    ("2025-07-31", 8, "A", 999.0),
    ("2025-08-01", 8, "A", 10.0),
    ("2025-08-01", 12, "A", 4.0),
    ("2025-08-04", 8, "A", 20.0),
    ("2025-09-30", 8, "A", 90.0),
    ("2025-08-01", 18, "B", 30.0),
    ("2025-08-03", 19, "C", 5.0),
    ("2025-08-01", 17, "E", 2.0),
    ("2025-08-01", 8, "F", 50.0),
    ("2025-10-01", 8, "A", 999.0),
]

LOADED = datetime.datetime(2025, 10, 2, 3, 0, 0)


def raw_od_frame(spark, rows):
    full = [(d, h, o, t, r, None, "od_test_1.csv", LOADED) for d, h, o, t, r in rows]
    return spark.createDataFrame(full, RAW_OD_SCHEMA)


def raw_station_frame(spark, rows):
    full = [(d, h, s, r, None, "st_test_1.csv", LOADED) for d, h, s, r in rows]
    return spark.createDataFrame(full, RAW_STATION_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    od = window_rows(clean_od(raw_od_frame(spark, OD_ROWS))).drop("source_file", "loaded_at")
    st = window_rows(clean_station(raw_station_frame(spark, STATION_ROWS))).drop("source_file", "loaded_at")
    return od, st, act.station_activity(od)


def by_station(df, *cols):
    return {r["station"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_activity_sums_to_twice_the_od_total(golden):
    od, _, activity = golden
    assert activity.count() == 21
    assert activity.agg(F.sum("total_r")).first()[0] == 404
    assert od.agg(F.sum("ridership")).first()[0] == 202


def test_scorecards(golden):
    od, st, activity = golden
    hot = by_station(scores.pickup_hotspots(activity), "peak_load", "weekend_load", "position")
    assert set(hot) == {"A", "B", "C", "E"}
    assert hot["B"] == (pytest.approx(28.833333, abs=1e-6), 0.0, 1)
    assert hot["A"] == (28.5, 6.0, 2)
    zones = by_station(scores.directionality(activity), "morning_inbound", "evening_outbound", "category")
    assert zones == {
        "A": (126, 45, "Office Zone"),
        "B": (120, 53, "Office Zone"),
        "C": (6, 10, "Residential Zone"),
        "D": (0, 0, "Mixed"),
        "E": (0, 8, "Residential Zone"),
    }
    risk = by_station(scores.pickup_risk(activity), "peakness", "risk", "position")
    assert risk["A"] == (pytest.approx(5.7), "High", 1)
    assert risk["B"][1] == "Medium" and risk["C"][1] == "Low"
    assert risk["D"] == (None, "Low", 4) and risk["E"] == (None, "Low", 5)
    wis = by_station(scores.weekend_intensity(activity), "wps", "wdr", "wis")
    assert wis["A"][2] == pytest.approx(0.349451, abs=1e-6)
    assert wis["C"] == (10, pytest.approx(10 / 15), 1.0)
    assert wis["B"][2] == 0.0
    rev = by_station(scores.revenue_score(st, od, activity), "base", "avg_len", "score")
    assert rev["A"] == (124, 26.0, pytest.approx(1504.76044, abs=1e-5))
    assert rev["F"] == (50, 0.0, pytest.approx(5.0))
    assert "D" not in rev


def test_documented_variants(golden):
    od, st, activity = golden
    assert by_station(documented.hotspot_median(activity), "hotspot_score")["A"] == (17.5,)
    net = by_station(documented.net_directionality(od), "net", "category")
    assert net["A"] == (-171, "Residential") and net["B"] == (173, "Commercial")
    assert sum(v[0] for v in net.values()) == 0
    peaky = by_station(documented.peakiness_ratio(activity), "peakiness")
    assert peaky["A"] == (7.125,) and peaky["D"] == (None,) and peaky["E"] == (None,)
    ratio = by_station(documented.weekend_avg_ratio(activity), "weekend_ratio")
    assert ratio["A"][0] == pytest.approx(0.248521, abs=1e-6) and ratio["B"] == (None,)
    pressure = {(r.station, r.band): r.load for r in documented.peak_pressure(activity).collect()}
    assert pressure[("A", "AM")] == 31.5 and pressure[("B", "PM")] == pytest.approx(17.666667, abs=1e-6)
    profit = by_station(documented.profitability_proxy(st, od), "profitability")
    assert profit["A"] == (3224.0,) and profit["E"] == (0.0,) and profit["F"] == (0.0,)


def test_links_and_corridors(golden):
    od = golden[0]
    links = {r.other_station: r.total for r in network.station_links(od, "A").collect()}
    assert links == {"B": 165, "C": 10, "D": 0}
    c_links = {r.other_station: r.total for r in network.station_links(od, "C").collect()}
    assert c_links == {"A": 10, "B": 14, "C": 5}
    corridors = {(r.from_station, r.to_station): r.total for r in network.od_corridors(od).collect()}
    assert corridors == {
        ("A", "B"): 120,
        ("A", "C"): 10,
        ("B", "A"): 45,
        ("B", "C"): 14,
        ("B", "E"): 8,
        ("C", "C"): 5,
        ("D", "A"): 0,
    }
    matrix = network.od_matrix(od)
    assert matrix.columns == ["from_station", "A", "B", "C", "E"]
    rows = {r.from_station: (r.A, r.B, r.C, r.E) for r in matrix.collect()}
    assert rows == {"A": (0, 120, 10, 0), "B": (45, 0, 14, 8), "C": (0, 0, 5, 0), "D": (0, 0, 0, 0)}


def test_matrix_keeps_destinations_that_differ_by_case_apart(spark):
    od = spark.createDataFrame([("A", "a", 1), ("A", "A", 2), ("B", "from_station", 3)], "from_station string, to_station string, ridership bigint")
    matrix = network.od_matrix(od)
    assert matrix.columns == ["from_station", "A", "a (2)", "from_station (2)"]
    assert {tuple(r) for r in matrix.collect()} == {("A", 2, 1, 0), ("B", 0, 0, 3)}


def test_station_trend_leaves_gaps_open(golden):
    st = golden[1]
    trend = [(r.date.isoformat(), r.total) for r in network.trend_for_station(st, "A").collect()]
    assert trend == [("2025-08-01", 14), ("2025-08-04", 20), ("2025-09-30", 90)]


@pytest.mark.parametrize(
    "am,pm,label",
    [(9, 12, "Mixed"), (9, 7, "Mixed"), (9, 13, "Residential Zone"), (9, 6, "Office Zone")],
)
def test_zone_cuts_are_strict(spark, am, pm, label):
    rows = [("2025-08-04", 8, "X", "Y", float(am)), ("2025-08-04", 18, "X", "Y", float(pm))]
    od = window_rows(clean_od(raw_od_frame(spark, rows)))
    zones = by_station(scores.directionality(act.station_activity(od)), "category")
    assert zones["X"] == (label,)


@pytest.mark.parametrize("peak,label", [(6.0, "Medium"), (3.0, "Low"), (7.0, "High")])
def test_risk_cuts_are_strict(spark, peak, label):
    # X has one peak cell and one off-peak cell of 1, so peakness = peak / 2.
    rows = [("2025-08-04", 8, "X", "Y", peak), ("2025-08-04", 12, "X", "Y", 1.0)]
    od = window_rows(clean_od(raw_od_frame(spark, rows)))
    risk = by_station(scores.pickup_risk(act.station_activity(od)), "peakness", "risk")
    assert risk["X"] == (peak / 2.0, label)


def test_ties_are_broken_by_station_name(spark):
    rows = [("2025-08-04", 8, "Q", "P", 4.0)]
    od = window_rows(clean_od(raw_od_frame(spark, rows)))
    hot = by_station(scores.pickup_hotspots(act.station_activity(od)), "position")
    assert hot == {"P": (1,), "Q": (2,)}


def test_invalid_rows_are_rejected(spark):
    # Made-up dirty rows: bad dates, a missing hour, empty names and bad counts.
    rows = [
        ("2025-09-31", 8, "X", "Y", 1.0),
        ("2025-8-5", 8, "X", "Y", 1.0),
        ("2025/08/05", 8, "X", "Y", 1.0),
        ("2025-08/05", 8, "X", "Y", 1.0),
        (" 2025-08-05", 8, "X", "Y", 1.0),
        ("2025-08-05\n", 8, "X", "Y", 1.0),
        ("2025-08-05 ", 8, "X", "Y", 1.0),
        ("2024-02-30", 8, "X", "Y", 1.0),
        ("2025-08-05", None, "X", "Y", 1.0),
        ("2025-08-05", 8, "", "Y", 1.0),
        ("2025-08-05", 8, "X", None, 1.0),
        ("2025-08-05", 8, "X", "Y", -1.0),
        ("2025-08-05", 8, "X", "Y", 1.5),
        ("2025-08-05", 8, "X", "Y", float("nan")),
        ("2025-08-05", 8, "X", "Y", None),
        ("2025-08-05", 8, "X ", "Y", 0.0),
    ]
    clean = clean_od(raw_od_frame(spark, rows)).collect()
    assert sorted((r.date.isoformat(), r.from_station, r.ridership) for r in clean) == [
        ("2025-08-05", "X", 1),
        ("2025-08-05", "X ", 0),
    ]
