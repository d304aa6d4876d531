"""Approximate, graph and predictive jobs checked against exact or brute-force answers."""

import datetime
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from metrolens.plans import dashboard, network_jobs, tables


@pytest.fixture(scope="module")
def cells(spark, sf001):
    groups = defaultdict(list)
    for r in dashboard.station_activity(spark, sf001).collect():
        groups[r.station].append(r)
    return groups


def within(values, got, centre, slack):
    """``got`` is one of ``values`` whose 1-based sorted position is within ``slack`` of ``centre``."""
    ordered = sorted(values)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(p - centre) <= slack for p in positions)


def test_approx_quantiles_are_close_in_rank(spark, sf001, cells):
    result = network_jobs.approx_activity_quantiles(spark, sf001).collect()
    assert len(result) == len(cells)
    for r in result:
        values = [c.total_r for c in cells[r.station]]
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within(values, got, math.ceil(q * n), max(1, 0.01 * n)), (r.station, q)


def test_approx_median_is_close_in_rank(spark, sf001, cells):
    groups = defaultdict(list)
    for rows in cells.values():
        for c in rows:
            groups[(c.station, c.day_type, c.hour)].append(c.total_r)
    result = network_jobs.approx_hourly_median(spark, sf001).collect()
    assert len(result) == len(groups)
    for r in result:
        values = groups[(r.station, r.day_type, r.hour)]
        n = len(values)
        assert within(values, r.median_r, (n + 1) / 2, max(1, 0.01 * n) + 0.5)


def test_approx_partners(spark, sf001):
    od = dashboard.add_calendar(spark, sf001).collect()
    exact = defaultdict(set)
    for r in od:
        exact[r.from_station]
        exact[r.to_station]
        if r.from_station != r.to_station:
            exact[r.from_station].add(r.to_station)
            exact[r.to_station].add(r.from_station)
    got = {r.station: r.partners for r in network_jobs.approx_active_partners(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[s] - len(p)) / max(1, len(p)) for s, p in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_top_corridors(spark, sf001):
    exact = {(r.from_station, r.to_station): r.total for r in dashboard.od_corridors(spark, sf001).collect()}
    k = 10
    threshold = sorted(exact.values(), reverse=True)[k - 1]
    got = network_jobs.approx_top_corridors(spark, sf001, k).collect()
    assert sorted(r.position for r in got) == list(range(1, k + 1))
    pairs = {(r.from_station, r.to_station): r.estimate for r in got}
    assert len(pairs) == k
    for pair, estimate in pairs.items():
        assert exact[pair] >= 0.95 * threshold
        assert abs(estimate - exact[pair]) <= 0.02 * exact[pair]
    for pair, total in exact.items():
        if total > 1.05 * threshold:
            assert pair in pairs


def test_unfinished_iterations_raise(spark):
    from metrolens.operators import graph

    chain = spark.createDataFrame([(f"s{i:02d}", f"s{i + 1:02d}") for i in range(40)], "u string, v string")
    nodes = chain.selectExpr("u as station")
    with pytest.raises(RuntimeError):
        graph.connected_components(nodes, chain, max_rounds=1)
    flows = chain.selectExpr("u as src", "v as dst", "1L as w")
    with pytest.raises(RuntimeError):
        graph.flow_rank(nodes, flows, max_rounds=3)


def test_components_match_union_find(spark, sf001):
    corridors = dashboard.od_corridors(spark, sf001).collect()
    stations = {r.station for r in dashboard.od_station_list(spark, sf001).collect()}
    parent = {s: s for s in stations}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in corridors:
        if r.total > 0 and r.from_station != r.to_station:
            a, b = find(r.from_station), find(r.to_station)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for s in stations:
        members[find(s)].append(s)
    expected = {s: (min(m), len(m)) for m in members.values() for s in m}
    got = {r.station: (r.component, r.size) for r in network_jobs.corridor_components(spark, sf001).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    from metrolens.operators.graph import connected_components

    names = [f"s{i:03d}" for i in range(40)]
    nodes = spark.createDataFrame([(n,) for n in names + ["lonely"]], "station string")
    links = spark.createDataFrame(
        [(names[i + 1], names[i]) for i in range(0, 39, 2)] + [(names[i], names[i + 1]) for i in range(1, 39, 2)],
        "u string, v string",
    )
    got = {r.station: (r.component, r.size) for r in connected_components(nodes, links).collect()}
    assert got["lonely"] == ("lonely", 1)
    assert all(got[n] == ("s000", 40) for n in names)


def test_flow_rank_matches_linear_solve(spark, sf001):
    corridors = [
        r for r in dashboard.od_corridors(spark, sf001).collect() if r.from_station != r.to_station and r.total > 0
    ]
    od = dashboard.add_calendar(spark, sf001).collect()
    names = sorted({r.from_station for r in od} | {r.to_station for r in od})
    idx = {s: i for i, s in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for r in corridors:
        w[idx[r.from_station], idx[r.to_station]] += r.total
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for a in range(n):
        m[:, a] = w[a] / out[a] if out[a] > 0 else 1.0 / n
    # r = 0.15/N + 0.85 * M r  with columns of dangling nodes spread evenly.
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.station: (r.rank, r.position) for r in network_jobs.station_flow_rank(spark, sf001).collect()}
    assert set(got) == set(names)
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0, abs=1e-9)
    for s in names:
        assert got[s][0] == pytest.approx(exact[idx[s]], rel=1e-6)
    assert sorted(v[1] for v in got.values()) == list(range(1, n + 1))
    by_position = sorted(got, key=lambda s: got[s][1])
    for a, b in zip(by_position, by_position[1:]):
        # Out of order only where the exact scores are within the allowed tolerance.
        if exact[idx[a]] < exact[idx[b]]:
            assert exact[idx[b]] - exact[idx[a]] <= 1e-6 * exact[idx[b]]


def test_anomalies_match_a_direct_computation(spark, sf001, cells):
    groups, dates = defaultdict(dict), defaultdict(set)
    for rows in cells.values():
        for c in rows:
            groups[c.station, c.day_type, c.hour][c.date] = c.total_r
            dates[c.day_type].add(c.date)
    expected = set()
    for (station, day_type, hour), group in groups.items():
        if 2 * len(group) >= len(dates[day_type]):
            group = {d: group.get(d, 0) for d in dates[day_type]}
        off = np.array(list(group.values()), dtype=float)
        off -= np.median(off)
        mad = np.median(np.abs(off))
        scale = 1.4826 * mad if mad > 0 else 1.2533 * np.abs(off).mean()
        expected |= {(station, d, hour, round(x / scale, 6)) for d, x in zip(group, off) if scale and abs(x / scale) > 3.5}
    got = {(r.station, r.date, r.hour, round(r.z, 6)) for r in dashboard.station_hour_anomalies(spark, sf001).collect()}
    assert got == expected and len(got) > 0


def test_fewest_line_changes_equal_a_plain_search(spark):
    import random

    from metrolens.operators import graph

    pick = random.Random(3)
    lines = {f"s{i:02}": {f"L{pick.randrange(9)}" for _ in range(pick.choice([0, 1, 1, 2]))} for i in range(25)}
    lines |= {"far": {"X"}, "further": {"X", "Y"}}
    names = [*lines, "unlisted"]
    riders = {(a, b): pick.randrange(50) for a in names for b in names if pick.random() < 0.4}

    def changes(a, b):
        reached, wanted, n = set(lines.get(a, ())), lines.get(b, set()), 0
        while reached and wanted and not reached & wanted:
            more = reached | {line for stops in lines.values() if stops & reached for line in stops}
            if more == reached:
                return None
            reached, n = more, n + 1
        return n if reached and wanted else None

    stops = [(station, line) for station, some in lines.items() for line in some] + [("s00", None)]
    found = graph.shuttle_corridors(
        spark.createDataFrame([(a, b, n) for (a, b), n in riders.items()], "from_station string, to_station string, total bigint"),
        spark.createDataFrame(stops, "station string, line string"),
    ).collect()
    wanted = []
    for (a, b), n in riders.items():
        if a != b:
            fewest = changes(a, b)
            wanted.append((a, b, n, fewest, None if fewest is None else n * fewest))
    wanted.sort(key=lambda row: (row[4] is None, -(row[4] or 0), row[:2]))
    assert sorted((tuple(row) for row in found), key=lambda row: row[5]) == [(*row, i) for i, row in enumerate(wanted, 1)]
    assert max(row[3] or 0 for row in wanted) >= 2
