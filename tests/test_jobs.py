"""Jobs that write tables: ingest, publish, corrections and the restartable incremental ingest."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metrolens.operators import fixes as fix_ops
from metrolens.plans import corrections, dashboard, health, ingest, tables
from metrolens.plans.ingest import read_clean_od
from metrolens.sources.sinks import read_table
from metrolens.streaming import incremental
from tests.compare import assert_same


def fresh_dir():
    return tempfile.mkdtemp(prefix="metrolens-job-")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_keeps_every_raw_row_once(spark, sf001):
    out = fresh_dir()
    clean = ingest.ingest_od_hourly(spark, sf001, out)
    quarantined = read_table(spark, f"{out}/quarantine/od_hourly")
    raw = tables.raw_od(spark, sf001).count()
    assert clean.count() + quarantined.count() == raw
    counts = {r.reason: r.rows for r in health.invalid_row_counts(spark, sf001).where("feed = 'od_hourly'").collect()}
    assert dict(Counter(r.reject_reason for r in quarantined.select("reject_reason").collect())) == counts
    assert_same(clean, sf001, ingest_sql())
    station = ingest.ingest_station_hourly(spark, sf001, out)
    assert station.where(F.col("hour").isNull()).count() > 0


def ingest_sql():
    from metrolens.sources.feeds import INGEST_OD_HOURLY_SQL

    return INGEST_OD_HOURLY_SQL


def test_publish_writes_each_result_as_its_query_returns_it(spark, sf0001):
    out = fresh_dir()
    counts = {r.result: r.rows for r in ingest.publish_dashboard_results(spark, sf0001, out).collect()}
    assert len(counts) == 10
    for name, job in [
        ("pickup_hotspots", dashboard.pickup_hotspots),
        ("station_trend", dashboard.station_trend),
        ("od_corridors", dashboard.od_corridors),
        ("hourly_share_profile", dashboard.hourly_share_profile),
        ("revenue_score", dashboard.revenue_score),
    ]:
        written = read_table(spark, f"{out}/results/{name}")
        expected = job(spark, sf0001)
        assert counts[name] == expected.count()
        assert rows(written.select(*expected.columns)) == rows(expected)
    again = {r.result: r.rows for r in ingest.publish_dashboard_results(spark, sf0001, out).collect()}
    assert again == counts


def test_fixes_match_expected_sql_and_rerun_changes_nothing(spark, sf001):
    out = fresh_dir()
    fixed = corrections.apply_od_fixes(spark, sf001, out)
    assert_same(fixed, sf001, fix_ops.APPLY_OD_FIXES_SQL)
    before = rows(fixed)
    corrections.upsert_fixes(spark, f"{out}/od_hourly", tables.fixes(spark, sf001), f"{out}/quarantine/od_fixes")
    after = read_clean_od(spark, f"{out}/od_hourly").select(*fixed.columns)
    assert rows(after) == before
    ignored = read_table(spark, f"{out}/quarantine/od_fixes")
    assert ignored.where(F.col("reject_reason").isNull()).count() == 0


def test_refresh_rewrites_only_touched_dates(spark, sf001):
    from metrolens.operators.activity import station_activity
    from metrolens.sources.feeds import window_rows
    from metrolens.sources.sinks import write_table

    out = fresh_dir()
    clean_path, activity_path = f"{out}/od_hourly", f"{out}/station_activity"
    clean = ingest.ingest_od(spark, tables.raw_od(spark, sf001), clean_path, f"{out}/q/od")
    write_table(station_activity(window_rows(clean)), activity_path, ["date"])

    def listing():
        return {
            d: sorted((f, os.path.getmtime(os.path.join(activity_path, d, f))) for f in os.listdir(os.path.join(activity_path, d)))
            for d in os.listdir(activity_path)
            if d.startswith("date=")
        }

    before = listing()
    # Only the corrections of three dates, so that most dates stay untouched.
    some = tables.fixes(spark, sf001).where(F.col("service_date").isin("2025-08-05", "2025-08-16", "2025-09-02"))
    touched = corrections.upsert_fixes(spark, clean_path, some, f"{out}/q/fixes")
    corrections.refresh_activity(spark, clean_path, activity_path, touched)
    after = listing()
    touched_names = {f"date={d.isoformat()}" for d in touched}
    assert len(touched_names) == 3
    untouched = set(before) - touched_names
    assert len(untouched) == len(before) - 3
    assert all(before[d] == after[d] for d in untouched)
    assert all(before[d] != after[d] for d in touched_names)
    refreshed = corrections.read_activity_table(spark, activity_path)
    expected = dashboard.station_activity(spark, sf001).where(~F.col("date").isin(list(touched)))
    assert rows(refreshed.where(~F.col("date").isin(list(touched))).select(*expected.columns)) == rows(expected)


def test_refresh_job_matches_expected_sql(spark, sf001):
    refreshed = corrections.refresh_activity_after_fixes(spark, sf001, fresh_dir())
    assert_same(refreshed, sf001, fix_ops.REFRESH_ACTIVITY_AFTER_FIXES_SQL)


def test_incremental_ingest_survives_stops(spark, sf0001):
    out = fresh_dir()
    raw = tables.raw_od(spark, sf0001)
    order = incremental.delivery_order(raw)
    assert incremental.run_incremental_ingest(spark, raw, out, deliveries_per_commit=4, max_deliveries=5) == 5
    # A stop inside a group: the next group's rows were written but its progress was not.
    nxt = [name for name, _ in order[5:9]]
    incremental.ingest_deliveries(spark, raw, nxt, f"{out}/od_hourly", f"{out}/quarantine/od_hourly")
    incremental.run_incremental_ingest(spark, raw, out, deliveries_per_commit=8, max_deliveries=7)
    left = incremental.run_incremental_ingest(spark, raw, out, deliveries_per_commit=16)
    assert left == len(order) - 12
    assert incremental.run_incremental_ingest(spark, raw, out) == 0
    final = incremental.read_incremental_table(spark, out)
    expected = tables.clean_od_all_dates(spark, sf0001)
    assert rows(final.select(*expected.columns)) == rows(expected)


def test_corrections_withdraw_and_insert_cells(spark):
    # Made-up facts and corrections: one cell replaced, one withdrawn, one added, one ignored.
    import datetime

    from metrolens.sources.feeds import FIXES_SCHEMA, clean_od
    from tests.test_golden import raw_od_frame

    facts = clean_od(
        raw_od_frame(
            spark,
            [
                ("2025-08-04", 8, "A", "B", 3.0),
                ("2025-08-04", 8, "A", "B", 3.0),
                ("2025-08-04", 9, "A", "B", 2.0),
                ("2025-08-05", 9, "B", "A", 7.0),
            ],
        )
    )
    t = datetime.datetime(2025, 9, 1)
    fixes = spark.createDataFrame(
        [
            (1, "2025-08-04", 8, "A", "B", 10.0, t, "recount"),
            (2, "2025-08-04", 8, "A", "B", 11.0, t, "recount"),
            (3, "2025-08-04", 9, "A", "B", None, t, "withdrawn"),
            (4, "2025-08-06", 9, "C", "A", 4.0, t, None),
            (5, "2025-08-05", 9, "B", "A", 2.5, t, None),
        ],
        FIXES_SCHEMA,
    )
    out = fix_ops.apply_fixes(facts, fix_ops.winning_fixes(fixes))
    got = sorted((r.date.isoformat(), r.hour, r.from_station, r.to_station, r.ridership) for r in out.collect())
    assert got == [
        ("2025-08-04", 8, "A", "B", 11),
        ("2025-08-05", 9, "B", "A", 7),
        ("2025-08-06", 9, "C", "A", 4),
    ]
    assert [r.fix_id for r in fix_ops.ignored_fixes(fixes).collect()] == [5]


@pytest.mark.parametrize("k", [1, 10])
def test_top_corridors_and_links_limits(spark, sf001, k):
    top = dashboard.top_corridors(spark, sf001, k).collect()
    assert sorted(r.position for r in top) == list(range(1, k + 1))


def test_a_date_whose_cells_are_all_withdrawn_ends_up_empty(spark):
    # Made-up facts on two dates and corrections that withdraw every cell of the first date.
    import datetime

    from metrolens.operators.activity import station_activity
    from metrolens.sources.feeds import FIXES_SCHEMA, window_rows
    from metrolens.sources.sinks import write_table
    from tests.test_golden import raw_od_frame

    out = fresh_dir()
    raw = raw_od_frame(
        spark,
        [("2025-08-04", 8, "A", "B", 3.0), ("2025-08-04", 9, "B", "A", 2.0), ("2025-08-05", 9, "B", "A", 7.0)],
    )
    clean_path, activity_path = f"{out}/od_hourly", f"{out}/station_activity"
    clean = ingest.ingest_od(spark, raw, clean_path, f"{out}/q/od")
    write_table(station_activity(window_rows(clean)), activity_path, ["date"])
    t = datetime.datetime(2025, 9, 1)
    fixes = spark.createDataFrame(
        [(1, "2025-08-04", 8, "A", "B", None, t, "withdrawn"), (2, "2025-08-04", 9, "B", "A", None, t, "withdrawn")],
        FIXES_SCHEMA,
    )
    touched = corrections.upsert_fixes(spark, clean_path, fixes, f"{out}/q/fixes")
    corrections.refresh_activity(spark, clean_path, activity_path, touched)
    dates = {r.date.isoformat() for r in read_clean_od(spark, clean_path).collect()}
    assert dates == {"2025-08-05"}
    cells = {(r.station, r.date.isoformat()) for r in corrections.read_activity_table(spark, activity_path).collect()}
    assert cells == {("A", "2025-08-05"), ("B", "2025-08-05")}


def test_delivery_completeness_counts_files_per_region_and_day(spark, sf001):
    import datetime
    import re
    from collections import defaultdict

    files = defaultdict(lambda: [0, None, None])
    for r in tables.raw_od(spark, sf001).select("source_file", "loaded_at").collect():
        f = files[r.source_file]
        f[0] += 1
        f[1] = r.loaded_at if f[1] is None else min(f[1], r.loaded_at)
        f[2] = r.loaded_at if f[2] is None else max(f[2], r.loaded_at)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    regions = set()
    for name, (n, _, _) in files.items():
        m = re.match(r"^[A-Za-z]+_([A-Za-z0-9]+)_([0-9]{8})_([0-9]+)", name)
        regions.add(m.group(1))
        day = datetime.datetime.strptime(m.group(2), "%Y%m%d").date()
        e = expected[(m.group(1), day)]
        e[int(m.group(3)) - 1] += 1
        e[3] += n
    got = {(r.region, r.date): r for r in health.delivery_completeness(spark, sf001).collect()}
    assert len(got) == len(regions) * 61
    for key, r in got.items():
        e = expected.get(key, [0, 0, 0, 0])
        assert (r.regular_files, r.late_files, r.resent_files, r.rows) == tuple(e)
        assert r.complete == (e[0] > 0)


def counted(df, rows):
    """``df``, adding to the accumulator ``rows`` each time one of its rows is computed."""

    def run(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema)


def test_publishing_reads_each_raw_feed_once(spark, sf0001, tmp_path):
    read = {name: spark.sparkContext.accumulator(0) for name in ("od", "station")}
    feeds = {"od": tables.raw_od(spark, sf0001), "station": tables.raw_station(spark, sf0001)}
    ingest.publish(spark, counted(feeds["od"], read["od"]), counted(feeds["station"], read["station"]), str(tmp_path))
    assert {name: rows.value for name, rows in read.items()} == {name: feed.count() for name, feed in feeds.items()}


def test_published_results_share_totals_and_equal_those_from_rows(spark, tmp_path, monkeypatch):
    # Made-up rows: repeats, a self-trip, zero counts, and missing or empty fields.
    from metrolens.operators import activity as act
    from metrolens.operators import network, scores
    from metrolens.sources.feeds import clean_od, clean_station, window_rows
    from tests.test_golden import OD_ROWS, STATION_ROWS, raw_od_frame, raw_station_frame

    odd = [(None, 8, "A", "B", 1.0), ("2025-08-01", None, "A", "B", 1.0), ("2025-08-01", 8, None, "", 1.0)]
    raw_od = raw_od_frame(spark, OD_ROWS + OD_ROWS[1:4] + odd)
    raw_st = raw_station_frame(spark, STATION_ROWS + STATION_ROWS[1:4] + [("2025-08-01", None, "A", 3.0), ("2025-08-01", 8, None, 3.0)])
    od, st = (window_rows(clean).drop("source_file", "loaded_at") for clean in (clean_od(raw_od), clean_station(raw_st)))
    read = {"to_station" in df.columns: spark.sparkContext.accumulator(0) for df in (od, st)}
    monkeypatch.setattr(ingest, "window_rows", lambda df, cfg: counted(window_rows(df, cfg), read["to_station" in df.columns]))
    ingest.publish(spark, raw_od, raw_st, str(tmp_path))
    assert (read[True].value, read[False].value) == (2 * od.count(), st.count())

    activity = act.station_activity(od, with_departures=True)
    for name, expected in {
        "pickup_hotspots": scores.pickup_hotspots(activity),
        "directionality": scores.directionality(activity),
        "pickup_risk": scores.pickup_risk(activity),
        "weekend_intensity": scores.weekend_intensity(activity),
        "revenue_score": scores.revenue_score(st, od, activity),
        "linked_stations": network.linked_stations(od),
        "od_corridors": network.od_corridors(od),
        "station_trend": network.station_trend(st),
    }.items():
        assert rows(read_table(spark, f"{tmp_path}/results/{name}").select(*expected.columns)) == rows(expected), name


def test_repeated_rows_are_compared_exactly(spark):
    # Made-up rows: nulls are equal to each other, 0.0 to -0.0 and NaN to NaN; a moved null, a blank or another hour makes a difference.
    import datetime

    from metrolens.operators import quality
    from metrolens.sources.feeds import RAW_OD_SCHEMA

    t, nan = datetime.datetime(2025, 8, 2), float("nan")
    contents = [
        (("d", 8, "A", "B", 0.0, None), ("f1", "f1", "f2")),
        (("d", 8, "A", "B", -0.0, None), ("f3",)),
        (("d", 8, "A", "B", nan, "x"), ("f1", "f1")),
        ((None,) * 6, ("f1", "f2")),
        (("d", None, "A", None, 1.0, None), ("f1",)),
        (("d", None, None, "A", 1.0, None), ("f1",)),
        (("d", 8, "A", "B ", 0.0, None), ("f1",)),
        (("d", 9, "A", "B", 0.0, None), ("f1",)),
    ]
    raw = spark.createDataFrame([(*content, f, t) for content, files in contents for f in files], RAW_OD_SCHEMA)
    found = quality.duplicate_od_rows(raw).select("service_date", F.col("ridership").cast("string"), "copies", "files")
    assert {(d, r and r.lstrip("-"), copies, files) for d, r, copies, files in found.collect()} == {
        ("d", "0.0", 4, 3),
        ("d", "NaN", 2, 1),
        (None, None, 2, 2),
    }
    assert quality.duplicate_od_rows(raw.limit(0)).count() == 0
