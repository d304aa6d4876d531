"""Rush periods, subtotals, lasting changes, monthly medians and heaviest corridors against plain versions."""

import datetime
import itertools
import os
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from metrolens.operators import approx, medians, periods
from metrolens.plans import dashboard, tables
from metrolens.plans import planning as jobs
from tests.compare import assert_same

CASES = [(jobs.rush_periods, periods.RUSH_PERIODS_SQL), (jobs.activity_subtotals, periods.ACTIVITY_SUBTOTALS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_a_rush_period_crosses_midnight(spark):
    day = datetime.date(2025, 8, 4)
    cells = [("A", day, 12, 1), ("A", day, 22, 9), ("A", day, 23, 4), ("A", day + datetime.timedelta(1), 0, 5)]
    cells += [("A", day + datetime.timedelta(1), 1, 3), ("A", day, 24, 99), ("B", day, 9, 50)]  # 3 is the cut; B has no off-peak
    found = periods.rush_periods(spark.createDataFrame(cells, "station string, date date, hour int, total_r bigint"))
    assert [tuple(row) for row in found.collect()] == [("A", day, 22, 3, 18)]


def plain_breaks(totals):
    """Tries every way to cut the days."""
    n = len(totals)
    means = [Fraction(sum(totals[d::7]), len(totals[d::7])) for d in range(7)]
    x = [t - means[d % 7] for d, t in enumerate(totals)]
    v = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2
    best = None
    for cuts in range(n // 7):
        for starts in itertools.combinations(range(7, n - 6), cuts):
            parts = [x[a:b] for a, b in zip((0, *starts), (*starts, n))]
            if min(map(len, parts)) >= 7:
                cost = sum(sum(y * y for y in p) - sum(p) ** 2 / len(p) for p in parts) + 20 * v * cuts
                best = min(best or (cost, cuts, starts, parts), (cost, cuts, starts, parts))
    levels = [float(sum(p) / len(p)) for p in best[3]]
    return [(day, pytest.approx(b - a)) for day, a, b in zip(best[2], levels, levels[1:])]


def test_lasting_changes_equal_the_best_of_all_cuts():
    pick = random.Random(8)
    for case in range(25):
        days = pick.choice([21, 24, 30])
        step = pick.randrange(7, days - 7)
        totals = [pick.randrange(5) + 100 * (day % 7 > 4) + (40 if case % 2 and day >= step else 0) for day in range(days)]
        assert periods.level_starts(totals) == plain_breaks(totals)
    assert periods.level_starts([5] * 61) == periods.level_starts([0] * 5) == []


def test_a_planted_step_is_found_and_noise_gives_none(spark):
    first = datetime.date(2025, 8, 1)
    pick = random.Random(1)
    rows = [(s, first + datetime.timedelta(d), 500 + pick.randrange(40) + (300 if s == "steps" and d >= 30 else 0)) for s in ("steps", "stays") for d in range(61)]
    found = periods.trend_breaks(spark.createDataFrame(rows, "station string, date date, total bigint")).collect()
    assert [(row.station, row.date) for row in found] == [("steps", first + datetime.timedelta(30))]
    assert 250 < found[0]["shift"] < 330


def close_to_middle(values, value):
    """Whether a value of the list lies within 1 % (at least one place) of its middle."""
    ordered = sorted(values)
    reach, middle = max(1, len(ordered) / 100), (len(ordered) - 1) / 2
    return any(v == value and abs(i - middle) <= reach for i, v in enumerate(ordered))


def test_monthly_medians_are_close_and_months_stay_as_they_were(spark, sf0001, tmp_path):
    got = jobs.monthly_typical_activity(spark, sf0001, str(tmp_path)).collect()
    cells = {}
    for row in dashboard.station_activity(spark, sf0001).collect():
        cells.setdefault((row.station, row.day_type, row.hour), []).append((row.date.replace(day=1), row.total_r))
    wanted = 0
    for month in (datetime.date(2025, 8, 1), datetime.date(2025, 9, 1)):
        wanted += sum(any(m <= month for m, _ in found) for found in cells.values())
    assert len(got) == wanted
    for row in got:
        found = cells[row.station, row.day_type, row.hour]
        so_far, own = [n for m, n in found if m <= row.month], [n for m, n in found if m == row.month]
        assert row.cells == len(so_far) and close_to_middle(so_far, row.typical)
        assert close_to_middle(own, row.month_only) if own else row.month_only is None
    before = {tuple(row) for row in got if row.month.month == 8}
    jobs.add_month(spark, sf0001, datetime.date(2025, 9, 1), f"{tmp_path}/summaries")
    again = medians.typical_activity(spark.read.parquet(f"{tmp_path}/summaries"))
    assert {tuple(row) for row in again.collect()} == {tuple(row) for row in got}
    assert {tuple(row) for row in again.where("month = '2025-08-01'").collect()} == before


def test_medians_stay_close_after_many_merges(spark):
    cells = spark.range(60_000).selectExpr("'A' as station", "'Weekday' as day_type", "8 as hour", "id * 7919 % 60000 as total_r", "id % 24 as m")
    summary = None
    for month in range(24):
        summary = medians.month_summaries(cells.where(F.col("m") == month), summary)
        summary = summary.checkpoint()
    typical = medians.typical_activity(summary.withColumn("month", F.lit(1))).first()
    assert typical.cells == 60_000 and abs(typical.typical - 30_000) <= 600


@pytest.mark.parametrize("buckets", [16, 1 << 16])
def test_heaviest_corridors_without_all_totals(spark, buckets):
    pick = random.Random(6)
    rows = [(f"a{pick.randrange(60)}", f"b{pick.randrange(60)}", 1) for _ in range(3000)]  # mostly rare corridors
    rows += [(f"a{i}", "hub", 40 + i) for i in range(12)]
    od = spark.createDataFrame(rows, "from_station string, to_station string, ridership bigint")
    for k in (5, 12, 10_000):
        totals = od.groupBy("from_station", "to_station").agg(F.sum("ridership").alias("n"))
        wanted = [tuple(row) for row in totals.orderBy(F.desc("n"), "from_station", "to_station").limit(k).collect()]
        got = approx.approx_top_corridors(od, k, buckets).orderBy("position").collect()
        assert [tuple(row)[:3] for row in got] == wanted and [row.position for row in got] == [*range(1, len(wanted) + 1)]


def test_corridor_summaries_merge(spark, sf0001):
    od = tables.od(spark, sf0001)
    parts = [approx.corridor_buckets(od.where(F.col("hour") % 2 == n), 64) for n in (0, 1)]
    merged = parts[0].unionByName(parts[1]).groupBy("bucket").agg(F.sum("riders").alias("riders"))
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in approx.corridor_buckets(od, 64).collect()}
