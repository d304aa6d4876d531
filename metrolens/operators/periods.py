"""Measures over runs of hours and days: rush periods, lasting changes of level, and subtotals at every level."""

from __future__ import annotations

import datetime
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.operators.activity import ACTIVITY_SQL

LEAST_DAYS = 7
BREAK_COST = 20


def rush_periods(activity: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every unbroken run of busy hours of a station, across midnight too.

    An hour is busy if its activity is above ``medium_risk_above`` times the station's mean off-peak activity plus the smoothing.
    The comparison multiplies the mean's divisor out, so it is exact. A station without off-peak cells has no busy hours.
    """
    quiet = F.col("hour").isin(*cfg.offpeak_hours)
    levels = activity.groupBy("station").agg(
        F.sum(F.when(quiet, F.col("total_r"))).alias("quiet_sum"), F.count(F.when(quiet, 1)).alias("quiet_cells")
    )
    cells = activity.where("hour between 0 and 23").join(levels.where("quiet_cells > 0"), "station")
    usual = F.col("quiet_sum") + cfg.smoothing * F.col("quiet_cells")
    busy = cells.where(F.col("total_r") * F.col("quiet_cells") > cfg.medium_risk_above * usual)
    number = F.unix_date("date") * 24 + F.col("hour")
    run = number - F.row_number().over(Window.partitionBy("station").orderBy("date", "hour"))
    runs = busy.withColumn("run", run).groupBy("station", "run")
    first = F.min(F.struct("date", "hour"))
    periods = runs.agg(first.alias("first"), F.count("*").alias("hours"), F.sum("total_r").alias("riders"))
    return periods.select("station", "first.date", F.col("first.hour").alias("start_hour"), "hours", "riders")


def level_starts(totals: list[int]) -> list[tuple[int, float]]:
    """Days on which the level of some daily totals changed for good, with the change.

    Each weekday's mean is taken off first. The days are cut into periods of at least ``LEAST_DAYS`` so that the squared distances
    from each period's mean, plus ``BREAK_COST`` times the usual variation between days for every cut, are least. Everything is
    multiplied up to whole numbers, so equally good cuts tie exactly; then the fewest and earliest count.
    """
    days = len(totals)
    if days < 2 * LEAST_DAYS:
        return []
    weekdays = [[n for n in range(days) if n % 7 == day] for day in range(7)]
    scale = math.lcm(*map(len, weekdays))
    values = [scale * totals[n] - scale // len(weekdays[n % 7]) * sum(totals[i] for i in weekdays[n % 7]) for n in range(days)]
    whole = math.lcm(*range(1, days + 1), 2 * (days - 1))
    cut = BREAK_COST * whole // (2 * (days - 1)) * sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    best: dict[int, tuple] = {0: (-cut, -1, ())}  # cost, cuts and days of the cuts up to each day
    for end in range(LEAST_DAYS, days + 1):
        options = []
        for start in best:
            if end - start >= LEAST_DAYS:
                cost, cuts, starts = best[start]
                apart = whole * (squares[end] - squares[start]) - whole // (end - start) * (sums[end] - sums[start]) ** 2
                options.append((cost + cut + apart, cuts + 1, (*starts, start)))
        best[end] = min(options)
    starts = [*best[days][2], days]
    means = [(sums[b] - sums[a]) / (b - a) / scale for a, b in zip(starts, starts[1:])]
    return [(day, after - before) for day, before, after in zip(starts[1:-1], means, means[1:])]


def trend_breaks(trend: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Dates on which a station's daily ridership moved to a new lasting level, and by how much; see ``level_starts``.

    ``trend`` comes from ``station_trend``. Dates of the window without a row have 0 riders. A group is one station's days.
    """
    first, last = (datetime.date.fromisoformat(x) for x in (cfg.start, cfg.end))
    days = (last - first).days + 1

    def breaks(rows: pd.DataFrame) -> pd.DataFrame:
        totals = [0] * days
        for date, total in zip(rows["date"], rows["total"], strict=True):
            totals[(date - first).days] = int(total)
        found = level_starts(totals)
        out = [(rows["station"].iloc[0], first + datetime.timedelta(day), shift) for day, shift in found]
        return pd.DataFrame(out, columns=["station", "date", "shift"], dtype=object)

    return trend.groupBy("station").applyInPandas(breaks, "station string, date date, shift double")


def activity_subtotals(activity: DataFrame, places: DataFrame) -> DataFrame:
    """Activity by line, station, day type and every combination; a column that a level doesn't use is null.

    ``places`` comes from ``station_places``. A station counts in full on each of its lines, and once where lines aren't used.
    Activity is summed by station and day type before its lines multiply the rows.
    """
    sums = activity.groupBy("station", "day_type").agg(F.sum("total_r").alias("total_r"))
    lines = places.select("station", F.array_distinct("lines").alias("lines"))
    lined = sums.join(lines, "station", "left").select("station", "day_type", "total_r", F.explode_outer("lines").alias("line"))
    out = None
    for by_line, rows in ((False, sums.withColumn("line", F.lit(None).cast("string"))), (True, lined)):
        uses = [(F.grouping(c) == 0).alias(f"by_{c}") for c in ("station", "day_type")]
        if by_line:
            rows = rows.withColumn("line", F.struct("line"))  # a null line is a group of its own, not an unused column
        levels = rows.cube("station", "day_type", "line").agg(F.sum("total_r").alias("total"), *uses, F.grouping("line").alias("all_lines"))
        levels = levels.where(F.col("all_lines") == (0 if by_line else 1))
        line = F.col("line.line") if by_line else F.col("line")
        level = levels.select(F.lit(by_line).alias("by_line"), "by_station", "by_day_type", line.alias("line"), "station", "day_type", "total")
        out = level if out is None else out.unionByName(level)
    return out


# Expected results stated as DuckDB SQL over the raw tables, used by the tests.
RUSH_PERIODS_SQL = f"""WITH {ACTIVITY_SQL},
levels AS (SELECT station, SUM(total_r) AS s, COUNT(*) AS n FROM activity WHERE hour BETWEEN 11 AND 16 GROUP BY station),
busy AS (
  SELECT station, date, hour, total_r, date_diff('hour', TIMESTAMP '2025-01-01', CAST(date AS TIMESTAMP)) + hour AS t
  FROM activity JOIN levels USING (station) WHERE hour BETWEEN 0 AND 23 AND 2 * total_r * n > 3 * (s + n)
),
runs AS (SELECT *, t - ROW_NUMBER() OVER (PARTITION BY station ORDER BY t) AS run FROM busy)
SELECT station, arg_min(date, t) AS date, arg_min(hour, t) AS start_hour, COUNT(*) AS hours, CAST(SUM(total_r) AS BIGINT) AS riders
FROM runs GROUP BY station, run"""

ACTIVITY_SUBTOTALS_SQL = f"""WITH {ACTIVITY_SQL},
lines AS (SELECT DISTINCT station, line FROM (SELECT station, unnest(lines) AS line FROM stations) WHERE line IS NOT NULL),
lined AS (SELECT station, day_type, total_r, line FROM activity LEFT JOIN lines USING (station))
SELECT FALSE AS by_line, GROUPING(station) = 0 AS by_station, GROUPING(day_type) = 0 AS by_day_type,
  CAST(NULL AS VARCHAR) AS line, station, day_type, CAST(SUM(total_r) AS BIGINT) AS total
FROM activity GROUP BY CUBE (station, day_type)
UNION ALL
SELECT TRUE, GROUPING(station) = 0, GROUPING(day_type) = 0, line, station, day_type, CAST(SUM(total_r) AS BIGINT)
FROM lined GROUP BY GROUPING SETS ((line, station, day_type), (line, station), (line, day_type), (line))"""
