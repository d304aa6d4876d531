"""How riders respond when the fare of a corridor changes.

Riders of the two weeks before and after a change are compared with those of all corridors whose fares stayed as they were,
so that holidays and seasons don't count as a response. Each corridor's ridership is summed per date first; everything later
works on one row per corridor, which holds at most one sum for each date of the window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.operators.planning import fares_in_force
from metrolens.session import saved
from metrolens.sources.feeds import CLEAN_OD_SQL

DAYS = 14  # compared on each side of a change
PAIR = ["from_station", "to_station"]


def fare_changes(fares: DataFrame) -> DataFrame:
    """Every fare whose price differs from the one that it replaces, with both prices."""
    replaced = F.lag("fare").over(Window.partitionBy("origin_station", "destination_station").orderBy("valid_from"))
    return fares_in_force(fares).withColumn("old_fare", replaced).where("old_fare != fare").select(
        F.col("origin_station").alias("from_station"),
        F.col("destination_station").alias("to_station"),
        F.col("valid_from").alias("changed_on"),
        "old_fare",
        F.col("fare").alias("new_fare"),
    )


def _ridden(first: Column, last: Column) -> Column:
    """Riders in ``days``, an array of dates with their riders, from the first to the last date."""
    some = F.filter("days", lambda day: day["date"].between(first, last))
    return F.aggregate(some, F.lit(0).cast("bigint"), lambda total, day: total + day["riders"])


def fare_change_response(od: DataFrame, fares: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per fare change that has two full weeks of the window on both sides, also for corridors without riders.

    ``response`` is the change in ridership beyond that of corridors without a fare change on any of those dates. It is null
    where one of the sums that it divides by, or the riders before the change, is 0.
    """
    first, last = (datetime.date.fromisoformat(day) for day in (cfg.start, cfg.end))
    measured = (first + datetime.timedelta(DAYS), last - datetime.timedelta(DAYS - 1))
    changes = saved(fare_changes(fares))
    dates = changes.where(F.col("changed_on").between(*measured)).agg(F.sort_array(F.collect_set("changed_on"))).scalar()

    daily = od.groupBy(*PAIR, "date").agg(F.sum("ridership").alias("riders"))
    daily = daily.groupBy(*PAIR).agg(F.collect_list(F.struct("date", "riders")).alias("days"))
    changed = changes.groupBy(*PAIR).agg(F.collect_list(F.struct("changed_on", "old_fare", "new_fare")).alias("changes"))
    priced = fares.select(F.col("origin_station").alias(PAIR[0]), F.col("destination_station").alias(PAIR[1])).distinct()
    corridors = saved(priced.join(daily, PAIR, "left").join(changed, PAIR, "left"))
    corridors = corridors.withColumns({name: F.coalesce(name, F.array()) for name in ("days", "changes")})

    day = F.col("changed_on")
    before, after = _ridden(F.date_sub(day, DAYS), F.date_sub(day, 1)), _ridden(day, F.date_add(day, DAYS - 1))
    own = corridors.select(*PAIR, "days", F.inline("changes")).where(day.between(*measured))
    own = own.select(*PAIR, day, "old_fare", "new_fare", before.alias("before"), after.alias("after"))

    near = F.exists("changes", lambda x: x["changed_on"].between(F.date_sub(day, DAYS), F.date_add(day, DAYS - 1)))
    steady = corridors.withColumn("changed_on", F.explode(dates)).where(~near)  # at most one row per corridor and date
    usual = steady.groupBy("changed_on").agg(F.sum(before).alias("usual_before"), F.sum(after).alias("usual_after"))

    sums = own.join(usual, "changed_on", "left").fillna(0, ["usual_before", "usual_after"])
    response = F.try_divide(F.try_divide("after", "before"), F.try_divide("usual_after", "usual_before")) - 1
    order = [*PAIR, "changed_on", "old_fare", "new_fare", "before", "after", "usual_before", "usual_after"]
    return sums.select(*order, response.alias("response"))


# Expected result stated as DuckDB SQL over the raw tables, used by the tests.
FARE_CHANGE_RESPONSE_SQL = f"""WITH {CLEAN_OD_SQL},
daily AS (SELECT from_station, to_station, date, SUM(ridership) AS riders FROM od GROUP BY ALL),
prices AS (
  SELECT origin_station AS from_station, destination_station AS to_station, valid_from, arg_max(fare, fare_id) AS fare
  FROM fares GROUP BY ALL
),
changes AS (
  SELECT from_station, to_station, valid_from AS changed_on, old_fare, fare AS new_fare
  FROM (SELECT *, LAG(fare) OVER (PARTITION BY from_station, to_station ORDER BY valid_from) AS old_fare FROM prices)
  WHERE old_fare <> fare
),
measured AS (SELECT * FROM changes WHERE changed_on BETWEEN DATE '2025-08-15' AND DATE '2025-09-17'),
own AS (
  SELECT m.*, CAST(COALESCE(SUM(riders) FILTER (WHERE date < changed_on), 0) AS BIGINT) AS before,
    CAST(COALESCE(SUM(riders) FILTER (WHERE date >= changed_on), 0) AS BIGINT) AS after
  FROM measured m LEFT JOIN daily d ON d.from_station = m.from_station AND d.to_station = m.to_station
    AND d.date BETWEEN changed_on - 14 AND changed_on + 13
  GROUP BY ALL
),
usual AS (
  SELECT changed_on, CAST(COALESCE(SUM(riders) FILTER (WHERE date < changed_on), 0) AS BIGINT) AS usual_before,
    CAST(COALESCE(SUM(riders) FILTER (WHERE date >= changed_on), 0) AS BIGINT) AS usual_after
  FROM (SELECT DISTINCT changed_on FROM measured) m JOIN daily d ON d.date BETWEEN changed_on - 14 AND changed_on + 13
  WHERE (from_station, to_station) IN (SELECT (from_station, to_station) FROM prices)
    AND NOT EXISTS (
      SELECT 1 FROM changes c WHERE c.from_station = d.from_station AND c.to_station = d.to_station
        AND c.changed_on BETWEEN m.changed_on - 14 AND m.changed_on + 13)
  GROUP BY ALL
)
SELECT from_station, to_station, changed_on, old_fare, new_fare, before, after,
  COALESCE(usual_before, 0) AS usual_before, COALESCE(usual_after, 0) AS usual_after,
  CASE WHEN before > 0 AND usual_before > 0 AND usual_after > 0
    THEN (after / before) / (usual_after / usual_before) - 1 END AS response
FROM own LEFT JOIN usual USING (changed_on)"""
