"""Station activity: boardings plus alightings per station, date and hour.

Activity is the shared base of every station metric. It is built from origin-destination
rows in one scan and one shuffle: each row is emitted once per end (``explode``), and the
map-side partial sum absorbs the hub station's skew before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.calendar import day_type
from metrolens.sources.feeds import CLEAN_OD_SQL, DUCKDB_DAY_TYPE

ACTIVITY_COLUMNS = ["station", "day_type", "hour", "date", "total_r"]


def _cells(rows: DataFrame, station_col: str) -> DataFrame:
    return (
        rows.groupBy(F.col(station_col).alias("station"), "date", "hour")
        .agg(F.sum("ridership").alias("total_r"))
        .withColumn("day_type", day_type(F.col("date")))
        .select(*ACTIVITY_COLUMNS)
    )


def origin_totals(od: DataFrame) -> DataFrame:
    """Boardings: ridership summed per origin station, date and hour."""
    return _cells(od, "from_station")


def destination_totals(od: DataFrame) -> DataFrame:
    """Alightings: ridership summed per destination station, date and hour."""
    return _cells(od, "to_station")


def station_activity(od: DataFrame, with_departures: bool = False) -> DataFrame:
    """Boardings plus alightings per (station, date, hour); a self-trip adds twice.

    With ``with_departures`` each cell also carries ``dep_sum`` (ridership of the rows
    leaving the station) and ``dep_rows`` (how many such rows), from the same scan and
    shuffle. They give the trip-length proxy and the net inflow without another pass over
    the OD rows.
    """
    if not with_departures:
        ends = od.select(
            F.explode(F.array("from_station", "to_station")).alias("station"), "date", "hour", "ridership"
        )
        return _cells(ends, "station")
    ends = od.select(
        F.explode(
            F.array(
                F.struct(F.col("from_station").alias("station"), F.lit(True).alias("leaving")),
                F.struct(F.col("to_station").alias("station"), F.lit(False).alias("leaving")),
            )
        ).alias("end"),
        "date",
        "hour",
        "ridership",
    )
    leaving = F.col("end.leaving")
    return (
        ends.groupBy(F.col("end.station").alias("station"), "date", "hour")
        .agg(
            F.sum("ridership").alias("total_r"),
            F.coalesce(F.sum(F.when(leaving, F.col("ridership"))), F.lit(0)).alias("dep_sum"),
            F.count(F.when(leaving, F.lit(1))).alias("dep_rows"),
        )
        .withColumn("day_type", day_type(F.col("date")))
        .select(*ACTIVITY_COLUMNS, "dep_sum", "dep_rows")
    )


def station_daily_activity(activity: DataFrame) -> DataFrame:
    """Activity summed over all hours of each (station, date)."""
    return activity.groupBy("station", "date").agg(F.sum("total_r").alias("total"))


def hourly_net_flow(od: DataFrame) -> DataFrame:
    """Arrivals minus departures per (station, day type, hour); a self-trip counts in both."""
    ends = od.select(
        F.explode(
            F.array(
                F.struct(F.col("to_station").alias("station"), F.lit(True).alias("arriving")),
                F.struct(F.col("from_station").alias("station"), F.lit(False).alias("arriving")),
            )
        ).alias("end"),
        "day_type",
        "hour",
        "ridership",
    )
    flows = ends.groupBy(F.col("end.station").alias("station"), "day_type", "hour").agg(
        F.coalesce(F.sum(F.when(F.col("end.arriving"), F.col("ridership"))), F.lit(0)).alias("arrivals"),
        F.coalesce(F.sum(F.when(~F.col("end.arriving"), F.col("ridership"))), F.lit(0)).alias("departures"),
    )
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


# Expected results stated as DuckDB SQL over the raw feed views, used by the tests.
ACTIVITY_SQL = f"""{CLEAN_OD_SQL},
activity AS (
  SELECT station, {DUCKDB_DAY_TYPE.format(d='date')} AS day_type, hour, date, CAST(SUM(ridership) AS BIGINT) AS total_r
  FROM (SELECT from_station AS station, date, hour, ridership FROM od
        UNION ALL SELECT to_station, date, hour, ridership FROM od)
  GROUP BY station, date, hour
)"""

STATION_ACTIVITY_SQL = f"WITH {ACTIVITY_SQL}\nSELECT * FROM activity"

ORIGIN_TOTALS_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT from_station AS station, {DUCKDB_DAY_TYPE.format(d='date')} AS day_type, hour, date,
       CAST(SUM(ridership) AS BIGINT) AS total_r
FROM od GROUP BY from_station, date, hour"""

DESTINATION_TOTALS_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT to_station AS station, {DUCKDB_DAY_TYPE.format(d='date')} AS day_type, hour, date,
       CAST(SUM(ridership) AS BIGINT) AS total_r
FROM od GROUP BY to_station, date, hour"""

STATION_DAILY_ACTIVITY_SQL = f"""WITH {ACTIVITY_SQL}
SELECT station, date, CAST(SUM(total_r) AS BIGINT) AS total FROM activity GROUP BY station, date"""

HOURLY_NET_FLOW_SQL = f"""WITH {CLEAN_OD_SQL},
ends AS (
  SELECT to_station AS station, day_type, hour, ridership AS arr, 0 AS dep FROM od
  UNION ALL SELECT from_station, day_type, hour, 0, ridership FROM od
)
SELECT station, day_type, hour, CAST(SUM(arr) AS BIGINT) AS arrivals, CAST(SUM(dep) AS BIGINT) AS departures,
       CAST(SUM(arr) - SUM(dep) AS BIGINT) AS net
FROM ends GROUP BY station, day_type, hour"""

ADD_CALENDAR_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT date, hour, from_station, to_station, ridership,
       ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(date)] AS wday,
       CAST(isodow(date) AS INTEGER) AS wday_num, day_type
FROM od"""
