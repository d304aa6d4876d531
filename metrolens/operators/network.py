"""Corridors and links between stations, station pick lists and daily trends.

Pair totals are plain grouped sums, so the hub station's volume is pre-aggregated on the map
side before any shuffle. Rankings per station use a partitioned window whose groups hold at
most one row per partner station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.operators.ranking import top_per_group, with_position
from metrolens.session import saved
from metrolens.sources.feeds import CLEAN_OD_SQL, CLEAN_STATION_SQL


def od_corridors(od: DataFrame) -> DataFrame:
    """Directed corridor totals: A to B and B to A stay apart; self pairs included."""
    return od.groupBy("from_station", "to_station").agg(F.sum("ridership").alias("total"))


def corridor_daily_trend(od: DataFrame) -> DataFrame:
    """Daily totals of every directed corridor; days without rows are absent."""
    return od.groupBy("from_station", "to_station", "date").agg(F.sum("ridership").alias("total"))


def linked_stations(od: DataFrame) -> DataFrame:
    """Ridership exchanged between each station and each partner, both directions added.

    A row A to B adds to (A, B) and to (B, A); a self-trip adds once to (A, A).
    """
    ends = od.select(
        F.explode(F.array_distinct(F.array("from_station", "to_station"))).alias("station"),
        "from_station",
        "to_station",
        "ridership",
    )
    other = F.when(F.col("station") == F.col("from_station"), F.col("to_station")).otherwise(F.col("from_station"))
    return ends.groupBy("station", other.alias("other_station")).agg(F.sum("ridership").alias("total"))


def station_links(od: DataFrame, station: str) -> DataFrame:
    """Partners of one station with the ridership exchanged; the filter reaches the scan."""
    s = F.lit(station)
    touching = od.where((F.col("from_station") == s) | (F.col("to_station") == s))
    other = F.when(F.col("from_station") == s, F.col("to_station")).otherwise(F.col("from_station"))
    return touching.groupBy(other.alias("other_station")).agg(F.sum("ridership").alias("total"))


def top_corridors(od: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed corridors; ties by origin, then destination."""
    order = [F.desc("total"), F.asc("from_station"), F.asc("to_station")]
    top = od_corridors(od).orderBy(*order).limit(k)
    return with_position(top, order)


def top_linked_stations(od: DataFrame, k: int = 5) -> DataFrame:
    """Each station's k strongest partners; ties by partner name."""
    return top_per_group(linked_stations(od), ["station"], [F.desc("total"), F.asc("other_station")], k)


def corridor_symmetry(od: DataFrame) -> DataFrame:
    """Both directions of every unordered pair of different stations, and their imbalance.

    imbalance = (a_to_b - b_to_a) / (a_to_b + b_to_a), NULL when both are 0. No join: each
    corridor is keyed by its unordered pair and both directions are summed in one pass.
    """
    pairs = od_corridors(od).where(F.col("from_station") != F.col("to_station"))
    a = F.least("from_station", "to_station")
    b = F.greatest("from_station", "to_station")
    forward = F.col("from_station") == a
    sums = pairs.groupBy(a.alias("station_a"), b.alias("station_b")).agg(
        F.coalesce(F.sum(F.when(forward, F.col("total"))), F.lit(0)).alias("a_to_b"),
        F.coalesce(F.sum(F.when(~forward, F.col("total"))), F.lit(0)).alias("b_to_a"),
    )
    both = F.col("a_to_b") + F.col("b_to_a")
    imbalance = F.when(both != 0, (F.col("a_to_b") - F.col("b_to_a")).cast("double") / both.cast("double"))
    return sums.withColumn("imbalance", imbalance)


def corridor_peak_shift(od: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Morning and evening direction of every pair of different stations, and how it flips.

    For the unordered pair (a, b), a the smaller name: am_bias = (AM a->b - AM b->a) /
    (AM a->b + AM b->a), pm_bias likewise for the evening rush, each NULL without riders in
    that rush. shift = am_bias - pm_bias lies in [-2, 2]; near +2 the pair is a commuter
    corridor that carries riders from a to b in the morning and back in the evening, near -2
    the other way round. One grouped pass over the rows, keyed by the unordered pair.
    """
    pairs = od.where(F.col("from_station") != F.col("to_station"))
    a = F.least("from_station", "to_station")
    b = F.greatest("from_station", "to_station")
    forward = F.col("from_station") == a
    am, pm, r = F.col("hour").isin(*cfg.am_hours), F.col("hour").isin(*cfg.pm_hours), F.col("ridership")
    sums = pairs.groupBy(a.alias("station_a"), b.alias("station_b")).agg(
        F.coalesce(F.sum(F.when(am & forward, r)), F.lit(0)).alias("am_a_to_b"),
        F.coalesce(F.sum(F.when(am & ~forward, r)), F.lit(0)).alias("am_b_to_a"),
        F.coalesce(F.sum(F.when(pm & forward, r)), F.lit(0)).alias("pm_a_to_b"),
        F.coalesce(F.sum(F.when(pm & ~forward, r)), F.lit(0)).alias("pm_b_to_a"),
    )

    def bias(ab: str, ba: str):
        both = F.col(ab) + F.col(ba)
        return F.when(both != 0, (F.col(ab) - F.col(ba)).cast("double") / both.cast("double"))

    return (
        sums.withColumn("am_bias", bias("am_a_to_b", "am_b_to_a"))
        .withColumn("pm_bias", bias("pm_a_to_b", "pm_b_to_a"))
        .withColumn("shift", F.col("am_bias") - F.col("pm_bias"))
    )


def column_names(values: list[str], taken: list[str]) -> list[str]:
    """Names for columns that Spark can tell apart: one that differs from an earlier one only by case gets a number."""
    used, names = {name.lower() for name in taken}, []
    for value in values:
        name, n = value, 1
        while name.lower() in used:
            n += 1
            name = f"{value} ({n})"
        used.add(name.lower())
        names.append(name)
    return names


def od_matrix(od: DataFrame, destinations: list[str] | None = None) -> DataFrame:
    """Corridor totals in wide form: one row per origin, one zero-filled column per destination.

    Columns follow the destinations in binary order; see ``column_names`` for names that differ only by case. Without
    ``destinations`` they are read from the corridor totals, which are saved first. The table suits as many stations as a
    table can have columns.
    """
    corridors = saved(od_corridors(od))
    if destinations is None:
        destinations = [r[0] for r in corridors.select("to_station").distinct().collect()]
    destinations = sorted(destinations)
    columns = column_names(destinations, ["from_station"])
    wide = corridors.groupBy("from_station").pivot("to_station", destinations).agg(F.first("total"))
    return wide.toDF("from_station", *columns).fillna(0)


def od_station_list(od: DataFrame) -> DataFrame:
    """Stations seen at either end of any OD row, with their position in binary name order."""
    names = od.select(F.explode(F.array("from_station", "to_station")).alias("station")).distinct()
    return with_position(names, [F.asc("station")])


def station_list(st: DataFrame) -> DataFrame:
    """Stations of the station feed, with their position in binary name order."""
    return with_position(st.select("station").distinct(), [F.asc("station")])


def station_trend(st: DataFrame) -> DataFrame:
    """Daily station-feed totals of every station; days without rows are absent."""
    return st.groupBy("station", "date").agg(F.sum("ridership").alias("total"))


def trend_for_station(st: DataFrame, station: str) -> DataFrame:
    """Daily totals of one station, in date order; the filter reaches the scan."""
    return (
        st.where(F.col("station") == F.lit(station))
        .groupBy("date")
        .agg(F.sum("ridership").alias("total"))
        .orderBy("date")
    )


# Expected results stated as DuckDB SQL over the raw feed views, used by the tests.
OD_CORRIDORS_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT from_station, to_station, CAST(SUM(ridership) AS BIGINT) AS total FROM od GROUP BY from_station, to_station"""

CORRIDOR_DAILY_TREND_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT from_station, to_station, date, CAST(SUM(ridership) AS BIGINT) AS total FROM od GROUP BY ALL"""

LINKED_STATIONS_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT station, other_station, CAST(SUM(ridership) AS BIGINT) AS total FROM (
  SELECT from_station AS station, to_station AS other_station, ridership FROM od
  UNION ALL SELECT to_station, from_station, ridership FROM od WHERE from_station <> to_station
) GROUP BY station, other_station"""

STATION_LINKS_TREEMAP_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT CASE WHEN from_station = 'Central Interchange' THEN to_station ELSE from_station END AS other_station,
  CAST(SUM(ridership) AS BIGINT) AS total
FROM od WHERE from_station = 'Central Interchange' OR to_station = 'Central Interchange' GROUP BY 1"""

TOP_CORRIDORS_SQL = f"""WITH {CLEAN_OD_SQL},
c AS (SELECT from_station, to_station, CAST(SUM(ridership) AS BIGINT) AS total FROM od GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total DESC, from_station, to_station) AS INTEGER) AS position FROM c
) WHERE position <= 10"""

TOP_LINKED_STATIONS_SQL = f"""WITH {CLEAN_OD_SQL},
l AS (
  SELECT station, other_station, CAST(SUM(ridership) AS BIGINT) AS total FROM (
    SELECT from_station AS station, to_station AS other_station, ridership FROM od
    UNION ALL SELECT to_station, from_station, ridership FROM od WHERE from_station <> to_station
  ) GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY station ORDER BY total DESC, other_station) AS INTEGER) AS position
  FROM l
) WHERE position <= 5"""

CORRIDOR_SYMMETRY_SQL = f"""WITH {CLEAN_OD_SQL},
c AS (SELECT from_station, to_station, SUM(ridership) AS total FROM od WHERE from_station <> to_station GROUP BY ALL),
p AS (
  SELECT least(from_station, to_station) AS station_a, greatest(from_station, to_station) AS station_b,
    CAST(COALESCE(SUM(total) FILTER (WHERE from_station < to_station), 0) AS BIGINT) AS a_to_b,
    CAST(COALESCE(SUM(total) FILTER (WHERE from_station > to_station), 0) AS BIGINT) AS b_to_a
  FROM c GROUP BY ALL
)
SELECT *, CASE WHEN a_to_b + b_to_a <> 0 THEN CAST(a_to_b - b_to_a AS DOUBLE) / CAST(a_to_b + b_to_a AS DOUBLE) END
  AS imbalance FROM p"""

OD_STATION_LIST_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT station, CAST(ROW_NUMBER() OVER (ORDER BY station) AS INTEGER) AS position FROM (
  SELECT from_station AS station FROM od UNION SELECT to_station FROM od
)"""

STATION_LIST_SQL = f"""WITH {CLEAN_STATION_SQL}
SELECT station, CAST(ROW_NUMBER() OVER (ORDER BY station) AS INTEGER) AS position FROM (SELECT DISTINCT station FROM st)"""

STATION_TREND_SQL = f"""WITH {CLEAN_STATION_SQL}
SELECT station, date, CAST(SUM(ridership) AS BIGINT) AS total FROM st GROUP BY station, date"""

TREND_FOR_STATION_SQL = f"""WITH {CLEAN_STATION_SQL}
SELECT date, CAST(SUM(ridership) AS BIGINT) AS total FROM st WHERE station = 'Central Interchange' GROUP BY date"""

CORRIDOR_PEAK_SHIFT_SQL = f"""WITH {CLEAN_OD_SQL},
p AS (
  SELECT least(from_station, to_station) AS station_a, greatest(from_station, to_station) AS station_b,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE hour IN (8,9,10) AND from_station < to_station), 0) AS BIGINT) AS am_a_to_b,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE hour IN (8,9,10) AND from_station > to_station), 0) AS BIGINT) AS am_b_to_a,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE hour IN (17,18,19) AND from_station < to_station), 0) AS BIGINT) AS pm_a_to_b,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE hour IN (17,18,19) AND from_station > to_station), 0) AS BIGINT) AS pm_b_to_a
  FROM od WHERE from_station <> to_station GROUP BY ALL
),
b AS (
  SELECT *,
    CASE WHEN am_a_to_b + am_b_to_a <> 0
      THEN CAST(am_a_to_b - am_b_to_a AS DOUBLE) / CAST(am_a_to_b + am_b_to_a AS DOUBLE) END AS am_bias,
    CASE WHEN pm_a_to_b + pm_b_to_a <> 0
      THEN CAST(pm_a_to_b - pm_b_to_a AS DOUBLE) / CAST(pm_a_to_b + pm_b_to_a AS DOUBLE) END AS pm_bias
  FROM p
)
SELECT *, am_bias - pm_bias AS shift FROM b"""
