"""Measures for planning fleets, fares and shuttles from origin-destination rows.

Reference tables (fares, stations, holidays) hold one row per station, pair or date. They meet the feed only after its rows
are summed per pair or station, and adaptive execution broadcasts them if their measured size allows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.functions.calendar import WEEKEND, in_window
from metrolens.operators.activity import ACTIVITY_SQL, station_daily_activity
from metrolens.operators.ranking import with_position
from metrolens.session import saved
from metrolens.sources.feeds import CLEAN_OD_SQL, DUCKDB_DAY_TYPE

EARTH_KM = 6371.0


def _total(name: str, rows: Column | None = None) -> Column:
    """Sum of a column over the rows that meet a condition, 0 without any."""
    return F.coalesce(F.sum(name if rows is None else F.when(rows, F.col(name))), F.lit(0))


def corridor_reliability(od: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """How dependably each corridor carries riders in the morning and evening rush.

    Every date of the window counts, with 0 riders where the corridor has no rows. ``typical`` is the median over the dates of
    a day type, and ``dependable`` what at least 90% of them reach. A group holds one sum per date.
    """
    first, last = (datetime.date.fromisoformat(x) for x in (cfg.start, cfg.end))
    days = [first + datetime.timedelta(n) for n in range((last - first).days + 1)]
    weekends = sum(day.isoweekday() > 5 for day in days)
    band = F.when(F.col("hour").isin(*cfg.am_hours), "AM").when(F.col("hour").isin(*cfg.pm_hours), "PM")
    keys = ["from_station", "to_station", "day_type", "band"]
    rush = od.where(F.col("hour").isin(*cfg.peak_hours) & (F.col("from_station") != F.col("to_station")))
    sums = rush.withColumn("band", band).groupBy(*keys, "date").agg(F.sum("ridership").alias("sum"))
    dates = F.when(F.col("day_type") == WEEKEND, weekends).otherwise(len(days) - weekends)
    groups = sums.groupBy(*keys).agg(
        F.count(F.when(F.col("sum") > 0, 1)).alias("active_dates"), F.sort_array(F.collect_list("sum")).alias("seen")
    )
    zeros = F.array_repeat(F.lit(0).cast("bigint"), (dates - F.size("seen")).cast("int"))
    groups = groups.select(*keys, "active_dates", F.concat(zeros, "seen").alias("all"), dates.alias("n"))
    return groups.selectExpr(
        *keys,
        "active_dates",
        "(double(all[(n - 1) div 2]) + double(all[n div 2])) / 2 as typical",
        "all[n - (9 * n + 9) div 10] as dependable",
    )


def fares_in_force(fares: DataFrame) -> DataFrame:
    """Fares with the day they end, ``valid_until`` (null: none yet). Of two with the same first day the later id holds."""
    pair = ["origin_station", "destination_station"]
    last = fares.groupBy(*pair, "valid_from").agg(F.max_by("fare", "fare_id").alias("fare"))
    until = F.lead("valid_from").over(Window.partitionBy(*pair).orderBy("valid_from"))
    return last.withColumn("valid_until", until)


def priced_rides(od: DataFrame, fares: DataFrame) -> DataFrame:
    """Riders per pair and date with the fare in force, null where there is none."""
    rides = od.groupBy("from_station", "to_station", "date").agg(F.sum("ridership").alias("riders"))
    prices = fares_in_force(fares)
    holds = (
        (F.col("from_station") == F.col("origin_station"))
        & (F.col("to_station") == F.col("destination_station"))
        & (F.col("date") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("date") < F.col("valid_until")))
    )
    return rides.join(prices, holds, "left").select("from_station", "to_station", "date", "riders", "fare")


def fare_revenue(rides: DataFrame) -> DataFrame:
    """Stations by the money that riders starting there pay; ``rides`` come from ``priced_rides``."""
    paid = rides.withColumn("paid", F.col("riders") * F.col("fare"))
    sums = paid.groupBy(F.col("from_station").alias("station")).agg(
        F.sum("riders").alias("riders"),
        _total("riders", F.col("fare").isNotNull()).alias("priced_riders"),
        _total("paid").alias("revenue"),
    )
    return with_position(sums, [F.desc("revenue"), F.asc("station")])


def unpriced_pairs(rides: DataFrame) -> DataFrame:
    """Pairs that carried riders on dates without a fare, with how many."""
    missing = rides.where("fare is null and riders > 0")
    return missing.groupBy("from_station", "to_station").agg(F.sum("riders").alias("riders"))


def fleet_plan(arrivals: DataFrame, fleet: int = 1000) -> DataFrame:
    """Share ``fleet`` vehicles over the stations for every hour of a typical day, by the largest remainder.

    ``arrivals`` are destination totals. Medians are multiples of a half, so doubled they are whole and the remainders
    compare exactly. A window holds one row per station.
    """
    demand = arrivals.groupBy("station", "day_type", "hour").agg(F.median("total_r").cast("double").alias("demand"))
    hour = Window.partitionBy("day_type", "hour")
    doubled = demand.withColumn("part", (F.col("demand") * 2).cast("decimal(20,0)"))
    shares = doubled.withColumn("all", F.sum("part").over(hour)).selectExpr(
        "*", f"coalesce(try_divide({fleet} * part - {fleet} * part % all, all), 0) as whole", f"{fleet} * part % nullif(all, 0) as rest"
    )
    shares = shares.withColumn("whole", F.round("whole").cast("bigint"))
    left = F.lit(fleet) - F.sum("whole").over(hour)
    place = F.row_number().over(hour.orderBy(F.desc("rest"), F.asc("station")))
    extra = F.when((F.col("all") > 0) & (F.col("place") <= F.col("left")), 1).otherwise(0)
    shares = shares.withColumn("left", left).withColumn("place", place)
    return shares.select("station", "day_type", "hour", "demand", (F.col("whole") + extra).cast("bigint").alias("vehicles"))


def holiday_effect(activity: DataFrame, holidays: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Each station's activity on every public holiday of the window against its median on that weekday otherwise."""
    dates = holidays.select(F.col("holiday_date").alias("date")).where(in_window(F.col("date"), cfg.start, cfg.end)).distinct()
    daily = saved(station_daily_activity(activity))
    usual = daily.join(dates, "date", "left_anti").groupBy("station", F.weekday("date").alias("weekday"))
    usual = usual.agg(F.median("total").cast("double").alias("usual"))
    all_dates = dates.agg(F.sort_array(F.collect_set("date"))).scalar()  # bounded by the calendar
    grid = daily.select("station").distinct().withColumn("date", F.explode(all_dates)).withColumn("weekday", F.weekday("date"))
    joined = grid.join(daily, ["station", "date"], "left").join(usual, ["station", "weekday"], "left")
    total = F.coalesce("total", F.lit(0)).alias("activity")
    change = F.try_divide(F.coalesce("total", F.lit(0)) - F.col("usual"), "usual")
    return joined.select("station", "date", total, "usual", change.alias("change"))


def station_places(stations: DataFrame) -> DataFrame:
    """One row per station name: ``lat`` and ``lon`` in radians (null: unknown) and its lines over all regions."""
    known = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.col("station_id"))
    return stations.groupBy("station").agg(
        F.radians(F.min_by("latitude", known)).alias("lat"),
        F.radians(F.min_by("longitude", known)).alias("lon"),
        F.array_compact(F.flatten(F.collect_set("lines"))).alias("lines"),
    )


def trip_distance(od: DataFrame, stations: DataFrame) -> DataFrame:
    """How far the riders of each station travel, as great-circle distance, and how many must change lines."""
    pairs = od.groupBy("from_station", "to_station").agg(F.sum("ridership").alias("riders"))
    places = station_places(stations)
    for end in ("from", "to"):
        names = [F.col(name).alias(f"{end}_{name}") for name in ("station", "lat", "lon", "lines")]
        pairs = pairs.join(places.select(*names), f"{end}_station", "left")
    half = F.pow(F.sin((F.col("to_lat") - F.col("from_lat")) / 2), 2)
    half += F.cos("from_lat") * F.cos("to_lat") * F.pow(F.sin((F.col("to_lon") - F.col("from_lon")) / 2), 2)
    km = F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))
    lined = (F.size("from_lines") > 0) & (F.size("to_lines") > 0) & ~F.arrays_overlap("from_lines", "to_lines")
    changes = lined & (F.col("from_station") != F.col("to_station"))
    rides = pairs.withColumn("km", km).withColumn("rider_km", F.col("km") * F.col("riders")).withColumn("changes", changes)
    sums = rides.groupBy(F.col("from_station").alias("station")).agg(
        F.sum("riders").alias("riders"),
        _total("riders", F.col("km").isNotNull()).alias("located_riders"),
        _total("rider_km").cast("double").alias("passenger_km"),
        _total("riders", F.col("changes")).alias("change_riders"),
    )
    average = F.try_divide("passenger_km", "located_riders").alias("avg_km")
    return sums.select("station", "riders", "located_riders", "passenger_km", average, "change_riders")


def delivery_schedule(plan: DataFrame, raw_feeds: list[DataFrame], cfg: Config = DEFAULT) -> DataFrame:
    """The regular file that each region owes per service date of the window, with its rows and when it first came."""
    start, end = F.lit(cfg.start).cast("date"), F.lit(cfg.end).cast("date")
    first, last = F.greatest("first_date", start), F.least(F.coalesce("last_date", end), end)
    owed = plan.where(first <= last).select(F.explode(F.sequence(first, last)).alias("date"), "feed", "region").distinct()
    name = F.concat("feed", F.lit("_"), "region", F.lit("_"), F.date_format("date", "yyyyMMdd"), F.lit("_1.csv"))
    rows = raw_feeds[0].select("source_file", "loaded_at")
    for feed in raw_feeds[1:]:
        rows = rows.unionByName(feed.select("source_file", "loaded_at"))
    files = rows.groupBy("source_file").agg(F.count("*").alias("rows"), F.min("loaded_at").alias("first_loaded_at"))
    joined = owed.withColumn("source_file", name).join(files, "source_file", "left")
    return joined.select(
        "date", "feed", "region", "source_file", F.coalesce("rows", F.lit(0)).alias("rows"), "first_loaded_at"
    )


# Expected results stated as DuckDB SQL over the raw tables, used by the tests.
CORRIDOR_RELIABILITY_SQL = f"""WITH {CLEAN_OD_SQL},
rush AS (
  SELECT *, CASE WHEN hour < 12 THEN 'AM' ELSE 'PM' END AS band FROM od
  WHERE hour IN (8, 9, 10, 17, 18, 19) AND from_station <> to_station
),
days AS (
  SELECT CAST(range AS DATE) AS date, {DUCKDB_DAY_TYPE.format(d='range')} AS day_type
  FROM range(DATE '2025-08-01', DATE '2025-10-01', INTERVAL 1 DAY)
),
sums AS (
  SELECT g.*, d.date, COALESCE(s.n, 0) AS n
  FROM (SELECT DISTINCT from_station, to_station, day_type, band FROM rush) g JOIN days d USING (day_type)
  LEFT JOIN (SELECT from_station, to_station, band, date, SUM(ridership) AS n FROM rush GROUP BY ALL) s
    USING (from_station, to_station, band, date)
)
SELECT from_station, to_station, day_type, band, COUNT(*) FILTER (WHERE n > 0) AS active_dates,
  CAST(median(n) AS DOUBLE) AS typical,
  CAST(list_reverse_sort(list(n))[CAST(ceil(COUNT(*) * 9 / 10) AS INTEGER)] AS BIGINT) AS dependable
FROM sums GROUP BY ALL"""

FARE_REVENUE_SQL = f"""WITH {CLEAN_OD_SQL},
priced AS (
  SELECT o.from_station, o.ridership, (
    SELECT f.fare FROM fares f
    WHERE f.origin_station = o.from_station AND f.destination_station = o.to_station AND f.valid_from <= o.date
    ORDER BY f.valid_from DESC, f.fare_id DESC LIMIT 1) AS fare
  FROM od o
),
sums AS (
  SELECT from_station AS station, CAST(SUM(ridership) AS BIGINT) AS riders,
    CAST(COALESCE(SUM(ridership) FILTER (WHERE fare IS NOT NULL), 0) AS BIGINT) AS priced_riders,
    CAST(COALESCE(SUM(ridership * fare), 0) AS BIGINT) AS revenue
  FROM priced GROUP BY ALL
)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, station) AS INTEGER) AS position FROM sums"""

HOLIDAY_EFFECT_SQL = f"""WITH {ACTIVITY_SQL},
daily AS (SELECT station, date, SUM(total_r) AS total FROM activity GROUP BY ALL),
h AS (SELECT DISTINCT holiday_date AS date FROM holidays WHERE holiday_date BETWEEN DATE '2025-08-01' AND DATE '2025-09-30'),
usual AS (
  SELECT station, isodow(date) AS d, CAST(median(total) AS DOUBLE) AS usual
  FROM daily WHERE date NOT IN (SELECT date FROM h) GROUP BY ALL
)
SELECT s.station, h.date, CAST(COALESCE(t.total, 0) AS BIGINT) AS activity, u.usual,
  CASE WHEN u.usual <> 0 THEN (COALESCE(t.total, 0) - u.usual) / u.usual END AS change
FROM (SELECT DISTINCT station FROM daily) s CROSS JOIN h
LEFT JOIN daily t ON t.station = s.station AND t.date = h.date
LEFT JOIN usual u ON u.station = s.station AND u.d = isodow(h.date)"""

DELIVERY_SCHEDULE_SQL = """WITH owed AS (
  SELECT DISTINCT CAST(d.range AS DATE) AS date, feed, region
  FROM delivery_plan p JOIN range(DATE '2025-08-01', DATE '2025-10-01', INTERVAL 1 DAY) d
    ON d.range >= p.first_date AND (p.last_date IS NULL OR d.range <= p.last_date)
),
files AS (
  SELECT source_file, COUNT(*) AS rows, MIN(loaded_at) AS first_loaded_at
  FROM (SELECT source_file, loaded_at FROM od_hourly UNION ALL SELECT source_file, loaded_at FROM station_hourly)
  GROUP BY ALL
),
named AS (SELECT *, feed || '_' || region || '_' || strftime(date, '%Y%m%d') || '_1.csv' AS source_file FROM owed)
SELECT date, feed, region, source_file, COALESCE(rows, 0) AS rows, first_loaded_at
FROM named LEFT JOIN files USING (source_file)"""
