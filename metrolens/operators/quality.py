"""Feed health checks: rejected rows, duplicates, late deliveries, coverage and feed agreement.

These answer "can today's numbers be trusted?" before anyone reads a scorecard. All are
grouped aggregations or joins of per-key aggregates. Each needs one shuffle per input, except the
search for repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.functions.calendar import date_of_valid_text, day_type, in_window, midnight_after
from metrolens.functions.text import name_key
from metrolens.sources.feeds import (
    CLEAN_OD_SQL,
    CLEAN_STATION_SQL,
    DUCKDB_DATE_EXPR,
    OD_FEED,
    STATION_FEED,
    od_reject_reason,
    station_reject_reason,
)

_OD_CONTENT = ["service_date", "hour", "origin_station", "destination_station", "ridership", "day_type"]


def invalid_row_counts(raw_od: DataFrame, raw_station: DataFrame) -> DataFrame:
    """Rejected raw rows per feed and first failed rule."""
    od = raw_od.select(F.lit(OD_FEED).alias("feed"), od_reject_reason(raw_od).alias("reason"))
    st = raw_station.select(F.lit(STATION_FEED).alias("feed"), station_reject_reason(raw_station).alias("reason"))
    return (
        od.unionByName(st)
        .where(F.col("reason").isNotNull())
        .groupBy("feed", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_od_rows(raw_od: DataFrame) -> DataFrame:
    """Raw OD contents held by two or more rows, with how many rows and files carry them.

    Most contents occur once, so grouping by content at once would keep nearly every whole row in memory. Instead the hashes of
    the contents are counted, and only rows whose hash occurs again are grouped. Different contents with equal hashes stay apart.
    """
    content_hash = F.xxhash64(*_OD_CONTENT)
    hashes = raw_od.groupBy(content_hash.alias("content_hash")).agg(F.count(F.lit(1)).alias("copies"))
    repeated = hashes.where(F.col("copies") >= 2).select("content_hash")
    # A hash join, as a merge join would sort all rows.
    candidates = raw_od.join(repeated.hint("shuffle_hash"), content_hash == F.col("content_hash"), "left_semi")
    return (
        candidates.groupBy(*_OD_CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
        .where(F.col("copies") >= 2)
    )


def late_rows_by_date(clean_od: DataFrame, lag_days: int = 2) -> DataFrame:
    """Rows, late rows and late ridership per service date.

    A row is late when it was loaded at or after midnight starting ``date + lag_days``.
    """
    late = F.col("loaded_at") >= midnight_after(F.col("date"), lag_days)
    return clean_od.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("ridership"))), F.lit(0)).alias("late_ridership"),
    )


# White space removed from both ends of a delivered label before it is compared.
_LABEL_BLANKS = " \t\n\r\f\u000b"


def _label_outcomes(raw: DataFrame, reason, feed: str) -> DataFrame:
    valid = raw.where(reason.isNull()).select(
        day_type(date_of_valid_text(F.col("service_date"))).alias("derived"), "day_type"
    )
    label = F.col("day_type")
    stripped = F.lower(F.trim(label, F.lit(_LABEL_BLANKS)))
    outcome = F.when(label.isNull(), F.lit("missing")).when(stripped != F.lower(F.col("derived")), F.lit("differs"))
    return valid.select(F.lit(feed).alias("feed"), "derived", outcome.alias("outcome"))


def day_type_disagreements(raw_od: DataFrame, raw_station: DataFrame) -> DataFrame:
    """Valid rows whose delivered day-type label is missing or differs from the calendar's."""
    rows = _label_outcomes(raw_od, od_reject_reason(raw_od), OD_FEED).unionByName(
        _label_outcomes(raw_station, station_reject_reason(raw_station), STATION_FEED)
    )
    return (
        rows.where(F.col("outcome").isNotNull())
        .groupBy("feed", "derived", "outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def coverage_grid(clean_od: DataFrame, clean_station: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Row counts and ridership of both feeds for every date of the window and hour 0-23.

    The grid comes from the window settings (days x 24 rows), not from the data, so empty
    slots show up as zeros.
    """
    spark = clean_od.sparkSession
    grid = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(cfg.start).cast("date"), F.lit(cfg.end).cast("date"))).alias("date"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )

    def slots(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.where(in_window(F.col("date"), cfg.start, cfg.end) & F.col("hour").between(0, 23))
            .groupBy("date", "hour")
            .agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum("ridership").alias(f"{prefix}_ridership"))
        )

    out = grid.join(slots(clean_od, "od"), ["date", "hour"], "left").join(
        slots(clean_station, "st"), ["date", "hour"], "left"
    )
    return out.select(
        "date",
        "hour",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("od_rows", "od_ridership", "st_rows", "st_ridership")],
    )


def od_vs_station_reconciliation(od: DataFrame, st: DataFrame) -> DataFrame:
    """Station-feed counts against OD boardings per (station, date), and their difference."""
    boardings = od.groupBy(F.col("from_station").alias("station"), "date").agg(
        F.sum("ridership").alias("od_boardings")
    )
    counts = st.groupBy("station", "date").agg(F.sum("ridership").alias("station_count"))
    both = boardings.join(counts, ["station", "date"], "full").select(
        "station",
        "date",
        F.coalesce(F.col("od_boardings"), F.lit(0)).alias("od_boardings"),
        F.coalesce(F.col("station_count"), F.lit(0)).alias("station_count"),
    )
    return both.withColumn("diff", F.col("station_count") - F.col("od_boardings"))


def station_name_mismatch(od_names: DataFrame, station_names: DataFrame) -> DataFrame:
    """Names found in only one feed, with the smallest name of the other feed that matches it
    after trimming and case folding."""
    a = od_names.select("station").distinct().withColumn("in_a", F.lit(True))
    b = station_names.select("station").distinct().withColumn("in_b", F.lit(True))
    lonely = (
        a.join(b, "station", "full")
        .where(F.col("in_a").isNull() | F.col("in_b").isNull())
        .select("station", F.col("in_a").isNotNull().alias("in_od"))
        .withColumn("key", name_key(F.col("station")))
    )
    candidates = (
        a.select(F.col("station").alias("candidate"), F.lit(True).alias("candidate_in_od"))
        .unionByName(b.select(F.col("station").alias("candidate"), F.lit(False).alias("candidate_in_od")))
        .withColumn("candidate_key", name_key(F.col("candidate")))
    )
    matched = lonely.join(
        candidates,
        (F.col("key") == F.col("candidate_key")) & (F.col("in_od") != F.col("candidate_in_od")),
        "left",
    )
    return matched.groupBy("station", "in_od").agg(F.min("candidate").alias("near_match"))


# Delivered file names: feed, region code, service date (yyyyMMdd) and delivery number, for
# example od_r000_20250729_1.csv (1 regular, 2 late supplement, 3 re-sent copy).
DELIVERY_NAME = r"^[A-Za-z]+_([A-Za-z0-9]+)_([0-9]{8})_([0-9]+)"


def delivery_completeness(raw: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Files received per region and service date of the window, to tell when a day is complete.

    Every region seen in the file names gets a row for every date of the window. A
    (region, date) is complete when its regular delivery arrived; late supplements,
    re-sent copies and files with any other number are counted beside it. Files whose name
    has no region or no date are counted in rows where that is null. Rows are first summed per file, so everything after
    the scan is bounded by the number of files.
    """
    files = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    named = files.select(
        F.regexp_extract("source_file", DELIVERY_NAME, 1).alias("region"),
        F.try_to_date(F.regexp_extract("source_file", DELIVERY_NAME, 2), "yyyyMMdd").alias("date"),
        F.regexp_extract("source_file", DELIVERY_NAME, 3).try_cast("int").alias("delivery"),
        "rows",
        "first_loaded_at",
        "last_loaded_at",
    ).withColumn("region", F.nullif("region", F.lit("")))
    per_day = named.groupBy("region", "date").agg(
        F.count(F.when(F.col("delivery") == 1, F.lit(1))).alias("regular_files"),
        F.count(F.when(F.col("delivery") == 2, F.lit(1))).alias("late_files"),
        F.count(F.when(F.col("delivery") == 3, F.lit(1))).alias("resent_files"),
        F.count(F.when(F.coalesce(~F.col("delivery").between(1, 3), F.lit(True)), F.lit(1))).alias("other_files"),
        F.sum("rows").alias("rows"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    grid = (
        named.where("region is not null")
        .select("region")
        .distinct()
        .withColumn("date", F.explode(F.sequence(F.lit(cfg.start).cast("date"), F.lit(cfg.end).cast("date"))))
    )
    undated = per_day.where("region is null or date is null")
    dated = grid.join(per_day, ["region", "date"], "left")
    out = dated.unionByName(undated).select(
        "region",
        "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("regular_files", "late_files", "resent_files", "other_files", "rows")],
        "first_loaded_at",
        "last_loaded_at",
    )
    return out.withColumn("complete", F.col("regular_files") > 0)


# Expected results stated as DuckDB SQL over the raw feed views, used by the tests.
_DATE = DUCKDB_DATE_EXPR.format(c="service_date")
_BAD_COUNT = "ridership IS NULL OR isnan(ridership) OR ridership < 0 OR ridership <> floor(ridership)"

INVALID_ROW_COUNTS_SQL = f"""WITH r AS (
  SELECT 'od_hourly' AS feed, CASE
    WHEN {_DATE} IS NULL THEN 'bad_date'
    WHEN hour IS NULL THEN 'missing_hour'
    WHEN origin_station IS NULL OR origin_station = '' OR destination_station IS NULL OR destination_station = ''
      THEN 'missing_station'
    WHEN {_BAD_COUNT} THEN 'bad_ridership' END AS reason
  FROM od_hourly
  UNION ALL
  SELECT 'station_hourly', CASE
    WHEN {_DATE} IS NULL THEN 'bad_date'
    WHEN station IS NULL OR station = '' THEN 'missing_station'
    WHEN {_BAD_COUNT} THEN 'bad_ridership' END
  FROM station_hourly
)
SELECT feed, reason, COUNT(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY feed, reason"""

DUPLICATE_OD_ROWS_SQL = """SELECT service_date, hour, origin_station, destination_station, ridership, day_type,
  COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files
FROM od_hourly GROUP BY ALL HAVING COUNT(*) >= 2"""

LATE_ROWS_BY_DATE_SQL = f"""WITH {CLEAN_OD_SQL}
SELECT date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE loaded_at >= CAST(date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
  CAST(COALESCE(SUM(ridership) FILTER (WHERE loaded_at >= CAST(date + INTERVAL 2 DAY AS TIMESTAMP)), 0) AS BIGINT)
    AS late_ridership
FROM od_clean GROUP BY date"""

DAY_TYPE_DISAGREEMENTS_SQL = f"""WITH {CLEAN_OD_SQL}, {CLEAN_STATION_SQL},
od_labels AS (
  SELECT 'od_hourly' AS feed, p.date, p.day_type AS raw FROM od_parsed p
  WHERE p.date IS NOT NULL AND p.hour IS NOT NULL AND p.origin_station IS NOT NULL AND p.origin_station <> ''
    AND p.destination_station IS NOT NULL AND p.destination_station <> ''
    AND p.ridership IS NOT NULL AND NOT isnan(p.ridership) AND p.ridership >= 0 AND p.ridership = floor(p.ridership)
),
st_labels AS (
  SELECT 'station_hourly' AS feed, p.date, p.day_type AS raw FROM st_parsed p
  WHERE p.date IS NOT NULL AND p.station IS NOT NULL AND p.station <> ''
    AND p.ridership IS NOT NULL AND NOT isnan(p.ridership) AND p.ridership >= 0 AND p.ridership = floor(p.ridership)
),
labels AS (
  SELECT feed, CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS derived, raw
  FROM (SELECT * FROM od_labels UNION ALL SELECT * FROM st_labels)
),
outcomes AS (
  SELECT feed, derived, CASE WHEN raw IS NULL THEN 'missing'
    WHEN lower(trim(raw)) <> lower(derived) THEN 'differs' END AS outcome FROM labels
)
SELECT feed, derived, outcome, COUNT(*) AS rows FROM outcomes WHERE outcome IS NOT NULL GROUP BY ALL"""

COVERAGE_GRID_SQL = f"""WITH {CLEAN_OD_SQL}, {CLEAN_STATION_SQL},
grid AS (
  SELECT CAST(d.range AS DATE) AS date, CAST(h.range AS INTEGER) AS hour
  FROM range(DATE '2025-08-01', DATE '2025-10-01', INTERVAL 1 DAY) d CROSS JOIN range(0, 24) h
),
o AS (SELECT date, hour, COUNT(*) AS n, SUM(ridership) AS r FROM od WHERE hour BETWEEN 0 AND 23 GROUP BY ALL),
s AS (SELECT date, hour, COUNT(*) AS n, SUM(ridership) AS r FROM st WHERE hour BETWEEN 0 AND 23 GROUP BY ALL)
SELECT g.date, g.hour, CAST(COALESCE(o.n, 0) AS BIGINT) AS od_rows, CAST(COALESCE(o.r, 0) AS BIGINT) AS od_ridership,
  CAST(COALESCE(s.n, 0) AS BIGINT) AS st_rows, CAST(COALESCE(s.r, 0) AS BIGINT) AS st_ridership
FROM grid g LEFT JOIN o ON g.date = o.date AND g.hour = o.hour LEFT JOIN s ON g.date = s.date AND g.hour = s.hour"""

OD_VS_STATION_RECONCILIATION_SQL = f"""WITH {CLEAN_OD_SQL}, {CLEAN_STATION_SQL},
b AS (SELECT from_station AS station, date, SUM(ridership) AS v FROM od GROUP BY ALL),
c AS (SELECT station, date, SUM(ridership) AS v FROM st GROUP BY ALL)
SELECT COALESCE(b.station, c.station) AS station, COALESCE(b.date, c.date) AS date,
  CAST(COALESCE(b.v, 0) AS BIGINT) AS od_boardings, CAST(COALESCE(c.v, 0) AS BIGINT) AS station_count,
  CAST(COALESCE(c.v, 0) - COALESCE(b.v, 0) AS BIGINT) AS diff
FROM b FULL JOIN c ON b.station = c.station AND b.date = c.date"""

STATION_NAME_MISMATCH_SQL = f"""WITH {CLEAN_OD_SQL}, {CLEAN_STATION_SQL},
a AS (SELECT from_station AS station FROM od UNION SELECT to_station FROM od),
b AS (SELECT DISTINCT station FROM st),
lonely AS (
  SELECT station, TRUE AS in_od FROM a WHERE station NOT IN (SELECT station FROM b)
  UNION ALL SELECT station, FALSE FROM b WHERE station NOT IN (SELECT station FROM a)
)
SELECT l.station, l.in_od, MIN(c.station) AS near_match
FROM lonely l LEFT JOIN (SELECT station, TRUE AS in_od FROM a UNION ALL SELECT station, FALSE FROM b) c
  ON lower(trim(l.station)) = lower(trim(c.station)) AND l.in_od <> c.in_od
GROUP BY l.station, l.in_od"""
