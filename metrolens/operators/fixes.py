"""Corrections to origin-destination counts, merged into the clean facts.

A cell is (date, hour, origin, destination). For every cell with usable corrections the latest
one wins (latest ``issued_at``, then larger ``fix_id``): its count replaces all feed rows of
the cell, and a NULL count withdraws the cell. Cells without corrections keep their feed rows
unchanged. Applying the same corrections twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.calendar import day_type, parse_service_date
from metrolens.sources.feeds import CLEAN_OD_COLUMNS, CLEAN_OD_SQL, DUCKDB_DATE_EXPR, whole_count

CELL = ["date", "hour", "from_station", "to_station"]


def fix_reject_reason(fixes: DataFrame):
    """Why a correction is ignored, or NULL when it is usable."""
    r = F.col("ridership")
    return F.when(parse_service_date(F.col("service_date")).isNull(), F.lit("bad_date")).when(
        r.isNotNull() & ~whole_count(r), F.lit("bad_ridership")
    )


def ignored_fixes(fixes: DataFrame) -> DataFrame:
    """Corrections that cannot be applied, with the reason."""
    return fixes.withColumn("reject_reason", fix_reject_reason(fixes)).where(F.col("reject_reason").isNotNull())


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """The latest usable correction of every corrected cell (one row per cell).

    ``max_by`` keeps one struct per cell inside the aggregation buffer, so a cell corrected
    many times never gathers its corrections in one place.
    """
    usable = fixes.where(fix_reject_reason(fixes).isNull()).select(
        parse_service_date(F.col("service_date")).alias("date"),
        "hour",
        F.col("origin_station").alias("from_station"),
        F.col("destination_station").alias("to_station"),
        F.struct(
            F.col("ridership").cast("bigint").alias("ridership"),
            "fix_id",
            "issued_at",
        ).alias("fix"),
        F.struct("issued_at", "fix_id").alias("rank"),
    )
    winners = usable.groupBy(*CELL).agg(F.max_by("fix", "rank").alias("fix"))
    return winners.select(*CELL, "fix.ridership", "fix.fix_id", "fix.issued_at")


def apply_fixes(facts: DataFrame, winners: DataFrame) -> DataFrame:
    """Clean fact rows with every corrected cell replaced by its winning correction.

    Corrected rows record where they came from: ``source_file`` names the correction and
    ``loaded_at`` is its issue time.
    """
    kept = facts.join(winners.select(*CELL), CELL, "left_anti")
    replaced = winners.where(F.col("ridership").isNotNull()).select(
        *CELL,
        "ridership",
        day_type(F.col("date")).alias("day_type"),
        F.concat(F.lit("od_fixes:"), F.col("fix_id").cast("string")).alias("source_file"),
        F.col("issued_at").alias("loaded_at"),
    )
    return kept.select(*CLEAN_OD_COLUMNS).unionByName(replaced.select(*CLEAN_OD_COLUMNS))


# Expected result stated as DuckDB SQL over the raw feed views, used by the tests.
APPLY_OD_FIXES_SQL = f"""WITH {CLEAN_OD_SQL},
fx AS (
  SELECT {DUCKDB_DATE_EXPR.format(c='service_date')} AS date, hour, origin_station AS from_station,
    destination_station AS to_station, ridership, issued_at, fix_id
  FROM od_fixes
),
usable AS (
  SELECT * FROM fx WHERE date IS NOT NULL
    AND (ridership IS NULL OR (NOT isnan(ridership) AND ridership >= 0 AND ridership = floor(ridership)))
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, hour, from_station, to_station
                               ORDER BY issued_at DESC, fix_id DESC) AS rn
  FROM usable
),
win AS (SELECT * FROM ranked WHERE rn = 1)
SELECT c.date, c.hour, c.from_station, c.to_station, c.ridership, c.day_type FROM od_clean c
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.date = c.date AND w.hour = c.hour
                  AND w.from_station = c.from_station AND w.to_station = c.to_station)
UNION ALL
SELECT date, hour, from_station, to_station, CAST(ridership AS BIGINT),
  CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END
FROM win WHERE ridership IS NOT NULL"""

REFRESH_ACTIVITY_AFTER_FIXES_SQL = f"""WITH {CLEAN_OD_SQL},
fx AS (
  SELECT {DUCKDB_DATE_EXPR.format(c='service_date')} AS date, hour, origin_station AS from_station,
    destination_station AS to_station, ridership, issued_at, fix_id
  FROM od_fixes
),
usable AS (
  SELECT * FROM fx WHERE date IS NOT NULL
    AND (ridership IS NULL OR (NOT isnan(ridership) AND ridership >= 0 AND ridership = floor(ridership)))
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, hour, from_station, to_station
                               ORDER BY issued_at DESC, fix_id DESC) AS rn
  FROM usable
),
win AS (SELECT * FROM ranked WHERE rn = 1),
fixed AS (
  SELECT c.date, c.hour, c.from_station, c.to_station, c.ridership FROM od_clean c
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.date = c.date AND w.hour = c.hour
                    AND w.from_station = c.from_station AND w.to_station = c.to_station)
  UNION ALL
  SELECT date, hour, from_station, to_station, CAST(ridership AS BIGINT) FROM win WHERE ridership IS NOT NULL
),
fixed_window AS (SELECT * FROM fixed WHERE date BETWEEN DATE '2025-08-01' AND DATE '2025-09-30')
SELECT station, CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type, hour, date,
  CAST(SUM(ridership) AS BIGINT) AS total_r
FROM (SELECT from_station AS station, date, hour, ridership FROM fixed_window
      UNION ALL SELECT to_station, date, hour, ridership FROM fixed_window)
GROUP BY station, date, hour"""
