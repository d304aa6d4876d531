"""The two raw ridership feeds and the corrections feed: schemas, readers and validation.

Raw feeds are read with an explicit schema whose columns bind by name, never by position.
Validation is a column expression that names the first rule a row breaks, so the clean rows
and the quarantined rows come from the same rule set. Everything here is lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.config import DEFAULT, Config
from metrolens.functions.calendar import date_of_valid_text, day_type, in_window, is_date_text

RAW_OD_SCHEMA = T.StructType(
    [
        T.StructField("service_date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("origin_station", T.StringType()),
        T.StructField("destination_station", T.StringType()),
        T.StructField("ridership", T.DoubleType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RAW_STATION_SCHEMA = T.StructType(
    [
        T.StructField("service_date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("station", T.StringType()),
        T.StructField("ridership", T.DoubleType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

FIXES_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("service_date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("origin_station", T.StringType()),
        T.StructField("destination_station", T.StringType()),
        T.StructField("ridership", T.DoubleType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

CLEAN_OD_COLUMNS = ["date", "hour", "from_station", "to_station", "ridership", "day_type", "source_file", "loaded_at"]
CLEAN_STATION_COLUMNS = ["date", "hour", "station", "ridership", "day_type", "source_file", "loaded_at"]

# Reasons a raw row is rejected, in the order they are tested.
BAD_DATE = "bad_date"
MISSING_HOUR = "missing_hour"
MISSING_STATION = "missing_station"
BAD_RIDERSHIP = "bad_ridership"

OD_FEED = "od_hourly"
STATION_FEED = "station_hourly"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with a fixed schema; Parquet columns are matched by name."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_raw_od(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RAW_OD_SCHEMA)


def read_raw_station(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RAW_STATION_SCHEMA)


def read_fixes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FIXES_SCHEMA)


def read_delimited_feed(spark: SparkSession, path: str, columns: dict[str, str], schema: T.StructType) -> DataFrame:
    """Read semicolon-separated text files with a header into a raw feed schema.

    Every field is read as text, then selected by header name and converted with
    ``try_cast``, so reordered or extra columns cannot shift values. ``columns`` maps raw
    schema columns to header names; unmapped columns are NULL, except ``source_file`` and
    ``loaded_at``, which default to the file's name and modification time. ``NA`` and empty fields
    are missing. Quoted text may hold line breaks, so each file is read by one task; a large feed
    should come as many files.
    """
    text = (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .csv(path)
        .select("*", "_metadata.file_name", "_metadata.file_modification_time")
    )
    out = []
    for field in schema.fields:
        header = columns.get(field.name)
        if header is not None:
            out.append(F.col(f"`{header}`").try_cast(field.dataType).alias(field.name))
        elif field.name == "source_file":
            out.append(F.col("file_name").alias("source_file"))
        elif field.name == "loaded_at":
            out.append(F.col("file_modification_time").cast("timestamp_ntz").alias("loaded_at"))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*out)


# Header names of the dashboard's original semicolon-separated files.
OD_TEXT_HEADERS = {
    "service_date": "Date",
    "hour": "Hour",
    "origin_station": "Origin Station",
    "destination_station": "Destination Station",
    "ridership": "Ridership",
}
STATION_TEXT_HEADERS = {"service_date": "Date", "hour": "Hour", "station": "Station", "ridership": "Ridership"}


def whole_count(r: Column) -> Column:
    """A rider count is valid when present, not negative, whole and within a bigint."""
    return r.isNotNull() & ~F.isnan(r) & (r >= 0) & (r < F.lit(2.0**63)) & ((r % 1) == 0)


def _present(name: Column) -> Column:
    return name.isNotNull() & (name != "")


def od_reject_reason(raw: DataFrame) -> Column:
    """First validation rule an OD row breaks, or NULL for a valid row."""
    return (
        F.when(~is_date_text(raw["service_date"]), F.lit(BAD_DATE))
        .when(raw["hour"].isNull(), F.lit(MISSING_HOUR))
        .when(~(_present(raw["origin_station"]) & _present(raw["destination_station"])), F.lit(MISSING_STATION))
        .when(~whole_count(raw["ridership"]), F.lit(BAD_RIDERSHIP))
    )


def station_reject_reason(raw: DataFrame) -> Column:
    """First validation rule a station row breaks, or NULL. The hour is optional here."""
    return (
        F.when(~is_date_text(raw["service_date"]), F.lit(BAD_DATE))
        .when(~_present(raw["station"]), F.lit(MISSING_STATION))
        .when(~whole_count(raw["ridership"]), F.lit(BAD_RIDERSHIP))
    )


def _typed_od() -> list[Column]:
    """Typed columns of a valid OD row."""
    date = date_of_valid_text(F.col("service_date"))
    stations = [F.col("origin_station").alias("from_station"), F.col("destination_station").alias("to_station")]
    riders = F.col("ridership").cast("bigint").alias("ridership")
    return [date.alias("date"), F.col("hour"), *stations, riders, day_type(date).alias("day_type"), F.col("source_file"), F.col("loaded_at")]


def _typed_station() -> list[Column]:
    """Typed columns of a valid station row."""
    date = date_of_valid_text(F.col("service_date"))
    riders = F.col("ridership").cast("bigint").alias("ridership")
    return [date.alias("date"), F.col("hour"), F.col("station"), riders, day_type(date).alias("day_type"), F.col("source_file"), F.col("loaded_at")]


def clean_od(raw: DataFrame) -> DataFrame:
    """Valid OD rows, typed: one output row per valid raw row, repeats kept, any date."""
    valid = (
        is_date_text(F.col("service_date"))
        & F.col("hour").isNotNull()
        & _present(F.col("origin_station"))
        & _present(F.col("destination_station"))
        & whole_count(F.col("ridership"))
    )
    return raw.where(valid).select(*_typed_od())


def clean_station(raw: DataFrame) -> DataFrame:
    """Valid station rows, typed; a NULL hour is kept."""
    valid = is_date_text(F.col("service_date")) & _present(F.col("station")) & whole_count(F.col("ridership"))
    return raw.where(valid).select(*_typed_station())


def validated(raw: DataFrame, reason: Column, typed: list[Column]) -> DataFrame:
    """Every raw row once: with its typed columns if valid, else with nulls and the delivered row in ``rejected``."""
    rows = raw.withColumn("reject_reason", reason)
    valid = F.col("reject_reason").isNull()
    row, refused = F.when(valid, F.struct(*typed)), F.when(~valid, F.struct(*rows.columns))
    return rows.select(row.alias("row"), refused.alias("rejected")).select("row.*", "rejected")


def validated_od(raw: DataFrame) -> DataFrame:
    return validated(raw, od_reject_reason(raw), _typed_od())


def validated_station(raw: DataFrame) -> DataFrame:
    return validated(raw, station_reject_reason(raw), _typed_station())


def rejected(raw: DataFrame, reason: Column) -> DataFrame:
    """Raw rows that fail validation, as delivered, with the first rule they break."""
    return raw.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def window_rows(clean: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Clean rows whose date lies in the analysis window."""
    return clean.where(in_window(F.col("date"), cfg.start, cfg.end))


def window_text_filter(text: Column, cfg: Config = DEFAULT) -> Column:
    """The analysis window tested on the raw date text; exact for valid date texts.

    Valid texts have a fixed width, so their string order is their date order within each
    separator. Unlike the parsed date, this comparison reaches the Parquet reader, which
    skips row groups whose date texts all lie outside the window, and it spares parsing the
    date of rows outside the window.
    """
    slash_start, slash_end = cfg.start.replace("-", "/"), cfg.end.replace("-", "/")
    return text.between(cfg.start, cfg.end) | text.between(slash_start, slash_end)


def od_rows(spark: SparkSession, od_path: str, cfg: Config = DEFAULT) -> DataFrame:
    """Valid OD rows in the analysis window, straight from a raw feed table."""
    raw = read_raw_od(spark, od_path).where(window_text_filter(F.col("service_date"), cfg))
    return clean_od(raw).drop("source_file", "loaded_at")


def station_rows(spark: SparkSession, station_path: str, cfg: Config = DEFAULT) -> DataFrame:
    """Valid station rows in the analysis window, straight from a raw feed table."""
    raw = read_raw_station(spark, station_path).where(window_text_filter(F.col("service_date"), cfg))
    return clean_station(raw).drop("source_file", "loaded_at")


# DuckDB statements of the same validation rules, used by the tests.
# They expect the raw tables as views named od_hourly, station_hourly and od_fixes.
DUCKDB_DATE_EXPR = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "OR regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
    "THEN CAST(try_strptime(replace({c}, '/', '-'), '%Y-%m-%d') AS DATE) END"
)
DUCKDB_WHOLE_COUNT = "{r} IS NOT NULL AND NOT isnan({r}) AND {r} >= 0 AND {r} = floor({r})"
DUCKDB_DAY_TYPE = "CASE WHEN isodow({d}) >= 6 THEN 'Weekend' ELSE 'Weekday' END"

CLEAN_OD_SQL = f"""
od_parsed AS (
  SELECT *, {DUCKDB_DATE_EXPR.format(c='service_date')} AS date FROM od_hourly
),
od_clean AS (
  SELECT date, hour, origin_station AS from_station, destination_station AS to_station,
         CAST(ridership AS BIGINT) AS ridership, {DUCKDB_DAY_TYPE.format(d='date')} AS day_type,
         source_file, loaded_at
  FROM od_parsed
  WHERE date IS NOT NULL AND hour IS NOT NULL
    AND origin_station IS NOT NULL AND origin_station <> ''
    AND destination_station IS NOT NULL AND destination_station <> ''
    AND {DUCKDB_WHOLE_COUNT.format(r='ridership')}
),
od AS (
  SELECT date, hour, from_station, to_station, ridership, day_type FROM od_clean
  WHERE date BETWEEN DATE '2025-08-01' AND DATE '2025-09-30'
)"""

CLEAN_STATION_SQL = f"""
st_parsed AS (
  SELECT *, {DUCKDB_DATE_EXPR.format(c='service_date')} AS date FROM station_hourly
),
st_clean AS (
  SELECT date, hour, station, CAST(ridership AS BIGINT) AS ridership,
         {DUCKDB_DAY_TYPE.format(d='date')} AS day_type, source_file, loaded_at
  FROM st_parsed
  WHERE date IS NOT NULL AND station IS NOT NULL AND station <> ''
    AND {DUCKDB_WHOLE_COUNT.format(r='ridership')}
),
st AS (
  SELECT date, hour, station, ridership, day_type FROM st_clean
  WHERE date BETWEEN DATE '2025-08-01' AND DATE '2025-09-30'
)"""

INGEST_OD_HOURLY_SQL = f"WITH {CLEAN_OD_SQL}\nSELECT * FROM od_clean"
INGEST_STATION_HOURLY_SQL = f"WITH {CLEAN_STATION_SQL}\nSELECT * FROM st_clean"
