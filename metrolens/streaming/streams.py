"""Structured Streaming jobs that keep activity, trends, corridors and hotspots current.

Deliveries land as Parquet files in a landing folder; each job reads it with the raw feed
schema, validates rows exactly like the batch ingest, and keeps a stateful aggregate with no
watermark, so a row arriving weeks after its service date still counts. In update mode each
micro-batch emits the new absolute totals of the keys it touched, and ``foreachBatch``
adds them to a stored log, of which the latest total of each key counts. Because the
values are totals rather than increments, a micro-batch replayed after a failure
writes the same values again: together with the checkpoint (source offsets and state), a
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.config import DEFAULT, Config
from metrolens.operators.activity import station_activity
from metrolens.operators.network import od_corridors, station_trend
from metrolens.operators.scores import pickup_hotspots
from metrolens.session import saved
from metrolens.sources.feeds import CLEAN_OD_SQL, RAW_OD_SCHEMA, RAW_STATION_SCHEMA, clean_od, clean_station, window_rows
from metrolens.sources.sinks import (
    read_table,
    table_exists,
    write_table,
)


ACTIVITY_SCHEMA = "station string, day_type string, hour int, date date, total_r bigint"
HOTSPOTS_SCHEMA = "station string, peak_load double, weekend_load double, position int"
CORRIDORS_SCHEMA = "from_station string, to_station string, total bigint"
TREND_SCHEMA = "station string, date date, total bigint"
ACTIVITY_KEYS = ["station", "date", "hour"]
CORRIDOR_KEYS = ["from_station", "to_station"]
TREND_KEYS = ["station", "date"]


SNAPSHOT_EVERY = 16


def latest_totals(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key the row of its latest micro-batch."""
    values = [c for c in log.columns if c not in (*keys, "batch")]
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("last"))
    return newest.select(*keys, *(F.col(f"last.{c}").alias(c) for c in values))


def _since_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The log from its last snapshot on, of batches earlier than ``before``; None if there are none."""
    if not table_exists(spark, path):
        return None
    log = read_table(spark, path)
    if before is not None:
        log = log.where(F.col("batch") < before)
    newest = log.agg(F.max("batch")).first()[0]
    return None if newest is None else log.where(F.col("batch") >= newest // SNAPSHOT_EVERY * SNAPSHOT_EVERY)


def read_totals(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The stored totals, or an empty table with its schema when nothing has arrived yet."""
    log = _since_snapshot(spark, path)
    columns = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([], schema) if log is None else latest_totals(log, keys).select(*columns)


def read_landing(spark: SparkSession, landing_dir: str, schema, files_per_trigger: int) -> DataFrame:
    """Stream the delivery files of a landing folder, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "1000000d")  # late deliveries count, however old
        .parquet(landing_dir)
    )


def upsert_sink(path: str, keys: list[str], then: Callable[[SparkSession, int], None] | None = None):
    """A ``foreachBatch`` function that logs absolute totals in the table at ``path``.

    Each micro-batch writes a folder of its own and never touches another, so a write that fails loses nothing: the
    replayed batch writes its folder again. Every ``SNAPSHOT_EVERY``-th batch holds the totals of all keys, so readers
    need no older ones.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = batch
        earlier = _since_snapshot(spark, path, batch_id) if batch_id % SNAPSHOT_EVERY == 0 else None
        if earlier is not None:
            updates = batch.withColumn("batch", F.lit(batch_id))
            totals = latest_totals(earlier.select(*updates.columns).unionByName(updates), keys)
        write_table(totals, f"{path}/batch={batch_id}")
        if then is not None:
            then(spark, batch_id)

    return sink


def run_updates(
    updates: DataFrame, sink, checkpoint_dir: str, continuous_seconds: int | None = None
) -> StreamingQuery:
    """Run an update-mode streaming aggregate into ``sink``.

    Without ``continuous_seconds`` it processes everything available and returns when done
    (a scheduled catch-up run); otherwise it keeps running with that trigger interval.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
    )
    if continuous_seconds is not None:
        return writer.trigger(processingTime=f"{continuous_seconds} seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def od_activity_updates(spark: SparkSession, landing_dir: str, files_per_trigger: int, cfg: Config) -> DataFrame:
    raw = read_landing(spark, landing_dir, RAW_OD_SCHEMA, files_per_trigger)
    od = window_rows(clean_od(raw), cfg).drop("source_file", "loaded_at")
    return station_activity(od)


def stream_station_activity(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int = 16, cfg: Config = DEFAULT
) -> DataFrame:
    """Keep station activity current from streamed OD deliveries; return the stored table."""
    store = f"{out_dir}/station_activity"
    updates = od_activity_updates(spark, landing_dir, files_per_trigger, cfg)
    run_updates(updates, upsert_sink(store, ACTIVITY_KEYS), f"{out_dir}/_checkpoint")
    return read_totals(spark, store, ACTIVITY_SCHEMA, ACTIVITY_KEYS)


def stream_pickup_hotspots(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int = 16, cfg: Config = DEFAULT
) -> DataFrame:
    """Keep activity and the hotspot ranking current from streamed OD deliveries.

    After each micro-batch the ranking is rebuilt from the stored activity, which is one
    row per station, date and hour (far smaller than the feed), and replaces the last one.
    """
    store, ranking = f"{out_dir}/station_activity", f"{out_dir}/pickup_hotspots"

    def rank(spark: SparkSession, batch_id: int) -> None:
        activity = read_totals(spark, store, ACTIVITY_SCHEMA, ACTIVITY_KEYS)
        write_table(pickup_hotspots(activity, cfg), f"{ranking}/batch={batch_id}")

    updates = od_activity_updates(spark, landing_dir, files_per_trigger, cfg)
    run_updates(updates, upsert_sink(store, ACTIVITY_KEYS, rank), f"{out_dir}/_checkpoint")
    if not table_exists(spark, ranking):
        return spark.createDataFrame([], HOTSPOTS_SCHEMA)
    rankings = read_table(spark, ranking)
    newest = rankings.agg(F.max("batch")).first()[0]
    return rankings.where(F.col("batch") == F.lit(newest)).drop("batch")


def stream_od_corridors(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int = 16, cfg: Config = DEFAULT
) -> DataFrame:
    """Keep directed corridor totals current from streamed OD deliveries."""
    store = f"{out_dir}/od_corridors"
    raw = read_landing(spark, landing_dir, RAW_OD_SCHEMA, files_per_trigger)
    updates = od_corridors(window_rows(clean_od(raw), cfg))
    run_updates(updates, upsert_sink(store, CORRIDOR_KEYS), f"{out_dir}/_checkpoint")
    return read_totals(spark, store, CORRIDORS_SCHEMA, CORRIDOR_KEYS)


def stream_station_trend(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int = 16, cfg: Config = DEFAULT
) -> DataFrame:
    """Keep daily station totals current from streamed station deliveries; a late row revises
    its day."""
    store = f"{out_dir}/station_trend"
    raw = read_landing(spark, landing_dir, RAW_STATION_SCHEMA, files_per_trigger)
    updates = station_trend(window_rows(clean_station(raw), cfg))
    run_updates(updates, upsert_sink(store, TREND_KEYS), f"{out_dir}/_checkpoint")
    return read_totals(spark, store, TREND_SCHEMA, TREND_KEYS)


def recent_days(riders: DataFrame, days: int = 14) -> DataFrame:
    """The rows of the latest date and the days before it."""
    return riders.where(F.col("date") > F.date_sub(riders.agg(F.max("date")).scalar(), days))


def stream_week_shift(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int = 16, cfg: Config = DEFAULT
) -> DataFrame:
    """Keep each station's riders per hour of day for the latest seven days beside the week before.

    The state is a small table of riders per station, date and hour. Each micro-batch adds its rows to the state that the batch
    before left, drops dates that have left the 14 days, and writes the result over the state of the batch before that. So the
    table stops growing, and a batch replayed after a failure starts from the same state again.
    """
    states = [f"{out_dir}/state/{name}" for name in ("even", "odd")]

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            batch = batch.unionByName(read_table(spark, states[(batch_id - 1) % 2]).drop("batch"))
        sums = saved(batch.groupBy("station", "date", "hour").agg(F.sum("riders").alias("riders")))
        write_table(recent_days(sums).withColumn("batch", F.lit(batch_id)), states[batch_id % 2])

    raw = read_landing(spark, landing_dir, RAW_OD_SCHEMA, files_per_trigger)
    rows = window_rows(clean_od(raw), cfg)
    riders = rows.select(F.explode(F.array("from_station", "to_station")).alias("station"), "date", "hour", F.col("ridership").alias("riders"))
    run_updates(riders, add, f"{out_dir}/_checkpoint")
    stored = [read_table(spark, state) for state in states if table_exists(spark, state)]
    if not stored:
        return spark.createDataFrame([], "station string, hour int, this_week bigint, last_week bigint")
    both = stored[0] if len(stored) == 1 else stored[0].unionByName(stored[1])
    state = both.where(F.col("batch") == both.agg(F.max("batch")).scalar())
    newest = F.col("date") > F.date_sub(state.agg(F.max("date")).scalar(), 7)
    weeks = [F.coalesce(F.sum(F.when(when, F.col("riders"))), F.lit(0)).alias(name) for when, name in ((newest, "this_week"), (~newest, "last_week"))]
    return state.groupBy("station", "hour").agg(*weeks)


# Expected result stated as DuckDB SQL over the raw tables, used by the tests.
WEEK_SHIFT_SQL = f"""WITH {CLEAN_OD_SQL},
ends AS (SELECT from_station AS station, date, hour, ridership FROM od UNION ALL SELECT to_station, date, hour, ridership FROM od),
aged AS (SELECT *, (SELECT MAX(date) FROM od) - date AS age FROM ends)
SELECT station, hour, CAST(COALESCE(SUM(ridership) FILTER (WHERE age < 7), 0) AS BIGINT) AS this_week,
  CAST(COALESCE(SUM(ridership) FILTER (WHERE age >= 7), 0) AS BIGINT) AS last_week
FROM aged WHERE age < 14 GROUP BY station, hour"""
