"""Stored tables survive a write that stops half way, and the next run completes them."""

import datetime
import tempfile
import time
from pathlib import Path

import pandas as pd
import pytest

from metrolens.plans import corrections
from metrolens.sources import sinks
from metrolens.streaming import streams


def table(spark, rows):
    return spark.createDataFrame(rows, streams.CORRIDORS_SCHEMA)


def stored(spark, path):
    rows = streams.read_totals(spark, path, streams.CORRIDORS_SCHEMA, streams.CORRIDOR_KEYS).collect()
    return sorted(map(tuple, rows))


def test_failed_batch_keeps_earlier_totals_and_can_be_replayed(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="totals-") + "/corridors"
    sink = streams.upsert_sink(path, streams.CORRIDOR_KEYS)
    sink(table(spark, [("a", "b", 1), ("a", "c", 5)]), 0)

    def fail(df, to):
        raise OSError("the disk is gone")

    for batch in (1, streams.SNAPSHOT_EVERY):
        before = stored(spark, path)
        with monkeypatch.context() as broken:
            broken.setattr(streams, "write_table", fail)
            with pytest.raises(OSError):
                sink(table(spark, [("a", "b", batch + 1)]), batch)
        assert stored(spark, path) == before
        for _ in range(2):  # a batch may also be replayed after it was written
            sink(table(spark, [("a", "b", batch + 1)]), batch)
            assert stored(spark, path) == [("a", "b", batch + 1), ("a", "c", 5)]


def test_interrupted_swap_of_dates_is_finished_by_the_next_run(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="swap-") + "/facts"
    first, second = datetime.date(2025, 8, 1), datetime.date(2025, 8, 2)
    kinds = "station string, date date"
    sinks.write_table(spark.createDataFrame([("old", first), ("kept", second)], kinds), path, ["date"])

    def stop(df, to, by):
        sinks.write_table(df.limit(0).drop("date"), f"{to}/date=2025-08-01")  # the old rows are gone already
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(corrections, "replace_partitions", stop)
        with pytest.raises(OSError):
            corrections._swap_dates(spark, spark.createDataFrame([("new", first)], kinds), [first], path)
    corrections._finish_swap(spark, path)
    assert sorted(r.station for r in sinks.read_table(spark, path).collect()) == ["kept", "new"]


def test_counts_up_to_the_bigint_limit_are_valid(spark):
    from pyspark.sql import functions as F

    from metrolens.sources.feeds import whole_count

    rows = spark.createDataFrame([(9.1e18,), (2.0**63,), (float("inf"),), (1.5,)], "r double")
    assert [r[0] for r in rows.select(whole_count(F.col("r"))).collect()] == [True, False, False, False]


def test_partitions_are_written_while_rows_still_arrive(spark):
    """A task that first sorted its rows by partition would hold all of them before it writes any."""
    for write in (sinks.write_table, sinks.replace_partitions):
        path = tempfile.mkdtemp(prefix="side-by-side-") + "/facts"

        def rows(batches, path=path):
            for _ in batches:
                for _ in range(2):  # the end of a batch is sent with the next one
                    yield pd.DataFrame({"text": ["x" * 1000] * 5000, "day": [1, 2] * 2500})
                end = time.time() + 20
                while not (begun := any(Path(path).rglob("day=*"))) and time.time() < end:
                    time.sleep(0.1)
                yield pd.DataFrame({"text": ["begun" if begun else "waiting"], "day": [1]})

        write(spark.range(1).coalesce(1).mapInPandas(rows, "text string, day int"), path, ["day"])
        stored = sinks.read_table(spark, path)
        assert stored.count() == 10_001 and stored.where("text = 'begun'").count() == 1
