"""One name and identifier per station in both feeds, whatever spelling they were delivered with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.text import name_key
from metrolens.sources.feeds import OD_FEED, STATION_FEED

COLUMNS = ["feed", "date", "hour", "from_id", "from_station", "to_id", "to_station", "ridership"]


def both_feeds(od: DataFrame, st: DataFrame) -> DataFrame:
    """Clean rows of both feeds in one table; a row of the station feed has only ``from_station``."""
    rides = od.select(F.lit(OD_FEED).alias("feed"), "date", "hour", "from_station", "to_station", "ridership")
    none = F.lit(None).cast("string").alias("to_station")
    counts = st.select(
        F.lit(STATION_FEED).alias("feed"), "date", "hour", F.col("station").alias("from_station"), none, "ridership"
    )
    return rides.unionByName(counts)


def station_matches(feeds: DataFrame, stations: DataFrame) -> DataFrame:
    """Each delivered ``name`` with its ``station_id`` and ``station``; without a match null and the name itself.

    A station of exactly that name comes first, then one that is equal but for outer white space and case; of several the
    smallest id.
    """
    names = feeds.select(F.explode(F.array("from_station", "to_station")).alias("name")).where("name is not null").distinct()
    exact = stations.groupBy(F.col("station").alias("name")).agg(F.min("station_id").alias("exact_id"))
    alike = stations.groupBy(name_key(F.col("station")).alias("key")).agg(F.min(F.struct("station_id", "station")).alias("alike"))
    found = names.withColumn("key", name_key(F.col("name"))).join(exact, "name", "left").join(alike, "key", "left")
    return found.select(
        "name",
        F.coalesce("exact_id", "alike.station_id").alias("station_id"),
        F.when(F.col("exact_id").isNull(), F.col("alike.station")).otherwise(F.col("name")).alias("matched"),
    ).select("name", "station_id", F.coalesce("matched", "name").alias("station"))


def conform(feeds: DataFrame, matches: DataFrame) -> DataFrame:
    """Every row of both feeds with the matched names and ids at both ends."""
    for end in ("from", "to"):
        own = matches.select(
            F.col("name").alias(f"{end}_station"), F.col("station_id").alias(f"{end}_id"), F.col("station").alias(f"{end}_name")
        )
        feeds = feeds.join(own, f"{end}_station", "left").drop(f"{end}_station").withColumnRenamed(f"{end}_name", f"{end}_station")
    return feeds.select(*COLUMNS)
