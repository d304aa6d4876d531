"""Approximate metrics for histories too long to aggregate exactly, with bounded memory.

Medians and quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) and
partner counts use HyperLogLog++ (``approx_count_distinct``); both merge partial summaries
map-side, so a station's buffer stays small however many cells it has.

The busiest corridors come from a summary of fixed size: riders per bucket of corridors. Summaries of several feeds or days
merge by addition. A corridor never carries more riders than its bucket, so only corridors of heavy buckets need exact totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.operators.ranking import with_position
from metrolens.session import saved

QUANTILE_ACCURACY = 10000
PARTNER_RSD = 0.01
BUCKETS = 1 << 16



def approx_hourly_median(activity: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median activity per (station, day type, hour); one of the group's values."""
    return activity.groupBy("station", "day_type", "hour").agg(
        F.percentile_approx("total_r", 0.5, accuracy).cast("double").alias("median_r")
    )


def approx_activity_quantiles(activity: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each station's hourly cells."""
    q = F.percentile_approx("total_r", [0.5, 0.9, 0.99], accuracy)
    return activity.groupBy("station").agg(q.alias("q")).select(
        "station",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_active_partners(od: DataFrame, rsd: float = PARTNER_RSD) -> DataFrame:
    """Approximate number of distinct other stations each station exchanges riders with."""
    ends = od.select(
        F.explode(F.array_distinct(F.array("from_station", "to_station"))).alias("station"),
        "from_station",
        "to_station",
    )
    other = F.when(F.col("station") == F.col("from_station"), F.col("to_station")).otherwise(F.col("from_station"))
    partner = F.when(other != F.col("station"), other)
    return ends.groupBy("station").agg(F.approx_count_distinct(partner, rsd).alias("partners"))


def corridor_buckets(od: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Riders per bucket of directed corridors. Sums of the same bucket can be added up."""
    return od.groupBy(_bucket(buckets).alias("bucket")).agg(F.sum("ridership").alias("riders"))


def _order() -> list[Column]:
    return [F.desc("estimate"), F.asc("from_station"), F.asc("to_station")]


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("from_station", "to_station"), F.lit(buckets)).cast("int")


def _heaviest(od: DataFrame, k: int) -> DataFrame:
    totals = od.groupBy("from_station", "to_station").agg(F.sum("ridership").alias("estimate"))
    return totals.orderBy(*_order()).limit(k)


def approx_top_corridors(od: DataFrame, k: int = 10, buckets: int = BUCKETS) -> DataFrame:
    """The k heaviest directed corridors, without totals of all the others.

    The first pass sums the buckets. The second totals the corridors of the heaviest few, whose k-th total is a lower bound.
    Only if other buckets reach it, as on a feed without heavy corridors, are their corridors totalled as well.
    """
    sums = saved(corridor_buckets(od, buckets))
    first = [row.bucket for row in sums.orderBy(F.desc("riders"), "bucket").limit(4 * k).collect()]
    found = saved(_heaviest(od.where(_bucket(buckets).isin(first)), k))
    least = found.agg(F.when(F.count("*") == k, F.min("estimate")).otherwise(0)).first()[0]
    rest = sums.where((F.col("riders") >= least) & ~F.col("bucket").isin(first)).select("bucket")
    if not rest.isEmpty():
        others = od.withColumn("bucket", _bucket(buckets)).join(rest, "bucket", "left_semi")
        found = found.unionByName(_heaviest(others, k)).orderBy(*_order()).limit(k)
    return with_position(found, _order())
