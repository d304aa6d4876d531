"""Typical hourly activity from stored summaries, one for each station, day type, hour and month.

A summary is a KLL sketch: a sample of fixed size from which any quantile can be read. Two of them merge into that of all their
values, so a new month is added to the summary of all earlier ones without their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["station", "day_type", "hour"]
# Ranks stay within about 0.3 % of the exact ones, also after merging. Up to about as many values are kept as they are.
SKETCH_SIZE = 2000


def month_summaries(activity: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Summaries of one month's cells, and of all cells up to its end: ``month_sketch``, ``sketch`` and the number of ``cells``.

    ``earlier`` is the result for the month before, if there is one.
    """
    own = activity.groupBy(*KEYS).agg(F.count("*").alias("cells"), F.kll_sketch_agg_bigint("total_r", F.lit(SKETCH_SIZE)).alias("sketch"))
    own = own.withColumn("month_sketch", F.col("sketch"))
    if earlier is None:
        return own
    both = own.unionByName(earlier.withColumn("month_sketch", F.lit(None).cast("binary")).select(*own.columns))
    return both.groupBy(*KEYS).agg(
        F.sum("cells").alias("cells"),
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
        F.max("month_sketch").alias("month_sketch"),
    )


def typical_activity(summaries: DataFrame) -> DataFrame:
    """The median of all cells up to a month's end and of the month alone, null if it has none."""
    typical, only = (
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.5)).cast("double").alias(name)
        for sketch, name in (("sketch", "typical"), ("month_sketch", "month_only"))
    )
    return summaries.select("month", *KEYS, "cells", typical, only)
