"""Scale corridor totals until riders who enter and leave at each station agree with the riders counted there.

Each corridor's total gets a factor of its first and one of its last station. The factors are fitted in turns, so that first the
sums by origin match the counts, then those by destination, and so on. Only one factor a station passes between the rounds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.session import saved

TOLERANCE = 1e-7
ROUNDS_A_SAVE = 3
MOST_SAVES = 500

_log = logging.getLogger(__name__)


def _fitted(pairs: DataFrame, factors: DataFrame, counts: DataFrame, end: str, other: str) -> DataFrame:
    """``factor`` of each station at ``end``, so that sums there match, and ``sum`` with the earlier factor taken out."""
    weighed = pairs.join(factors.select(F.col("station").alias(other), "factor"), other)
    sums = weighed.groupBy(F.col(end).alias("station")).agg(F.sum(F.col("total") * F.col("factor")).alias("sum"))
    return sums.join(counts, "station").select("station", "sum", "count", (F.col("count") / F.col("sum")).alias("factor"))


def balanced_corridors(corridors: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Corridors with ``balanced`` beside ``total``, and the sums by destination with the ``difference`` that remains.

    ``counts`` has ``station, count``. Corridors take part if they carried riders and both stations have a count above 0. Sums
    by origin always match. Those by destination match within a ten-millionth, unless the counts contradict each other: then
    fitting ends when the greatest difference stops falling, and a warning reports it.
    """
    counts = saved(counts.where("count > 0"))
    pairs = corridors.where("total > 0")
    for end in ("from_station", "to_station"):
        pairs = pairs.join(counts.select(F.col("station").alias(end)), end, "left_semi")
    pairs = saved(pairs.select("from_station", "to_station", "total"))
    to = pairs.select(F.col("to_station").alias("station")).distinct().withColumn("factor", F.lit(1.0))
    greatest, before = None, None
    for _ in range(MOST_SAVES):
        for _ in range(ROUNDS_A_SAVE):
            start = _fitted(pairs, to, counts, "from_station", "to_station")
            ended, to = to, _fitted(pairs, start, counts, "to_station", "from_station")
        difference = F.col("was") * F.col("sum") - F.col("count")
        to = saved(to.join(ended.select("station", F.col("factor").alias("was")), "station").withColumn("difference", difference))
        greatest = to.agg(F.max(F.abs(F.col("difference") / F.col("count")))).first()[0] or 0.0
        if greatest <= TOLERANCE or (before is not None and greatest > 0.999 * before):
            break
        before = greatest
    if greatest > TOLERANCE:
        _log.warning("counts of arrivals can't all be met; the greatest difference is %.3g of a count", greatest)
    last = to.select("station", F.col("was").alias("factor"))
    start = _fitted(pairs, last, counts, "from_station", "to_station")
    factors = [
        side.select(F.col("station").alias(f"{end}_station"), F.col("factor").alias(f"{end}_factor"))
        for end, side in (("from", start), ("to", last))
    ]
    scaled = pairs.join(factors[0], "from_station").join(factors[1], "to_station")
    balanced = F.col("total") * F.col("from_factor") * F.col("to_factor")
    return scaled.select("from_station", "to_station", "total", balanced.alias("balanced")), to.select("station", "count", "difference")
