"""Move vehicles between stations from hour to hour, so that every hour's fleet plan is met with the fewest kilometres.

Each hour is a transport problem of its own and runs as one group. Only stations that lose or gain vehicles take part, so a
group holds at most as many of either as the fleet has vehicles, however large the feed is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.operators.planning import EARTH_KM

MOVES_SCHEMA = "day_type string, hour int, from_station string, to_station string, vehicles bigint, km double"


def planned_gains(plan: DataFrame) -> DataFrame:
    """Vehicles that each station gains (or loses, below 0) after each hour from 0 to 22: ``day_type, hour, station, gain``.

    A station without a plan row has none. An hour counts only if it and the next one have vehicles somewhere.
    """
    now = F.struct("hour", F.col("vehicles").alias("now"), F.lit(0).cast("bigint").alias("next"))
    before = F.struct((F.col("hour") - 1).alias("hour"), F.lit(0).cast("bigint").alias("now"), F.col("vehicles").alias("next"))
    rows = plan.select("day_type", "station", F.explode(F.array(now, before)).alias("x")).select("day_type", "station", "x.*")
    rows = rows.where(F.col("hour").between(0, 22))
    moving = rows.groupBy("day_type", "hour").agg(F.sum("now").alias("now"), F.sum("next").alias("next"))
    moving = moving.where("now > 0 and next > 0").select("day_type", "hour")
    gains = rows.groupBy("day_type", "hour", "station").agg((F.sum("next") - F.sum("now")).alias("gain")).where("gain <> 0")
    return gains.join(moving, ["day_type", "hour"], "left_semi")


def distances(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """Great-circle kilometres from each first place to each second one; radians."""
    half = np.sin((to_lat - lat[:, None]) / 2) ** 2
    half += np.cos(lat)[:, None] * np.cos(to_lat) * np.sin((to_lon - lon[:, None]) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))


def cheapest_flows(km: np.ndarray, spare: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many vehicles to send from each row to each column, at the least total distance. Both sides have equal sums.

    Each row's vehicles take the shortest way to a column that still wants some, which may redirect vehicles sent earlier.
    Prices of rows and columns keep all ways at 0 or more, so the nearest column is found by going outwards.
    """
    spare, wanted = spare.copy(), wanted.copy()
    flows = np.zeros(km.shape, np.int64)
    row_price, column_price = np.zeros(len(spare)), np.zeros(len(wanted))
    for first in range(len(spare)):
        while spare[first]:
            far = km[first] - row_price[first] - column_price
            came_from = np.full(len(wanted), first)
            is_open, reached, over = np.ones(len(wanted), bool), {first: 0.0}, {}
            while True:
                column = int(np.argmin(np.where(is_open, far, np.inf)))
                is_open[column] = False
                if wanted[column]:
                    break
                for row in np.flatnonzero(flows[:, column]).tolist():
                    if row not in reached:
                        reached[row], over[row] = far[column], column
                        further = far[column] + km[row] - row_price[row] - column_price
                        nearer = is_open & (further < far)
                        far[nearer], came_from[nearer] = further[nearer], row
            end = far[column]
            column_price[~is_open] += far[~is_open] - end
            for row, way in reached.items():
                row_price[row] += end - way
            steps, at, n = [], column, min(spare[first], wanted[column])
            while (row := int(came_from[at])) != first:
                steps += [(row, at, 1), (row, over[row], -1)]
                n, at = min(n, flows[row, over[row]]), over[row]
            for row, to, sign in [*steps, (first, at, 1)]:
                flows[row, to] += sign * n
            spare[first] -= n
            wanted[column] -= n
    return flows


def _hour_moves(key: tuple, gains: pd.DataFrame) -> pd.DataFrame:
    gains = gains.sort_values("station")
    give, take = gains[gains.gain < 0], gains[gains.gain > 0]
    km = distances(*(side[c].to_numpy() for side in (give, take) for c in ("lat", "lon")))
    flows = cheapest_flows(km, -give.gain.to_numpy(), take.gain.to_numpy())
    rows, columns = np.nonzero(flows)
    ends = {"from_station": give.station.to_numpy()[rows], "to_station": take.station.to_numpy()[columns]}
    return pd.DataFrame({"day_type": key[0], "hour": key[1]} | ends | {"vehicles": flows[rows, columns], "km": km[rows, columns]})


def vehicle_moves(plan: DataFrame, places: DataFrame) -> DataFrame:
    """The moves after each hour of ``plan`` (from ``fleet_plan``), whose stations all have a place in ``places``."""
    gains = planned_gains(plan).join(places.select("station", "lat", "lon"), "station")
    return gains.groupBy("day_type", "hour").applyInPandas(_hour_moves, MOVES_SCHEMA)
