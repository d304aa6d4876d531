"""Network-wide and approximate jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.config import DEFAULT, Config
from metrolens.operators import approx, graph, network
from metrolens.plans import tables
from metrolens.session import saved


def _corridors(spark: SparkSession, data_dir: str, cfg: Config) -> tuple[DataFrame, DataFrame]:
    """Saved corridor totals, and the stations at their ends."""
    corridors = saved(network.od_corridors(tables.od(spark, data_dir, cfg)))
    return corridors, corridors.select(F.explode(F.array("from_station", "to_station")).alias("station")).distinct()


def corridor_components(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Connected parts of the network, linking stations whose corridors carried riders."""
    corridors, nodes = _corridors(spark, data_dir, cfg)
    links = corridors.where("total > 0").select(F.col("from_station").alias("u"), F.col("to_station").alias("v"))
    return graph.connected_components(nodes, links)


def station_flow_rank(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """PageRank of stations over corridor totals between different stations."""
    corridors, nodes = _corridors(spark, data_dir, cfg)
    flows = corridors.where("from_station <> to_station and total > 0")
    weights = flows.select(F.col("from_station").alias("src"), F.col("to_station").alias("dst"), F.col("total").alias("w"))
    return graph.flow_rank(nodes, weights)


def approx_hourly_median(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return approx.approx_hourly_median(tables.activity(spark, data_dir, cfg))


def approx_activity_quantiles(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return approx.approx_activity_quantiles(tables.activity(spark, data_dir, cfg))


def approx_active_partners(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return approx.approx_active_partners(tables.od(spark, data_dir, cfg))


def approx_top_corridors(spark: SparkSession, data_dir: str, k: int = 10, cfg: Config = DEFAULT) -> DataFrame:
    return approx.approx_top_corridors(tables.od(spark, data_dir, cfg), k)
