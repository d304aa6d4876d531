"""Network-wide station measures: connected parts, flow rank and changes of line.

All are iterative Spark jobs over edge DataFrames. Each round is a few joins and grouped
aggregates; the edge and score tables are checkpointed to the shared checkpoint folder every
round so the lineage (and the plan) stays short however many rounds run.

Components use the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which finish in O(log^2 n)
rounds without ever collecting a neighbourhood into one group. Flow rank is PageRank by
power iteration, with the score of stations without outgoing flow spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.operators.ranking import with_position
from metrolens.session import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component (smallest member name) and component size of every node.

    ``nodes`` has a ``station`` column; ``links`` has ``u`` and ``v`` (direction ignored,
    self links ignored). A node without links is its own component of size 1.
    """
    edges = (
        links.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(edges)).checkpoint()
        changed = nxt.exceptAll(edges).limit(1).count() + edges.exceptAll(nxt).limit(1).count()
        edges = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    parent = edges.groupBy(F.col("u").alias("station")).agg(F.min("v").alias("root"))
    labelled = (
        nodes.select("station")
        .distinct()
        .join(parent, "station", "left")
        .select("station", F.least(F.col("station"), F.coalesce(F.col("root"), F.col("station"))).alias("component"))
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("station", "component", "size")


def flow_rank(
    nodes: DataFrame,
    weights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_rounds: int = 500,
    check_every: int = 3,
) -> DataFrame:
    """PageRank of every node over weighted directed edges ``src``, ``dst``, ``w``.

    r(b) = (1 - d) / N + d * (sum_a r(a) * w(a, b) / W(a) + D / N), where W(a) is a's
    outgoing weight and D the score held by nodes without outgoing weight. Every
    ``check_every`` rounds the scores are checkpointed and the rounds stop once the largest
    change of a score in one round falls below ``tolerance`` times the smallest score.
    """
    stations = nodes.select("station").distinct().checkpoint()
    n = stations.count()
    if n == 0:
        return stations.select("station", F.lit(0.0).alias("rank"), F.lit(0).alias("position"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    moves = (
        weights.join(out_weight, "src")
        .select("src", "dst", (F.col("w").cast("double") / F.col("out_w").cast("double")).alias("p"))
        .checkpoint()
    )
    sinks = stations.join(out_weight.withColumnRenamed("src", "station"), "station", "left_anti").checkpoint()
    ranks = stations.select("station", F.lit(1.0 / n).alias("rank")).checkpoint()
    for done in range(1, max_rounds + 1):
        flow = (
            moves.join(ranks.withColumnRenamed("station", "src"), "src")
            .groupBy(F.col("dst").alias("station"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        dangling = sinks.join(ranks, "station").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        nxt = stations.join(flow, "station", "left").select(
            "station",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + dangling / F.lit(float(n)))
            ).alias("rank"),
        )
        if done % check_every:
            ranks = nxt
            continue
        # Every few rounds: cut the lineage and test convergence on the last step.
        nxt = nxt.checkpoint()
        change = (
            nxt.join(ranks.withColumnRenamed("rank", "before"), "station")
            .agg(F.max(F.abs(F.col("rank") - F.col("before"))), F.min("rank"))
            .first()
        )
        ranks = nxt
        if change[0] <= tolerance * change[1]:
            break
    else:
        raise RuntimeError(f"flow ranks still change after {max_rounds} rounds")
    # Scores that differ only by floating-point noise count as ties, broken by name.
    ranked = with_position(ranks.withColumn("_key", F.round("rank", 14)), [F.desc("_key"), F.asc("station")])
    return ranked.drop("_key")


def line_changes(stops: DataFrame) -> DataFrame:
    """The fewest changes to get from each ``line`` to each ``other`` line that can be reached; ``stops`` has ``station, line``.

    A search in breadth from all lines at once: each round adds the lines that meet one reached in the round before.
    """
    stops = saved(stops.distinct())
    meets = stops.join(stops.withColumnRenamed("line", "next"), "station").select("line", "next").distinct()
    meets = saved(meets.where("line <> next").withColumnRenamed("line", "other"))
    found = saved(stops.select("line", F.col("line").alias("other"), F.lit(0).alias("changes")).distinct())
    latest = found
    while not latest.isEmpty():
        further = latest.join(meets, "other").select("line", F.col("next").alias("other"), (F.col("changes") + 1).alias("changes"))
        latest = saved(further.distinct().join(found, ["line", "other"], "left_anti"))
        found = found.unionByName(latest)
    return found


def shuttle_corridors(corridors: DataFrame, stops: DataFrame) -> DataFrame:
    """Corridors between two stations by the line changes that a direct shuttle would spare their riders.

    ``changes`` is null where a station has no line or no chain of lines joins the two. Only corridors whose stations share no
    line are compared line by line; a hub shares one with most stations.
    """
    served = stops.where("line is not null").distinct()
    lines = served.groupBy("station").agg(F.collect_set("line").alias("lines"))
    pairs = corridors.where("from_station <> to_station").withColumnRenamed("total", "riders")
    for end in ("from", "to"):
        pairs = pairs.join(lines.select(F.col("station").alias(f"{end}_station"), F.col("lines").alias(f"{end}_lines")), f"{end}_station", "left")
    pairs = saved(pairs.withColumn("shared", F.arrays_overlap("from_lines", "to_lines")))
    apart = pairs.where("not shared").select("from_station", "to_station", F.explode("from_lines").alias("line"), "to_lines")
    ways = apart.withColumn("other", F.explode("to_lines")).join(line_changes(served), ["line", "other"])
    fewest = ways.groupBy("from_station", "to_station").agg(F.min("changes").alias("fewest"))
    changes = F.when(F.col("shared"), 0).otherwise(F.col("fewest"))
    out = pairs.join(fewest, ["from_station", "to_station"], "left").withColumn("changes", changes.cast("int"))
    out = out.select("from_station", "to_station", "riders", "changes", (F.col("riders") * F.col("changes")).alias("spared"))
    return with_position(out, [F.desc_nulls_last("spared"), F.asc("from_station"), F.asc("to_station")])
