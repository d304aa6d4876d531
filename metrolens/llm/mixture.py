"""Sample documents so that sources, languages and topics get the shares of words that are wanted for each.

The words of every cell (source, language, topic) are counted. Iterative proportional fitting then weights the cells: the
weighted words are scaled to the wanted share of every source, then of every language, then of every topic, and over again
until all shares are met. The chance of a document is in proportion to the weight of its cell, at a level that keeps the
wanted part of all words. No chance exceeds 1, so shares that the documents can't fill are met as far as possible. A document
stays if a repeatable number in [0, 1) from its id and text is below its chance.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.shards import uniform
from metrolens.llm.tables import read_table
from metrolens.session import shared_dir

MARGINS = ("source", "lang", "topic")
# For each margin the wanted shares by value, or an exponent for the present shares: below 1 it lifts small ones.
TARGETS: dict[str, float | dict[str, float]] = {"source": 0.7, "lang": 0.8, "topic": 0.9}
KEEP = 0.7
TOLERANCE = 1e-4  # of each margin: how far its shares are off, summed over its values
# Fitting ends if the errors fell by less than this part in so many rounds. Nearly empty cells can hold them up for long.
PATIENCE, LEAST_FALL = 10_000, 1e-3

_log = logging.getLogger(__name__)

# Topics in order of precedence, each with strings of which a lower-case text must hold one.
TOPICS = {
    "legal": ("license", "copyright", "warranty"),
    "technical": ("http", "api", "def ", "{"),
    "personal": ("@", "phone", "address"),
}


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The first topic with a string that the text holds, else ``general``."""
    low = F.lower(text)
    found = [F.when(reduce(Column.__or__, [F.contains(low, F.lit(x)) for x in some]), F.lit(t)) for t, some in topics.items()]
    return F.coalesce(*found, F.lit("general"))


def wanted_shares(cells: DataFrame, margin: str, target: float | dict[str, float]) -> DataFrame:
    """Each present value of a margin with its wanted share; values that explicit shares don't name get none."""
    totals = cells.groupBy(margin).agg(F.sum("words").alias("total"))
    if isinstance(target, dict):
        pairs = [F.struct(F.lit(f"={k}").alias("k"), F.lit(float(v)).alias("v")) for k, v in target.items()]
        weight = F.coalesce(F.map_from_entries(F.array(*pairs))[F.col(margin)], F.lit(0.0))
    else:
        weight = F.pow(F.col("total").cast("double"), F.lit(target))
    weights = totals.select(margin, weight.alias("weight"))
    return weights.select(margin, F.try_divide("weight", weights.agg(F.sum("weight")).scalar()).alias("wanted"))


def rake(cells: DataFrame, targets: dict[str, float | dict[str, float]]) -> DataFrame:
    """Add ``weight`` to each cell (margins and ``words``), so that weighted words have the wanted share of each margin.

    The driver fits the weights, as cells are few: one for each combination of values that occurs, however many documents
    there are. Margins can contradict each other where many cells are empty. Rounds then end when the errors have long
    stopped falling, and the remaining error of each margin is logged. The weights meet the last margin exactly and the
    others as far as possible.
    """
    shared_dir(cells.sparkSession)
    cells = cells.checkpoint()
    table = cells.toArrow()
    words = table["words"].to_numpy().astype(float)
    total = words.sum()
    margins = {}
    for margin, target in targets.items():
        shares = {value: share or 0.0 for value, share in wanted_shares(cells, margin, target).collect()}
        values = pc.dictionary_encode(table[margin].combine_chunks())
        margins[margin] = values.indices.to_numpy(), np.array([shares[v] for v in values.dictionary.to_pylist()]) * total
    weight = np.ones(len(words))
    best, since = np.inf, 0
    while total and since < PATIENCE:
        for of, wanted in margins.values():
            sums = np.bincount(of, words * weight, len(wanted))
            weight *= np.divide(wanted, sums, out=np.zeros(len(wanted)), where=sums > 0)[of]
        errors = {m: np.abs(np.bincount(of, words * weight, len(x)) - x).sum() / total for m, (of, x) in margins.items()}
        if max(errors.values(), default=0.0) < TOLERANCE:
            break
        error = sum(errors.values())
        best, since = (error, 0) if error < (1 - LEAST_FALL) * best else (best, since + 1)
    else:
        if total:
            _log.warning("The wanted shares can't all be met; remaining errors: %s", errors)
    return cells.sparkSession.createDataFrame(table.append_column("weight", pa.array(weight)), cells.schema.add("weight", "double"))


def chances(cells: DataFrame, keep: float) -> DataFrame:
    """Add ``share``, the chance of a cell's documents: in proportion to ``weight``, at most 1, keeping ``keep`` of all words."""

    def kept(levels: list[float]) -> list[float]:
        sums = [F.sum(F.col("words") * F.least(F.col("weight") * level, F.lit(1.0))) for level in levels]
        return [x or 0.0 for x in cells.agg(*sums).first()]

    budget = keep * (cells.agg(F.sum("words")).first()[0] or 0)
    low, high = 0.0, float(1 << 30)
    for levels in ([float(1 << i) for i in range(31)], None, None):
        levels = levels or [low + (high - low) * i / 32 for i in range(1, 33)]
        enough = [level for level, words in zip(levels, kept(levels), strict=True) if words >= budget]
        high = min(enough, default=high)
        low = max((level for level in levels if level < high), default=low)
    return cells.select(*MARGINS, F.least(F.col("weight") * high, F.lit(1.0)).alias("share"))


def sample_mixture(
    docs: DataFrame,
    targets: dict[str, float | dict[str, float]] = TARGETS,
    keep: float = KEEP,
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The sampled documents: ``row`` with all their columns, ``words``, ``topic`` and ``share``, the chance they had.

    ``docs`` has ``doc_id, text, lang`` and ``source``. A null language or source is a value of its own. A text without
    words weighs nothing; it stays with the chance of its cell. Rows that repeat id and text stay or go together.
    """
    topic = topic_of(F.col("text")) if topic is None else topic
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    keys = [F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null")).alias(name) for name, value in margins.items()]
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint").alias("words")
    cells = docs.select(*keys, words).groupBy(*MARGINS).agg(F.sum("words").alias("words"))
    shares = chances(rake(cells, targets), keep)
    chance = uniform(F.lit(seed), "doc_id", "text").alias("chance")
    rows = docs.select(F.struct("*").alias("row"), words, chance, *keys).join(shares, list(MARGINS))
    return rows.where("chance < share").select("row", "words", F.substring("topic", 2, 1 << 30).alias("topic"), "share")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled documents with their source, language, topic, words and chance."""
    rows = sample_mixture(read_table(spark, data_dir, "documents"))
    return rows.select("row.doc_id", "row.source", "row.lang", "topic", "words", "share")
