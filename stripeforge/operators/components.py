"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a``, ``b``); the component is its smallest id.

    Each round hangs the neighbours of every id under the smallest id nearby, first those
    above it, then those below it, until nothing changes. Chains halve with each
    round. Rounds are written to the shared job folder, so a lost executor costs a
    re-read. The driver sees two numbers per round.
    """
    edges = _written(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")))
    state = _state(edges)
    while True:
        both = edges.union(edges.select("low", "id"))
        least = both.groupBy("id").agg(F.min("low").alias("least")).select("id", F.least("id", "least").alias("least"))
        upper = both.where("low > id").join(least, "id").select(F.col("low").alias("id"), F.col("least").alias("low"))
        upper = upper.distinct()
        lowest = upper.groupBy("id").agg(F.min("low").alias("least"))
        lower = upper.join(lowest, "id").where("low <> least").select(F.col("low").alias("id"), "least")
        edges = _written(lower.union(lowest))
        last, state = state, _state(edges)
        if state == last:
            return edges.select("id", F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())


def _written(edges: DataFrame) -> DataFrame:
    return materialize(edges.toDF("id", "low").distinct(), "components")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "low"))).first())
