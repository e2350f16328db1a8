"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewise.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node ``root``, for every node of the links ``a``, ``b`` but the roots.

    Alternating star contraction: each node's larger neighbours, and then its
    smaller ones, are linked to the smallest node it knows of, until every
    component is a star. Each step groups by node with partial aggregation and
    joins the minimum back, so a node with very many links can be split, and is
    saved in the shared folder.
    """
    stars = written(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        stars = written(
            small.select(F.col("e.a").alias("a"), F.col("e.low").alias("b")).filter("a <> b").distinct(), "components"
        )
        previous, state = state, _state(stars)
        if state == previous:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple[int, int | None, int | None]:
    """Number of links and two digests of them; equal when a step changed nothing."""
    return tuple(
        links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    )
