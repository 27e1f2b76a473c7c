"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``edges`` (``a``, ``b``).

    Returns ``id`` and ``component``, one row per id that has an edge. Each
    pass links every id to the smallest among its neighbours, first all
    neighbours, then the smaller ones, which at least halves the depth; the
    edges are written after each pass, so lost executors only repeat one.
    """
    links = materialize(_directed(edges), "links")
    while True:
        larger = _to_smallest(links.unionByName(links.select(F.col("b").alias("a"),
                                                             F.col("a").alias("b"))), "a < b")
        smaller = _to_smallest(larger, None)
        after = materialize(_directed(smaller), "links")
        if _state(after) == _state(links):
            break
        links = after
    roots = after.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
                        ).filter("a != b").distinct()


def _to_smallest(links: DataFrame, kept: str | None) -> DataFrame:
    """Replace links ``a -> b`` by ``b -> m``, m the smallest neighbour of a (or a itself).

    With ``kept`` only such ``b`` move; else every ``b`` is below its ``a``,
    and a itself is linked to m as well.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = links if kept is None else links.filter(kept)
    moved = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if kept is None:
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    return _directed(moved)


def _state(links: DataFrame):
    """Number and order-free hash of the links."""
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
