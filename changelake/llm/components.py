"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.sources.tables import write_fresh


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node reachable over links ``a``-``b``.

    Links may repeat and come in either direction; links with a null end or to
    the node itself are ignored.  Nodes without links are not returned.  Each
    round replaces a node's links by links to its smallest neighbour, so long
    chains shrink fast, and writes them to the shared work folder.
    """
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = write_fresh(links.filter("a <> b").select(*pair).distinct(), "components")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        wide = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = write_fresh(wide.distinct(), "components")
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        tight = wide.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = write_fresh(tight.union(lowest).distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
