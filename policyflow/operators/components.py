"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.session import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node it is connected with: (node, component).

    ``edges`` has columns ``a`` and ``b`` of one sortable type; the smallest node of each
    component, and nodes without edges, don't appear.  Each round hangs all
    neighbours of a node on the smallest of them, first the larger neighbours, then
    the smaller ones, until every component is one star.  The number of rounds
    grows with the logarithm of the longest path.  Each round is written, so lineage
    stays short and a lost executor repeats only its own part.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    stars = materialize(pairs.distinct(), "components")
    before, now = None, _fingerprint(stars)
    while now != before and now[0]:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        stars = materialize(lower.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct(), "components")
        before, now = now, _fingerprint(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
