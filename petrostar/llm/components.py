"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrostar.llm.tables import write_and_reread
from petrostar.operators.joins import broadcast_if_bounded
from petrostar.session import fresh_dir


# Nodes with more links than this don't go through the shuffle by node.
LINKS_PER_NODE = 1_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``links`` has BIGINT columns ``a`` and ``b``; repeated links, links of a
    node with itself and either direction are fine, null ends are ignored.
    Nodes without a link to another node are left out.

    Each round links every node's larger neighbours to its smallest neighbour,
    then every node's smaller neighbours likewise.  Both steps keep components
    as they are and turn them into stars after a number of rounds that grows
    with the logarithm of the longest path.  Each round's links are stored, as
    a later round must not compute earlier ones again.
    """
    folder = fresh_dir(links.sparkSession, "components")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = write_and_reread(links.where("a <> b").select(high.alias("node"), low.alias("root")).distinct(), f"{folder}/0")
    seen, number = None, 0
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return _with_roots(stars)
        seen, number = state, number + 1
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        wide = write_and_reread(_relink(both, "root > node"), f"{folder}/{number}-wide")
        stars = write_and_reread(_relink(wide, "true"), f"{folder}/{number}")


def _relink(edges: DataFrame, which: str) -> DataFrame:
    """Link the neighbours of each node that satisfy ``which``, and the node
    itself, to the smallest of them all.

    A node may hold a large share of all links.  There are few such nodes, so
    their smallest neighbours are sent to the links instead.
    """
    smallest = edges.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"), F.count(F.lit(1)).alias("n"))
    large = broadcast_if_bounded(smallest.where(f"n > {LINKS_PER_NODE}").select("node", F.col("least").alias("known")))
    marked = edges.where(which).join(large, "node", "left")
    ends = F.col("root").alias("node")
    moved = marked.where("known IS NOT NULL").select(ends, F.col("known").alias("root")).unionByName(
        marked.where("known IS NULL").join(smallest, "node").select(ends, F.col("least").alias("root")))
    return moved.unionByName(smallest.select("node", F.col("least").alias("root"))).where("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()


def _with_roots(stars: DataFrame) -> DataFrame:
    members = stars.select("node", F.col("root").alias("component"))
    roots = stars.select("root").distinct().select(F.col("root").alias("node"), F.col("root").alias("component"))
    return members.unionByName(roots)
