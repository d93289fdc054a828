"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.session import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` is a stored table with columns ``a`` and ``b`` of one orderable type; every round reads
    it. Returns ``node`` and ``root``. Every round hangs each node on the smallest root among its
    neighbours and then shortens the paths by following the root's own root, so chains shrink by
    about half a round. It ends when both ends of every link have the same root. A node with very
    many links costs one row per task: the minimum is combined before the shuffle.
    """
    edges = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    roots = scratch.store(lowest.select("node", F.least("node", "low").alias("root")), f"{name}-0")
    step = 0
    while not _settled(links, roots):
        step += 1
        near = (
            edges.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        )
        hung = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        # A root also moves when any of its members found a smaller one.
        moves = hung.groupBy(F.col("root").alias("via")).agg(F.min("next").alias("target"))
        up = hung.join(moves, hung.root == moves.via).select("node", F.least("next", "target").alias("root"))
        jump = up.select(F.col("node").alias("mid"), F.col("root").alias("beyond"))
        roots = scratch.store(
            up.join(jump, up.root == jump.mid, "left").select("node", F.least("root", "beyond").alias("root")),
            f"{name}-{step}",
        )
        scratch.drop(f"{name}-{step - 1}")
    return roots


def _settled(links: DataFrame, roots: DataFrame) -> bool:
    """Whether both ends of every link have the same root."""
    ends = links.select("a", "b")
    for end in "ab":
        ends = ends.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end)
    return not ends.filter("root_a != root_b").limit(1).count()
