"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links(a, b)`` (64-bit ids) that are joined by any path.

    Returns ``(node, root)``, one row per node that has a link; nodes of one
    component share ``root``, which is one of them.  Null ids and self links
    are ignored, repeated links count once, an empty table gives no rows.

    The graph is contracted in rounds.  In a round every node joins the
    neighbour (or itself) with the smallest random priority, and links are
    redrawn between the chosen nodes.  Priorities change each round, so the
    number of nodes falls by a constant factor in expectation and long
    chains cost no more than stars.  Minima are taken with partial
    aggregation, so a hub with very many links is no single task's work.
    """
    links = written(links.where("a is not null and b is not null and a <> b")
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves = []
    while not links.isEmpty():
        priority = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(moves))), F.col(c).alias("node"))
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = written(both.groupBy(F.col("a").alias("node"))
                       .agg(F.least(F.min(priority("b")), F.any_value(priority("a")))["node"].alias("root")), "moves")
        moves.append(move)
        for end in ("a", "b"):
            links = links.join(move.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
        links = written(links.where("a_root <> b_root")
                        .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                        .distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("later"))
        found = (moves.pop().join(later, "root", "left")
                 .select("node", F.coalesce("later", "root").alias("root")))
        found = written(found, "components")
    return found
