"""Coordinated ips: connected components over shared flagged windows.

Two ips are linked when they are flagged in windows with the same end and
share a category there. Rather than pairing ips (a window with many bots
would give quadratically many pairs) each ``(window_end, category)`` is a
hub node joined to every ip flagged there with that category; ips in the
same connected component of this graph form one group.

Components come from the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC
2014): each round is two aggregations and joins over edges, the number of
rounds grows with the logarithm of the component size, and lineage is cut
with reliable checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.session import shared_dir


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(m, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    j = oriented.join(m, "u")
    leaves = j.select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v"))
    centres = j.select("u", F.col("m").alias("v")).distinct()
    return leaves.unionByName(centres).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the least node id) for every node of an undirected edge list ``u, v``."""
    shared_dir(edges.sparkSession)
    e = edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct().checkpoint()
    changed = 1
    while changed:
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("component"))


def coordinated_groups(flagged: DataFrame) -> DataFrame:
    """``ip, group_id, group_size`` for ips in groups of two or more; the id is the least ip."""
    memberships = flagged.select("ip", "window_end", F.explode("categories").alias("category"))
    hubs = memberships.select(
        F.concat(F.lit("i"), F.col("ip")).alias("u"),
        F.concat(F.lit("w"), F.col("window_end").cast("string"), F.lit("|"), F.col("category")).alias("v"))
    comp = connected_components(hubs)
    ips = (comp.filter(F.startswith(F.col("node"), F.lit("i")))
           .select(F.substring(F.col("node"), F.lit(2), F.lit(1 << 30)).alias("ip"), "component"))
    groups = ips.groupBy("component").agg(F.min("ip").alias("group_id"), F.count("*").alias("group_size"))
    return (ips.join(groups.filter(F.col("group_size") >= 2), "component")
            .select("ip", "group_id", "group_size"))
