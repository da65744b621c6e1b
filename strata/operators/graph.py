"""Graph jobs on a bipartite membership graph (entity -- group), such as
actors and the films they share.

Two entities are linked when they share a group.  Nothing here enumerates
entity pairs: every step goes entity -> group -> entity through the
membership edges, so a group with a huge membership costs one aggregation
over its edges rather than the square of its size.

Both algorithms iterate until nothing changes (no iteration cap, so results
are exact).  Each round's state is written as a table under the session's
checkpoint directory, which cuts the lineage and lets a lost executor
recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.store import materialize


def memberships(df: DataFrame, entity: str, group: str) -> DataFrame:
    """Distinct (entity, group) edges without NULLs."""
    return (df.where(F.col(entity).isNotNull() & F.col(group).isNotNull())
              .select(F.col(entity).alias("v"), F.col(group).alias("g")).distinct())


def star_edges(edges: DataFrame) -> DataFrame:
    """Entity-entity edges that keep the connectivity of the membership graph:
    every member of a group is linked to the group's smallest member.  There
    are at most as many edges as memberships (no pairs within a group)."""
    hub = materialize(edges.groupBy("g").agg(F.min("v").alias("hub")))
    return (edges.join(hub, "g").where(F.col("v") != F.col("hub"))
                 .select(F.col("v").alias("a"), F.col("hub").alias("b")).distinct())


def large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than ``u`` to the smallest of ``u`` and its neighbours."""
    both = (e.select(F.col("a").alias("u"), F.col("b").alias("w"))
             .unionByName(e.select(F.col("b").alias("u"), F.col("a").alias("w"))))
    low = materialize(both.groupBy("u").agg(F.min("w").alias("m")).select("u", F.least("u", "m").alias("m")))
    return (both.where(F.col("w") > F.col("u")).join(low, "u")
                .select(F.col("w").alias("a"), F.col("m").alias("b")).distinct())


def small_star(e: DataFrame) -> DataFrame:
    """Link ``a`` and its smaller neighbours to the smallest of them."""
    low = materialize(e.groupBy("a").agg(F.min("b").alias("m")))
    moved = e.join(low, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def _content(e: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and two checksums of 64 bits."""
    code = F.xxhash64("a", "b")
    return tuple(e.agg(F.count("*"), F.bit_xor(code), F.sum(code.cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(v, component)``: the smallest vertex id of each vertex's component.

    The membership graph is first reduced to star edges, then large-star and
    small-star steps alternate (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) until a whole round changes nothing; the
    edges then form one star per component around its smallest vertex, so
    rounds grow with the logarithm of the component size rather than its
    diameter.  Edges always lead from the larger vertex to the smaller.  The
    grouped side of each join is stored before the join, so that adaptive
    execution can split the edges of a hub over several tasks.  Vertices
    without edges keep their own id.
    """
    e = materialize(star_edges(edges))
    before = _content(e)
    while before[0]:
        e = materialize(small_star(materialize(large_star(e))))
        after = _content(e)
        if after == before:
            break
        before = after
    roots = e.select(F.col("a").alias("v"), F.col("b").alias("component"))
    verts = vertices.select("v").distinct()
    return verts.join(roots, "v", "left").select("v", F.coalesce(F.col("component"), F.col("v")).alias("component"))


def bfs_hops(edges: DataFrame, source) -> DataFrame:
    """``(v, hops)`` for every vertex reachable from ``source``: the fewest
    entity-to-entity links (shared groups) on a path, 0 for the source.

    A frontier expands to its groups not yet used, then to their members not
    yet reached; the visited sets are materialised each round.
    """
    edges = materialize(edges)
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0)], "v string, hops int")
    frontier = reached.select("v")
    used_groups = spark.createDataFrame([], "g string")
    hops = 0
    while True:
        groups = materialize(edges.join(frontier, "v", "left_semi").select("g").distinct()
                             .join(used_groups, "g", "left_anti"))
        if groups.limit(1).count() == 0:
            break
        hops += 1
        members = materialize(edges.join(groups, "g", "left_semi").select("v").distinct()
                              .join(reached, "v", "left_anti"))
        if members.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(members.withColumn("hops", F.lit(hops))))
        used_groups = materialize(used_groups.unionByName(groups))
        frontier = members
    return reached
