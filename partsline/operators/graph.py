"""Iterative graph jobs written as repeated joins.

Each round is a join plus an aggregation over edge and state tables, so the
work spreads over all tasks however large the graph is; no vertex's
neighbourhood or component is ever gathered in one task.  The state of each
round is checkpointed to the session's shared checkpoint folder, which keeps
plans short and lets a lost executor's work be recomputed from the last
round instead of from the start.  Loops stop at a fixed point, found with a
count of the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsline.session import materialize as _cut


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (both.join(smallest, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller-or-equal neighbours to the smallest of them."""
    lower = _both_ways(edges).where(F.col("dst") <= F.col("src"))
    smallest = lower.groupBy("src").agg(F.min("dst").alias("m"))
    linked = lower.join(smallest, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = smallest.select("src", F.col("m").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component, size) for an undirected graph given as (src, dst) edges.

    ``component`` is the smallest node of the component.  Alternating
    large-star and small-star rounds (Kiveris et al., 2014) turn every
    component into a star around its smallest node; the number of rounds grows
    with the logarithm of the component size, not with its diameter, and each
    round is a grouped minimum plus a join, so a hub node is one skewed join
    partition rather than one task's worth of neighbours.
    """
    clean = _cut(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                 .distinct())
    nodes = _both_ways(clean).select(F.col("src").alias("node")).distinct()
    current = clean.where(F.col("src") != F.col("dst"))
    while True:
        after = _cut(_small_star(_large_star(current)))
        changed = after.exceptAll(current).unionByName(current.exceptAll(after)).limit(1).count()
        current = after
        if changed == 0:
            break
    # Every edge now joins a node to its component's smallest node.
    centre = _both_ways(current).groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m"))
    labels = (nodes.join(centre, "node", "left")
              .select("node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def reachable(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Nodes reachable from ``sources.node`` along directed (src, dst) edges, sources included.

    Breadth-first: each round joins only the newly reached frontier to the
    edges, so every edge is read once per round and each node enters once.
    """
    edges = _cut(edges.select("src", "dst").where(F.col("dst").isNotNull()).distinct())
    reached = _cut(sources.select("node").distinct())
    frontier = reached
    while True:
        step = (frontier.join(edges.withColumnRenamed("src", "node"), "node")
                .select(F.col("dst").alias("node")).distinct())
        new = _cut(step.join(reached, "node", "left_anti"))
        if new.limit(1).count() == 0:
            return reached
        reached = _cut(reached.unionByName(new))
        frontier = new


def follow_chains(next_hop: DataFrame) -> DataFrame:
    """Follow (url, next) links from every url to the end of its chain.

    ``next_hop`` has one row per known url; ``next`` is NULL where the chain
    ends.  A step is taken while the target is a known url.  Returns (url,
    terminal_url, hops): the terminal is the last url reached, or the first
    target that is not known; on a cycle it is NULL and ``hops`` counts the
    steps up to the first repeated url.

    Pointer jumping: each round every open url jumps to where its current
    target's jump leads, so a chain of length L is resolved in about log2(L)
    rounds.  A url whose jumps exceed the number of known urls must be caught
    in a loop; only those few are then walked step by step to count the steps
    up to the repeat.
    """
    known = _cut(next_hop.select("url", "next").distinct())
    n_known = known.count()
    targets = known.select(F.col("url").alias("next"), F.lit(True).alias("_known"))
    state = _cut(known.join(targets, "next", "left").select(
        "url", F.coalesce("next", "url").alias("jump"),
        F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        (F.col("next").isNotNull() & F.col("_known").isNotNull()).alias("open")))
    while state.where(F.col("open") & (F.col("dist") <= n_known)).limit(1).count() > 0:
        ahead = state.select(F.col("url").alias("jump"), F.col("jump").alias("_j"),
                             F.col("dist").alias("_d"), F.col("open").alias("_o"))
        moving = F.col("open") & (F.col("dist") <= n_known)
        state = _cut(state.join(ahead, "jump", "left").select(
            "url",
            F.when(moving, F.col("_j")).otherwise(F.col("jump")).alias("jump"),
            F.when(moving, F.col("dist") + F.col("_d")).otherwise(F.col("dist")).alias("dist"),
            F.when(moving, F.col("_o")).otherwise(F.col("open")).alias("open")))
    ended = state.where(~F.col("open")).select(
        "url", F.col("jump").alias("terminal_url"), F.col("dist").cast("int").alias("hops"))
    looping = state.where("open").select("url")
    if looping.limit(1).count() == 0:
        return ended
    return ended.unionByName(_walk_steps(known, looping))


def _walk_steps(known: DataFrame, starts: DataFrame) -> DataFrame:
    """Step-by-step walk from the urls in ``starts``, one hop per round (see ``follow_chains``)."""
    targets = known.select(F.col("url").alias("next"), F.lit(True).alias("_known"))
    active = _cut(starts.select("url", F.col("url").alias("cur"), F.lit(0).alias("hops"),
                                F.array("url").alias("path")))
    finished: DataFrame | None = None
    while True:
        step = (active.join(known.withColumnRenamed("url", "cur"), "cur", "left")
                .join(targets, "next", "left"))
        ends_here = F.col("next").isNull()
        cycle = F.array_contains("path", F.col("next"))
        unknown = F.col("_known").isNull()
        terminal = (F.when(ends_here, F.col("cur")).when(cycle, F.lit(None).cast("string"))
                    .otherwise(F.col("next")))
        hops = F.when(ends_here, F.col("hops")).otherwise(F.col("hops") + 1)
        done = step.where(ends_here | cycle | unknown).select(
            "url", terminal.alias("terminal_url"), hops.cast("int").alias("hops"))
        finished = _cut(done if finished is None else finished.unionByName(done))
        active = _cut(step.where(~(ends_here | cycle | unknown)).select(
            "url", F.col("next").alias("cur"), (F.col("hops") + 1).alias("hops"),
            F.concat("path", F.array("next")).alias("path")))
        if active.limit(1).count() == 0:
            return finished
