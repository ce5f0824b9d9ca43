"""Resolve pointer chains of any length to their terminal nodes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, functions as F

from cagewatch.operators.skew import hot_key_rows, salted_join
from cagewatch.workspace import scratch_table


def resolve_pointers(pointers_df: DataFrame) -> DataFrame:
    """Resolve (``node``, ``target``) rows, one per node, to ``target``, ``hops`` and ``has_loop``.

    A path ends at a node without a pointer or, if it enters a cycle, at the cycle's smallest node.
    ``hops`` counts the pointers followed until that terminal node is first reached.
    """
    paths_df = _run_pointer_doubling(pointers_df)
    cyclic_df = paths_df.filter("has_loop")
    if cyclic_df.isEmpty():
        return paths_df
    # A path may traverse a cycle many times before detection, so break the cycles and recount hops.
    recounted_df = _run_pointer_doubling(
        pointers_df.join(cyclic_df.filter("node != target"), "node", "left_semi")
    )
    return (
        paths_df.filter("NOT has_loop")
        .unionByName(cyclic_df.filter("node = target").withColumn("hops", F.lit(0)))
        .unionByName(recounted_df.withColumn("has_loop", F.lit(True)))
    )


def _run_pointer_doubling(pointers_df: DataFrame) -> DataFrame:
    """Double each unresolved path until all terminate, in log2(longest path) iterations."""
    initial_df = pointers_df.selectExpr(
        "node",
        "target",
        "1L AS hops",
        "target AS lowest",
        "false AS has_loop",
        "false AS done",
    )
    paths_df = scratch_table(initial_df)
    # Paths converge as they grow, so with enough paths each iteration has its own hot targets.
    may_be_skewed = paths_df.count() > hot_key_rows(paths_df.sparkSession)
    join = partial(salted_join, spread_by=["node"]) if may_be_skewed else DataFrame.join
    while not (unresolved_df := paths_df.filter("NOT done")).isEmpty():
        next_paths_df = paths_df.selectExpr("node AS target", "struct(*) AS next")
        extended_df = _extend_paths(
            join(unresolved_df, next_paths_df, ["target"], "left")
        )
        paths_df = scratch_table(paths_df.filter("done").unionByName(extended_df))
    return paths_df.select("node", "target", "hops", "has_loop")


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    """Extend each path with the ``next`` path, which starts at its current target."""
    # If both segments share a smallest node, it was visited twice and is a cycle's smallest node.
    return paths_df.withColumn("circled", F.expr("lowest <=> next.lowest")).selectExpr(
        "node",
        "if(circled, lowest, coalesce(next.target, target)) AS target",
        "hops + coalesce(next.hops, 0) AS hops",
        "least(lowest, next.lowest) AS lowest",
        "circled OR coalesce(next.has_loop, false) AS has_loop",
        "circled OR coalesce(next.done, true) AS done",
    )
