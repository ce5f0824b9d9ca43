"""Weighted PageRank with a guaranteed relative error bound for every node."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, functions as F

from cagewatch.operators.skew import HotKeys
from cagewatch.workspace import scratch_table

_STEPS_PER_PASS = 5


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute ``weight_out``, ``weight_in`` and ``score`` for every ``node`` of a weighted graph.

    ``edges_df`` has the columns ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score evenly over all nodes. That only scales the fixed point,
    so every node starts with one unit of rank, which propagates along the edges until it decays,
    and the totals are normalized to sum to 1 at the end. Once no node receives more than
    ``tolerance`` in an iteration, the relative error of every total is below ``tolerance``.

    All graph joins are forced to shuffle. The files compress so well that Spark would otherwise
    broadcast the edges or the scores of a large graph, and do so on every iteration.
    """
    edges_df = scratch_table(edges_df)
    nodes_df = scratch_table(_compute_node_weights(edges_df))
    outgoing_df = edges_df.withColumnRenamed("source", "node")
    hot_keys = HotKeys.find(outgoing_df, ["node"])
    join_on_node = partial(
        hot_keys.join, on=["node"], spread_by=["target"], always_shuffle=True
    )
    transitions_df = scratch_table(
        join_on_node(outgoing_df, nodes_df).select(
            "node",
            "target",
            (damping * F.col("weight") / F.col("weight_out")).alias("share"),
        )
    )

    share = F.col("share")
    initial_df = transitions_df.select(
        "target", F.lit(0.0).alias("latest"), share.alias("received")
    )
    inflow_df = _aggregate_inflow(initial_df.withColumn("latest", F.col("received")))
    while True:
        for _ in range(_STEPS_PER_PASS):
            contributions_df = join_on_node(transitions_df, inflow_df).select(
                "target", *[(share * F.col(c)).alias(c) for c in ("latest", "received")]
            )
            inflow_df = _aggregate_inflow(contributions_df.unionByName(initial_df))
        inflow_df = scratch_table(inflow_df)
        max_delta, total_received = inflow_df.agg(
            F.max("latest"), F.sum("received")
        ).first()
        if max_delta is None or max_delta <= tolerance:
            break

    score = (1 + F.coalesce("received", F.lit(0.0))) / (
        nodes_df.count() + (total_received or 0.0)
    )
    totals_df = nodes_df.join(inflow_df.hint("merge"), "node", "left")
    return totals_df.select(*nodes_df.columns, score.alias("score"))


def _compute_node_weights(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.select(
        "weight", F.posexplode(F.array("source", "target")).alias("is_in", "node")
    )
    return endpoints_df.groupBy("node").agg(
        F.sum(F.col("weight") * (1 - F.col("is_in"))).alias("weight_out"),
        F.sum(F.col("weight") * F.col("is_in")).alias("weight_in"),
    )


def _aggregate_inflow(contributions_df: DataFrame) -> DataFrame:
    """Sum the rank each node received in the latest iteration and across all iterations so far."""
    return contributions_df.groupBy(F.col("target").alias("node")).agg(
        F.sum("latest").alias("latest"), F.sum("received").alias("received")
    )
