"""Shortest distances by multi-source breadth-first search."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, functions as F

from cagewatch.operators.skew import HotKeys
from cagewatch.workspace import create_scratch_folder, scratch_table


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (``node``, ``hops``, ``seed``) for every node reachable from a seed.

    ``edges`` is undirected with columns ``a`` and ``b``; ``seeds`` has the column ``node``. Ties
    between equidistant seeds go to the smallest seed. The search expands one level per iteration
    until the frontier is empty. The edges are shuffled once; after that only each level is shuffled.
    """
    spark = edges.sparkSession
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    neighbours = scratch_table(symmetric_edges.distinct())
    hot_keys = HotKeys.find(neighbours, ["node"])

    levels_dir = create_scratch_folder(spark, "levels")
    next_frontier = seeds.selectExpr("node", "node AS seed").distinct()
    reader = spark.read.schema(next_frontier.schema)
    previous_frontier = next_frontier.limit(0)
    with hot_keys.joined_in_place(
        neighbours, spread_by=["neighbour"]
    ) as join_neighbours:
        for hops in itertools.count():
            next_frontier.write.parquet(f"{levels_dir}/hops={hops}")
            frontier = reader.parquet(f"{levels_dir}/hops={hops}")
            if frontier.isEmpty():
                break
            # An already visited neighbour can only be in the current or previous frontier.
            next_frontier = (
                join_neighbours(frontier)
                .groupBy(F.col("neighbour").alias("node"))
                .agg(F.min("seed").alias("seed"))
                .join(frontier.unionByName(previous_frontier), "node", "left_anti")
            )
            previous_frontier = frontier
    return reader.parquet(levels_dir).select("node", "hops", "seed")
