"""Uniformly shuffle rows into exact-size shards using only built-in Spark functions.

Rows are grouped into source partitions, and each shard's slots are divided into target blocks. In a
uniform permutation, the row counts sent from each source to each target follow a multivariate
hypergeometric distribution. This communication matrix is sampled first. Each source then permutes
its rows and distributes them according to its matrix row, and each target permutes the rows it
receives. No task processes an entire large shard, and there is no global sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cagewatch.functions.names import quoted
from cagewatch.operators.skew import HotKeys, get_shuffle_partitions
from cagewatch.workspace import scratch_table

BLOCK_ROWS = 2_000_000

# Repartition the submatrices across the cluster after this many bisections.
_BISECTIONS_PER_STAGE = 5


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] | None = None,
    rows_per_block: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard row counts differ by at most one. Each task holds up to roughly ``rows_per_block`` rows.
    The result is determined by the arguments and the values in ``key_columns`` (default: all
    columns), which must be sortable and distinguish non-identical rows; it does not depend on how
    ``df`` is partitioned. Nulls are treated as ordinary values, and each duplicate row gets its own
    slot. Existing ``shard`` and ``slot`` columns are overwritten. ``df`` is scanned more than once.
    """
    if num_shards < 1 or rows_per_block < 1:
        raise ValueError("shards and block_rows must be at least 1.")
    df = df.drop("shard", "slot")
    key_exprs = [F.col("row")[name] for name in key_columns or df.columns]
    num_rows = df.count()
    blocks_per_shard = max(math.ceil(num_rows / (num_shards * rows_per_block)), 1)
    num_blocks = num_shards * blocks_per_shard

    hashed = _with_random_draws(df, key_exprs, seed).withColumn(
        "source", F.pmod("draw", F.lit(num_blocks))
    )
    matrix = sample_communication_matrix(
        hashed.groupBy("source").count(), num_rows, num_blocks, seed
    )
    source_window = Window.partitionBy("source").orderBy("draw", *key_exprs)
    ranked = hashed.withColumn("rank", F.row_number().over(source_window) - 1)
    assigned = _assign_targets(ranked, matrix, num_blocks)

    target_sort_key = F.xxhash64(F.lit(seed), F.lit("target"), "source", "rank")
    target_window = Window.partitionBy("target").orderBy(
        target_sort_key, "source", "rank"
    )
    shard = F.expr(f"target div {blocks_per_shard}")
    block_start, shard_start = (
        _target_row_offset(block, num_rows, num_blocks)
        for block in (F.col("target"), shard * blocks_per_shard)
    )
    slot = block_start - shard_start + F.row_number().over(target_window) - 1
    return assigned.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = BLOCK_ROWS
) -> None:
    """Write Parquet to a new ``output_dir``, partitioned as ``shard=S/part=P`` in slot order."""
    (
        sharded.withColumn("part", F.expr(f"slot div {rows_per_file}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(output_dir)
    )


def sample_communication_matrix(
    source_counts: DataFrame, num_rows: int, num_targets: int, seed: int
) -> DataFrame:
    """Sample the row ``count`` sent from each ``source`` to each ``target``, omitting zeros.

    ``source_counts`` holds the ``count`` per ``source``, which must sum to ``num_rows``. The target
    range is bisected recursively, and each half samples rows from the sources without replacement.
    """
    cells = F.sort_array(F.collect_list(F.struct("source", "count")))
    ranges = source_counts.agg(cells.alias("cells")).withColumns(
        {"low": F.lit(0).cast("long"), "high": F.lit(num_targets).cast("long")}
    )
    halves = F.inline(_bisect_target_range(num_rows, num_targets, seed))
    for depth in range((num_targets - 1).bit_length()):
        if depth and depth % _BISECTIONS_PER_STAGE == 0:
            ranges = ranges.repartition(
                get_shuffle_partitions(source_counts.sparkSession), "low"
            )
        ranges = ranges.select(halves).filter("size(cells) > 0")
    return ranges.select(F.col("low").alias("target"), F.inline_outer("cells")).dropna()


def sample_hypergeometric(
    successes: Column,
    draws: Column,
    population: Column,
    seed: Column,
    finish: Callable[[Column], Column] = lambda count: count,
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    There are ``population`` items, of which ``successes`` count as a success. Uses single-pass
    weighted reservoir sampling over the possible counts. Counts more than ``10 * stddev + 20`` from
    the mean are skipped, as their probability is below double precision. The result is
    deterministic for a given ``seed``; ``finish`` can transform it without resampling.
    """
    fraction = draws / F.greatest(population, F.lit(1))
    mean = successes * fraction
    max_deviation = (
        10
        * F.sqrt(
            mean * (1 - fraction) * (1 - successes / F.greatest(population, F.lit(1)))
        )
        + 20
    )
    min_count = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    max_count = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(weight: Column, total_weight: Column, sample: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total_weight.alias("mass"), sample.alias("kept")
        )

    def update_reservoir(acc: Column, count: Column) -> Column:
        total_weight = acc["mass"] + acc["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(seed, count), 11) / 2.0**53
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        sample = F.when(uniform * total_weight < acc["weight"], count).otherwise(
            acc["kept"]
        )
        return make_state(acc["weight"] * pmf_ratio, total_weight, sample)

    initial_state = make_state(F.lit(1.0), F.lit(0.0), F.lit(0).cast("long"))
    return F.aggregate(
        F.sequence(min_count, max_count),
        initial_state,
        update_reservoir,
        lambda acc: finish(acc["kept"]),
    )


def _with_random_draws(
    df: DataFrame, key_exprs: Sequence[Column], seed: int
) -> DataFrame:
    """Return each ``row`` as a struct with a seeded hash ``draw``, salting hot keys to avoid skew."""
    hashed = df.select(F.struct(*map(quoted, df.columns)).alias("row")).withColumn(
        "draw", F.xxhash64(F.lit(seed), *key_exprs)
    )
    hot_keys = HotKeys.find(hashed, ["draw"])
    if not hot_keys:
        return hashed
    hot_rows, other_rows = hot_keys.split(hashed)
    salted_rows = hot_rows.withColumn(
        "draw", F.xxhash64("draw", F.monotonically_increasing_id())
    )
    return other_rows.unionByName(scratch_table(salted_rows))


def _target_row_offset(target: Column, num_rows: int, num_targets: int) -> Column:
    return F.call_function("div", target * num_rows, F.lit(num_targets))


def _bisect_target_range(num_rows: int, num_targets: int, seed: int) -> Column:
    """Bisect the target range ``[low, high)``, splitting the ``cells`` counts between the halves."""
    low = F.col("low")
    high = F.col("high")
    middle = F.expr("(low + high) div 2")
    start, split, end = (
        _target_row_offset(bound, num_rows, num_targets)
        for bound in (low, middle, high)
    )

    def make_state(
        counts: Column, remaining_draws: Column, remaining_rows: Column
    ) -> Column:
        return F.struct(
            counts.alias("taken"),
            remaining_draws.alias("wanted"),
            remaining_rows.alias("left"),
        )

    def sample_from_source(acc: Column, cell: Column) -> Column:
        return sample_hypergeometric(
            cell["count"],
            acc["wanted"],
            acc["left"],
            F.xxhash64(F.lit(seed), low, high, cell["source"]),
            lambda count: make_state(
                F.array_append(acc["taken"], count),
                acc["wanted"] - count,
                acc["left"] - cell["count"],
            ),
        )

    def with_count(cell: Column, count: Column) -> Column:
        return F.struct(cell["source"].alias("source"), count.alias("count"))

    def make_range(lower: Column, upper: Column, counts: Column) -> Column:
        nonzero_cells = F.filter(
            F.zip_with("cells", counts, with_count), lambda cell: cell["count"] > 0
        )
        return F.struct(
            lower.alias("low"), upper.alias("high"), nonzero_cells.alias("cells")
        )

    def make_halves(acc: Column) -> Column:
        upper_counts = F.zip_with(
            "cells", acc["taken"], lambda cell, sampled: cell["count"] - sampled
        )
        return F.array(
            make_range(low, middle, acc["taken"]),
            make_range(middle, high, upper_counts),
        )

    initial_state = make_state(
        F.array().cast("array<bigint>"), split - start, end - start
    )
    return F.aggregate("cells", initial_state, sample_from_source, make_halves)


def _assign_targets(
    ranked: DataFrame, matrix: DataFrame, num_targets: int
) -> DataFrame:
    """Assign each source's rows to targets in ``rank`` order, using the counts in ``matrix``."""
    running_total = F.sum("count").over(Window.partitionBy("source").orderBy("target"))
    matrix_rows = (
        matrix.select(
            "source", F.struct("target", running_total.alias("end")).alias("cell")
        )
        .groupBy("source")
        .agg(F.sort_array(F.collect_list("cell")).alias("line"))
    )
    joined = ranked.join(matrix_rows, "source").withColumn("at", F.lit(0))
    # Unroll the binary search so it stays in generated code and never copies the matrix row.
    for power in reversed(range((num_targets - 1).bit_length())):
        next_index = F.col("at") + 2**power
        should_advance = F.get("line", next_index - 1)["end"] <= F.col("rank")
        joined = joined.withColumn(
            "at", F.when(should_advance, next_index).otherwise(F.col("at"))
        )
    return joined.select(
        "row", "source", "rank", F.get("line", "at")["target"].alias("target")
    )
