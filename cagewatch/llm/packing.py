"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, each packed with best-fit decreasing.
Nearly full bins are final. Underfull bins are promoted to the next level of a tree and packed as
items with those from other groups. Packing shuffles only ids and lengths, not tokens.
"""

from __future__ import annotations

import bisect
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cagewatch.functions.names import make_unique_column_name
from cagewatch.llm.token_ids import ID_BYTES
from cagewatch.workspace import scratch_table

_PLACEMENT_SCHEMA = (
    "node bigint, item bigint, bin bigint, offset bigint, load bigint, climbs boolean, "
    "is_emptiest boolean"
)


@dataclass(frozen=True)
class PackingTreeConfig:
    """Configuration for the packing tree.

    Each node packs up to roughly ``node_items`` items. A bin is final once its fill ratio reaches
    ``full_share``. Other bins are promoted until no two of them fit together, and each level's node
    count scales with the number of promoted bins. The emptiest bins of ``fan_in`` adjacent nodes
    are sent to the same parent node.
    """

    node_items: int = 50_000
    fan_in: int = 16
    full_share: float = 0.98

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.node_items:
            raise ValueError("fan_in must be between 2 and node_items.")


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each document's ``ids``, in `token_bytes` format, into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the piece's ``ids``. Only
    a document's last piece may be shorter. Null or empty ids produce no pieces.
    """
    num_tokens = F.expr(f"octet_length(ids) div {ID_BYTES}")
    starts = F.when(
        num_tokens > 0, F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))
    )
    first_byte = (F.col("start") * ID_BYTES + 1).cast("int")
    return tokenized.select(
        "doc_id", "ids", F.posexplode(starts).alias("piece", "start")
    ).select(
        "doc_id",
        "piece",
        "start",
        F.least(num_tokens - F.col("start"), F.lit(capacity)).alias("length"),
        F.substring("ids", first_byte, capacity * ID_BYTES).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: PackingTreeConfig = PackingTreeConfig()
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    All rows are packed, including duplicates. Existing columns with these two names are replaced
    and the rest preserved. Rows whose length is null or not between 0 and ``capacity`` get nulls.
    """
    item_col = make_unique_column_name(pieces, "item")
    indexed = scratch_table(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, F.monotonically_increasing_id()
        )
    )
    is_full = F.col("length") == capacity
    items = indexed.filter(F.col("length").between(0, capacity - 1)).select(
        F.col(item_col).alias("item"), F.col("length").cast("long").alias("size")
    )
    placements = _place(items, capacity, config).toDF(item_col, "sequence_id", "offset")
    return (
        indexed.join(placements, item_col, "left")
        .withColumns(
            {
                "sequence_id": F.when(is_full, F.col(item_col)).otherwise(
                    F.col("sequence_id")
                ),
                "offset": F.when(is_full, 0).otherwise(F.col("offset")),
            }
        )
        .drop(item_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and piece ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for index, size in enumerate(sizes):
        best_fit = bisect.bisect_left(open_bins, (size, 0))
        remaining, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, index)
        )
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > size:
            bisect.insort(open_bins, (remaining - size, bin_id))
    return bins, offsets


def _place(items: DataFrame, capacity: int, config: PackingTreeConfig) -> DataFrame:
    """Pack each ``item`` by ``size`` and return its final ``bin`` and ``offset``."""
    num_nodes = _count_required_nodes(items, config)
    items = items.withColumn("node", F.pmod(F.xxhash64("item"), F.lit(num_nodes)))
    levels = []
    while num_nodes > 1 and _any_two_fit(items, capacity):
        levels.append(scratch_table(_pack_nodes(items, capacity, config)))
        underfull_bins = levels[-1].filter("climbs")
        num_nodes = _count_required_nodes(underfull_bins, config)
        # Only a node's emptiest bin can be half full or less, and every merge needs such a bin.
        # These bins converge on node 0, so the loop terminates even if the node count never drops.
        parent_expr = f"pmod(if(is_emptiest, node div {config.fan_in}, xxhash64(bin)), {num_nodes}) AS node"
        items = underfull_bins.selectExpr("bin AS item", "load AS size", parent_expr)

    placements = _pack_nodes(items, capacity, config).select("item", "bin", "offset")
    for level in reversed(levels):
        merged_bins = placements.filter("item != bin").toDF("bin", "outer_bin", "shift")
        placements = level.join(merged_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return placements


def _count_required_nodes(items: DataFrame, config: PackingTreeConfig) -> int:
    return max(math.ceil(items.count() / config.node_items), 1)


def _any_two_fit(items: DataFrame, capacity: int) -> bool:
    return (
        sum(row.size for row in items.select("size").orderBy("size").take(2))
        <= capacity
    )


def _pack_nodes(
    items: DataFrame, capacity: int, config: PackingTreeConfig
) -> DataFrame:
    """Pack each node's items with best-fit decreasing.

    Each bin's first item records the bin's ``load`` and whether it is promoted (``climbs``).
    """

    def pack_node(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = table["size"].to_numpy()
        bins, offsets = pack_best_fit(sizes.tolist(), capacity)
        loads = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
        emptiest_bin = np.where(loads > 0, loads, capacity).argmin()
        return pa.table(
            {
                "node": table["node"],
                "item": table["item"],
                "bin": table["item"].take(bins),
                "offset": offsets,
                "load": loads,
                "climbs": (loads > 0) & (loads < config.full_share * capacity),
                "is_emptiest": np.arange(len(sizes)) == emptiest_bin,
            }
        )

    return items.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA)
