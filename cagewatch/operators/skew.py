"""Handle data skew by splitting keys with too many rows for one task, such as a house account.

The choice of hot keys only affects how work is partitioned, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cagewatch.folders import get_size_in_bytes
from cagewatch.functions.names import make_unique_column_name
from cagewatch.sources.tables import inline_table
from cagewatch.workspace import scratch_table

HOT_KEY_ROWS_SETTING = "spark.cagewatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

SLICE_COLUMN = "_slice"

# The table of hot keys is held in memory up to the first limit, and broadcast up to the second.
_MAX_KEYS_IN_MEMORY = 1_000
_MAX_BROADCAST_KEYS = 2_000_000
# Expected number of sampled rows for a key at the hot key threshold.
_PROBE_HITS = 100
# A key at the threshold gets this many salts. Larger keys get more, up to a few per partition.
_MIN_SALTS = 32
_SALTS_PER_PARTITION = 8
# Maximum file count and total size for a lookup table to be considered small.
_SMALL_INPUT_FILES = 64
_SMALL_INPUT_BYTES = 2**20


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The values of the key columns whose row counts exceed the hot key threshold.

    ``table`` holds each hot key's hash and salt count. It is None if no key is hot.
    """

    columns: tuple[str, ...]
    table: DataFrame | None = None

    @classmethod
    def find(cls, rows: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling ``rows``, which should be cheap to read again."""
        spark = rows.sparkSession
        threshold = hot_key_rows(spark)
        sample_threshold = min(threshold, _PROBE_HITS)
        max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        hot_keys_df = (
            rows.select(F.xxhash64(*columns).alias("key"))
            .sample(sample_threshold / threshold, seed=0)
            .groupBy("key")
            .count()
            .filter(f"count > {sample_threshold}")
            .selectExpr(
                "key",
                f"int(least(count * {_MIN_SALTS} / {sample_threshold}, {max_salts})) AS salts",
            )
        )
        collected_keys = [
            row.asDict() for row in hot_keys_df.take(_MAX_KEYS_IN_MEMORY + 1)
        ]
        if not collected_keys:
            return cls(tuple(columns))
        if len(collected_keys) <= _MAX_KEYS_IN_MEMORY:
            table = F.broadcast(
                inline_table(spark, collected_keys, "key bigint, salts int")
            )
        elif (table := scratch_table(hot_keys_df)).count() <= _MAX_BROADCAST_KEYS:
            table = F.broadcast(table)
        return cls(tuple(columns), table)

    def __bool__(self) -> bool:
        return self.table is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and those without."""
        if not self:
            return rows.limit(0), rows
        hash_col = make_unique_column_name(rows, "hot_key")
        keys_df = self.table.select(F.col("key").alias(hash_col))
        hash_matches = self._has_hash(hash_col)
        return rows.join(keys_df, hash_matches, "left_semi"), rows.join(
            keys_df, hash_matches, "left_anti"
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
        always_shuffle: bool = False,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the hot keys of ``rows``.

        Only ``lookup`` rows with a hot key are replicated. The salt is derived from the
        ``spread_by`` columns and the input partition, so duplicate rows are distributed too and a
        retried task produces the same salts. With ``always_shuffle``, neither side is broadcast,
        regardless of Spark's size estimate.
        """

        def apply_join_hint(df: DataFrame) -> DataFrame:
            return df.hint("merge") if always_shuffle else df

        if not self:
            return rows.join(apply_join_hint(lookup), list(on), how)
        salt_col = make_unique_column_name(rows, "salt")
        salted_df = self._with_one_salt(rows, salt_col, spread_by)
        return salted_df.join(
            apply_join_hint(self._with_every_salt(lookup, salt_col)),
            [*on, salt_col],
            how,
        ).drop(salt_col)

    @contextmanager
    def joined_in_place(
        self, rows: DataFrame, spread_by: Sequence[str] = ()
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Partition ``rows`` by key once and yield an inner join function that won't reshuffle it.

        ``rows`` is cached while the context is open, so it should be a table from which lost
        partitions can be reread.
        """
        on, salt_col = list(self.columns), make_unique_column_name(rows, "salt")
        if self:
            rows, on = self._with_one_salt(rows, salt_col, spread_by), [*on, salt_col]
        rows = rows.repartition(get_shuffle_partitions(rows.sparkSession), *on)
        rows = rows.sortWithinPartitions(*on).persist()

        def join(lookup: DataFrame) -> DataFrame:
            return rows.join(
                self._with_every_salt(lookup, salt_col) if self else lookup, on
            ).drop(salt_col)

        try:
            rows.count()
            yield join
        finally:
            rows.unpersist()

    def _with_one_salt(
        self, rows: DataFrame, salt_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        salt = F.pmod(
            F.xxhash64(*spread_by, F.spark_partition_id()),
            F.coalesce(salt_col, F.lit(1)),
        )
        return self._with_salt_count(rows, salt_col).withColumn(
            salt_col, salt.cast("int")
        )

    def _with_every_salt(self, rows: DataFrame, salt_col: str) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(salt_col, F.lit(1)) - 1))
        return self._with_salt_count(rows, salt_col).withColumn(salt_col, all_salts)

    def _with_salt_count(self, rows: DataFrame, output_col: str) -> DataFrame:
        hash_col = make_unique_column_name(rows, "hot_key")
        return rows.join(
            self.table.toDF(hash_col, output_col), self._has_hash(hash_col), "left"
        ).drop(hash_col)

    def _has_hash(self, hash_col: str) -> Column:
        return F.xxhash64(*self.columns) == F.col(hash_col)


NO_HOT_KEYS = HotKeys(())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Detect the hot keys of ``rows`` and salt them for the join. ``rows`` is read twice."""
    return HotKeys.find(rows, on).join(rows, lookup, on, how, spread_by)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table reduced from small files, even if auto-broadcast is disabled.

    Such a table has too few join keys for a shuffle to distribute the work evenly.
    """
    files = [unquote(uri) for uri in lookup.inputFiles()]
    has_few_files = 0 < len(files) <= _SMALL_INPUT_FILES
    if (
        has_few_files
        and get_size_in_bytes(lookup.sparkSession, *files) <= _SMALL_INPUT_BYTES
    ):
        return F.broadcast(lookup)
    return lookup


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan for expensive per-row work, but only if it would leave cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores / 2 else df
    )


def assign_ordered_slices(
    rows: DataFrame, order_by: Sequence[Column | str], slice_size: int
) -> DataFrame:
    """Sort ``rows`` in parallel and assign them to slices of at most ``slice_size`` rows.

    The added ``SLICE_COLUMN`` increases with the sort order. Its values are not stable across
    evaluations, so materialize the result before reading it twice.
    """
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumn(
            SLICE_COLUMN, F.expr(f"monotonically_increasing_id() div {slice_size}")
        )
        .drop("_origin")
    )
