"""A Bloom filter that drops unmatched rows before a join's shuffle.

The filter is a table of 64-bit words, and each key sets four bits in one word. It has at most
``spark.cagewatch.keyFilterWords`` rows regardless of the key count, so it can always be broadcast.
There are no false negatives. The false positive rate is about 1% at five keys per word and rises
as the filter fills up, so it must be followed by an exact match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from cagewatch.functions.names import quoted, make_unique_column_name

FILTER_WORDS_SETTING = "spark.cagewatch.keyFilterWords"
DEFAULT_FILTER_WORDS = 2**21


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``on`` columns may match a row of ``keys_df``. Nulls match nulls."""
    flag_col = make_unique_column_name(df, "possible")
    return (
        flag_possible_matches(df, keys_df, on, flag_col).filter(flag_col).drop(flag_col)
    )


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col``, which is false only for rows with no match in ``keys_df``."""
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
    )
    word_col = make_unique_column_name(df, "filter_word")
    bits_col = make_unique_column_name(df, "filter_bits")
    word_sql, mask_sql = _build_filter_position_sql(on, num_words)
    # Cast the keys to matching types, because equal values of different types hash differently.
    dtypes = dict(df.dtypes)
    cast_keys_df = keys_df.selectExpr(
        *[f"try_cast({quoted(c)} AS {dtypes[c]}) AS {quoted(c)}" for c in on]
    )
    bloom_filter = cast_keys_df.groupBy(F.expr(f"{word_sql} AS {word_col}"))
    bloom_filter = F.broadcast(
        bloom_filter.agg(F.expr(f"bit_or({mask_sql}) AS {bits_col}"))
    )
    return (
        df.join(bloom_filter, F.expr(f"{word_sql} = {word_col}"), "left")
        .withColumn(flag_col, F.expr(f"(({mask_sql}) & ~coalesce({bits_col}, 0)) = 0"))
        .drop(word_col, bits_col)
    )


def _build_filter_position_sql(on: Sequence[str], num_words: int) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its bitmask within that word."""
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return f"pmod({hash_sql}, {num_words})", " | ".join(bit_exprs)
