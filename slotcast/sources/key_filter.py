"""Semi and anti joins that filter a large table by a subset of its keys without a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets up to this size are broadcast directly, without a Bloom filter.
_SMALL_KEY_SET_THRESHOLD = 100_000
# The Bloom filter is a table of blocks of 64-bit words. It uses 16 bits per key and is capped at 32 MB.
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64
_MAX_BLOCKS = 2**18


def screen(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a `suspect` flag that is true for all rows matching the materialized `keys_df`, plus some false positives.

    Uses a Bloom filter, so rows with the same key get the same flag. The filter size is capped so that it can be
    broadcast; exceeding its capacity only raises the false positive rate.
    """
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    key_hash = F.xxhash64(*keys_df.columns).alias("key_hash")
    position_exprs = [
        f"pmod(key_hash >> 32, {num_blocks}) AS key_block",
        f"int(pmod(key_hash >> 18, {_WORDS_PER_BLOCK})) AS key_word",
        " | ".join(
            f"shiftleft(1L, int((key_hash >> {shift}) & 63))" for shift in (0, 6, 12)
        )
        + " AS key_bits",
    ]
    words_sql = ", ".join(
        f"bit_or(if(key_word = {word}, key_bits, 0))"
        for word in range(_WORDS_PER_BLOCK)
    )
    bloom_df = (
        keys_df.select(key_hash)
        .selectExpr(*position_exprs)
        .groupBy("key_block")
        .agg(F.expr(f"array({words_sql}) AS key_words"))
    )
    probed_df = (
        df.select("*", key_hash)
        .selectExpr("*", *position_exprs)
        .join(F.broadcast(bloom_df), "key_block", "left")
    )
    return probed_df.select(
        *df.columns,
        F.expr("(key_words[key_word] & key_bits) <=> key_bits").alias("suspect"),
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match the materialized `keys_df`. Matching is exact and null-safe."""
    if keys_df.count() <= _SMALL_KEY_SET_THRESHOLD:
        return _null_safe_join(df, F.broadcast(keys_df), "left_semi")
    return _null_safe_join(
        screen(df, keys_df).filter("suspect").drop("suspect"),
        keys_df.hint("merge"),
        "left_semi",
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`: the exact complement of `semi_join_keys`."""
    if keys_df.count() <= _SMALL_KEY_SET_THRESHOLD:
        return _null_safe_join(df, F.broadcast(keys_df), "left_anti")
    flagged_df = screen(df, keys_df)
    false_positives_df = _null_safe_join(
        flagged_df.filter("suspect"), keys_df.hint("merge"), "left_anti"
    )
    return (
        flagged_df.filter("NOT suspect").unionByName(false_positives_df).drop("suspect")
    )


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"keys.{name}"))
        for name in keys_df.columns
    ]
    return df.alias("rows").join(keys_df.alias("keys"), join_conditions, how)
