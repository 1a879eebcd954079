"""Whitespace tokenization and frequency-prefixed word hashes that sort rare words first."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets for word counts, sized so that the corpus-wide counts fit in each task's CPU cache.
# Bucket collisions can make the ordering less accurate but do not affect results.
FREQUENCY_BUCKETS = 2**16

# Number of low-order bits that hold the word's hash. The bits above them hold its frequency level.
_HASH_BITS = 58
_NON_SPACE_WHITESPACE = "\t\n\x0b\x0c\r"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(_pieces(text), "")


def compute_frequency_levels(df: DataFrame, text: Column) -> DataFrame:
    """Return a single array of log-scaled frequency levels (0 to 31), one per bucket, stored in the high bits."""
    words = df.select(F.explode(_pieces(text)).alias("word")).filter("word != ''")
    word_buckets = words.select(_hash_bucket(F.col("word")).alias("slot"))
    all_buckets = df.sparkSession.range(FREQUENCY_BUCKETS, numPartitions=1).selectExpr(
        "int(id)"
    )
    log_counts = (
        word_buckets.union(all_buckets)
        .groupBy("slot")
        .agg(F.floor(2 * F.log2(F.count("*"))).alias("steps"))
    )
    packed_counts = log_counts.selectExpr(
        "sort_array(collect_list(slot * 128 + steps)) AS slots", "min(steps) AS fewest"
    )
    return packed_counts.selectExpr(
        f"transform(slots, k -> shiftleft(least(k % 128 - fewest, 31), {_HASH_BITS})) AS levels"
    )


def word_hashes(text: Column, levels: Column) -> Column:
    """Hash each full word and prefix its frequency level. Non-nullable elements let Spark sort without boxing."""

    def hash_word(word: Column) -> Column:
        level = F.coalesce(F.get(levels, _hash_bucket(word)), F.lit(0).cast("long"))
        return level.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 64 - _HASH_BITS))

    return F.transform(split_words(text), hash_word)


def _pieces(text: Column) -> Column:
    """Tokenize text, keeping empty tokens. A byte search and a single-character split are much faster than a regex."""
    has_other_whitespace = reduce(
        or_,
        (
            F.contains(text.cast("binary"), F.lit(char.encode()))
            for char in _NON_SPACE_WHITESPACE
        ),
    )
    return F.split(
        F.when(
            has_other_whitespace,
            F.regexp_replace(text, f"[{_NON_SPACE_WHITESPACE}]", " "),
        ).otherwise(text),
        " ",
    )


def _hash_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(FREQUENCY_BUCKETS - 1)
