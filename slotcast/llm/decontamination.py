"""Detect benchmark passages in training documents using spaced seeds (Ma, Tromp and Li 2002) in pure Spark SQL.

A mask selects which words of a short span are hashed, so a copy with substituted words still shares hashes with
its source. Each seed hit is then verified by comparing the surrounding words.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.corpus import null_to_empty, normalized_words, select_texts
from slotcast.llm.joins import BROADCAST_KEYS, materialize, filter_by_verdicts


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria for an overlap: `window` consecutive words with at most `substitutions` mismatches.

    Items too short for this rule match if they appear in full, with one substitution allowed for items of at least
    `min_edited_words` words. In a mask, `#` marks a hashed word. For every placement of substitutions in a window,
    at least one mask must fit without hashing a substituted word.
    """

    window: int = 13
    substitutions: int = 2
    min_edited_words: int = 8
    masks: Sequence[str] = ("#####-#", "#-##---###")

    def __post_init__(self):
        if self.min_edited_words < 2 or not all(
            mask.startswith("#") for mask in self.masks
        ):
            raise ValueError(
                "Masks must start with #, and an item needs two words to have one substituted."
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a passage whose words {substituted} are substituted."
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def agreeing(self) -> int:
        """Minimum number of matching words per window. The masks may miss items of this length or shorter."""
        return self.window - self.substitutions

    @property
    def lead(self) -> int:
        """Maximum lookback, in words, from a hit to the start of its window or of a short item's first half."""
        return max(
            self.window - 1 - min(offsets[-1] for offsets in self.offsets),
            self.agreeing // 2,
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    seeds_per_pass: int = BROADCAST_KEYS,
) -> DataFrame:
    """Return `row, item_id, word_no` for each verified hit, where `word_no` is the 1-based position in the document.

    Benchmark seeds are broadcast in blocks of about `seeds_per_pass`, with one document scan per block, so only
    positions with a seed hit are shuffled. Short items are also hashed as a single n-gram, or as two if a
    substitution is allowed, so that at least one n-gram still matches exactly.
    """
    items = benchmark.select("item_id", null_to_empty("text").alias("text"))
    length = F.col("length")
    allowed_edits = F.when(
        length >= config.min_edited_words, min(config.substitutions, 1)
    ).otherwise(0)
    ngram_size = F.when(
        length.between(1, config.agreeing), F.floor(length / (allowed_edits + 1))
    )
    lengths = items.select(F.size(normalized_words(F.col("text"))).alias("length"))
    ngram_sizes = sorted(
        size for (size,) in lengths.select(ngram_size).distinct().collect() if size
    )
    is_item_ngram = (F.col("piece") == ngram_size) & (
        (F.col("word_no") - 1) % ngram_size == 0
    )
    item_seeds = _generate_seeds(items, "item_id", config, ngram_sizes, padding=0)
    item_seeds = item_seeds.filter(
        (length > 0) & (F.col("piece").isNull() | is_item_ngram)
    )
    min_matches = F.least(length - allowed_edits, F.lit(config.agreeing)).alias(
        "needed"
    )
    item_seeds = materialize(
        item_seeds.select(
            "seed", "item_id", min_matches, F.col("context").alias("source")
        ).distinct()
    )
    num_passes = max(math.ceil(item_seeds.count() / seeds_per_pass), 1)
    blocks = [
        item_seeds.select("seed").filter(F.pmod("seed", num_passes) == i).distinct()
        for i in range(num_passes)
    ]
    doc_seeds = _generate_seeds(
        select_texts(docs), "row", config, ngram_sizes, padding=1
    )
    hits = reduce(
        DataFrame.union,
        [doc_seeds.join(F.broadcast(block), "seed", "left_semi") for block in blocks],
    )
    verified = hits.join(item_seeds, "seed").filter(
        _max_matching_words(config) >= F.col("needed")
    )
    return verified.select("row", "item_id", "word_no")


def find_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find the benchmark items (`item_id, text`) that overlap each document.

    Returns `doc_id, contaminated, item_ids, first_word_no, row`, one row per input row (empty for empty input).
    Matching ignores case, whitespace and punctuation, and texts are not truncated. Null or empty text on either side
    never matches, and an empty benchmark flags no documents. Rows with null or duplicate document IDs are evaluated
    on their own text. Duplicate items count once. An item with a null ID flags the document but is omitted from
    `item_ids`. Other columns are ignored.
    """
    matches = find_overlaps(docs, benchmark, config).groupBy("row")
    matches = matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.min("word_no").alias("first_word_no"),
    )
    return (
        select_texts(docs)
        .select("row", "doc_id")
        .join(matches, "row", "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.coalesce("items", F.array()).alias("item_ids"),
            "first_word_no",
            "row",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `find_contaminated` would flag, preserving all input columns."""
    return filter_by_verdicts(
        docs,
        find_overlaps(docs, benchmark, config).select(
            "row", F.lit(False).alias("kept")
        ),
    )


def _generate_seeds(
    df: DataFrame,
    key: str,
    config: OverlapConfig,
    ngram_sizes: Sequence[int],
    padding: int,
) -> DataFrame:
    """Generate one `seed` per word position and mask, with the surrounding word hashes as `context`.

    Also generates a contiguous n-gram seed for each of `ngram_sizes`, with its size in `piece`. Texts are padded at
    both ends with `padding`, which must differ between documents and benchmark items so that it never matches.
    """
    left_pad, right_pad = (
        F.array_repeat(F.lit(padding).cast("long"), count)
        for count in [config.lead, config.window]
    )
    word_hashes = F.transform(
        normalized_words(F.col("text")), lambda word: F.xxhash64(word)
    )
    padded = df.select(key, F.concat(left_pad, word_hashes, right_pad).alias("words"))
    length = (F.size("words") - config.lead - config.window).alias("length")
    positions = padded.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.greatest(length, F.lit(1)))).alias("word_no"),
    )
    seeds = [
        F.xxhash64(
            F.lit(seed_no),
            *(
                F.get("words", F.col("word_no") + (config.lead - 1 + k))
                for k in offsets
            ),
        )
        for seed_no, offsets in enumerate([*config.offsets, *map(range, ngram_sizes)])
    ]
    context = F.slice("words", F.col("word_no"), config.lead + config.window).alias(
        "context"
    )
    ngram_size = F.get(
        F.array(*map(F.lit, ngram_sizes)).cast("array<int>"),
        F.col("seed_no") - len(config.masks),
    ).alias("piece")
    seeds_df = positions.select(
        "*", F.posexplode(F.array(*seeds)).alias("seed_no", "seed")
    )
    return seeds_df.select(key, "word_no", "seed", ngram_size, length, context)


def _max_matching_words(config: OverlapConfig) -> Column:
    """Return the maximum number of matching words between `context` and `source` in any one window."""
    positions = range(config.lead + config.window)
    match_bits = sum(
        F.shiftleft((F.get("context", k) == F.get("source", k)).cast("long"), k)
        for k in positions
    )
    windows = [((1 << config.window) - 1) << start for start in range(config.lead + 1)]
    counts = F.transform(
        F.array(match_bits),
        lambda bits: F.array(*(F.bit_count(bits.bitwiseAND(w)) for w in windows)),
    )
    return F.array_max(F.flatten(counts))
