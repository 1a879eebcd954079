"""Exact Jaccard self-join of token sets, using a filter-and-verify approach.

The filter step shuffles all set signatures by bucket and finds the few that pass the filters with any other set. Only
those candidates are paired and verified. The join checks whether a set has an earlier match rather than listing all
its matches, so a large cluster of similar sets never expands into all of its pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.joins import (
    split_by_key_membership,
    top_by_count,
    salted_join,
    materialize,
)
from slotcast.llm.set_filters import DIFFERING_BITS, SetFilters

# Buckets estimated to hold at least this many sets skip the filter step, which would process each in a single task.
HOT_BUCKET_THRESHOLD = 20_000
# Maximum number of hot buckets to broadcast, largest first. The rest are filtered like any other bucket.
MAX_HOT_BUCKETS = 500_000
# Sample one in this many sets to detect hot buckets. This only affects where sets are compared, not the result.
CROWD_SAMPLE = 64
# Approximate number of comparisons per set and bucket in the first round.
INITIAL_CANDIDATES = 8


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Self-join of set signatures keyed by a unique `number`. Matches are verified on their content's `members`."""

    filters: SetFilters
    members: Callable[[Column], Column]

    def suspects(self, signatures: DataFrame) -> DataFrame:
        """Return the `number` of each set that may match another, which includes both sides of every true match."""
        sample = self.filters.entries(
            signatures.filter(F.pmod(F.xxhash64("number"), CROWD_SAMPLE) == 0)
        )
        bucket_sizes = sample.groupBy("bucket").agg(
            (F.count("*") * CROWD_SAMPLE).alias("sets")
        )
        hot_buckets = top_by_count(
            materialize(bucket_sizes.filter(F.col("sets") >= HOT_BUCKET_THRESHOLD)),
            "sets",
            MAX_HOT_BUCKETS,
        )
        entries = self.filters.entries(signatures)
        if hot_buckets.isEmpty():
            return self._screened(entries).distinct()
        hot_entries, regular_entries = (
            entries.join(F.broadcast(hot_buckets), "bucket", how)
            for how in ["left_semi", "left_anti"]
        )
        return (
            self._screened(regular_entries)
            .union(hot_entries.select("number"))
            .distinct()
        )

    def with_earlier_match(
        self, signatures: DataFrame, contents: DataFrame
    ) -> DataFrame:
        """Return the `number` of each set that matches a set with a smaller number.

        `contents` must be a materialized `number, content` table. In a large bucket, each set is first compared with
        a small random sample and only its best candidate is verified. Unmatched sets are retried against
        progressively larger samples, and finally the whole bucket.
        """
        entries = self.filters.entries(signatures)
        large_buckets = materialize(
            entries.groupBy("bucket")
            .agg(F.count("*").alias("crowd"))
            .filter(f"crowd > {INITIAL_CANDIDATES}")
        )
        entries = materialize(
            salted_join(
                entries, large_buckets, ["bucket"], "crowd", "number", "left"
            ).fillna(1, "crowd")
        )
        pending = entries
        matches_by_round = []
        sample_size = INITIAL_CANDIDATES
        while not matches_by_round or not pending.isEmpty():
            candidates = materialize(self._candidates(pending, entries, sample_size))
            matches_by_round.append(materialize(self._verified(candidates, contents)))
            pending = materialize(
                pending.filter(F.col("crowd") > sample_size).join(
                    matches_by_round[-1], "number", "left_anti"
                )
            )
            entries = entries.filter(F.col("crowd") > sample_size)
            sample_size = 4 * sample_size**2
        return reduce(DataFrame.union, matches_by_round)

    def _screened(self, entries: DataFrame) -> DataFrame:
        """Return the `number` of each entry that may match another. Both join sides share a plan and so one shuffle."""
        join_condition = self.filters.may_match() & F.expr("a.number != b.number")
        return (
            entries.alias("a")
            .join(entries.alias("b").hint("merge"), join_condition, "left_semi")
            .select("number")
        )

    def _candidates(
        self, pending: DataFrame, entries: DataFrame, sample_size: int
    ) -> DataFrame:
        """Return `number, earlier` pairs: all from buckets of up to `sample_size` sets, otherwise each set's best."""
        sampled = entries.filter(
            F.pmod(F.xxhash64("bucket", "number"), F.col("crowd")) < sample_size
        )
        pairs = pending.alias("a").join(
            sampled.alias("b"), self.filters.may_match() & F.expr("b.number < a.number")
        )
        grouped_pairs = pairs.groupBy(
            "a.number", F.expr(f"if(a.crowd <= {sample_size}, b.number, NULL)")
        )
        return grouped_pairs.agg(
            F.expr(f"min_by(b.number, {DIFFERING_BITS}) AS earlier")
        ).select("number", "earlier")

    def _verified(self, candidates: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the `number` of each true match in the materialized `candidates`, shuffling only their contents."""
        numerator, denominator = self.filters.threshold.as_integer_ratio()
        later_contents = split_by_key_membership(contents, candidates, "number")[0]
        earlier_contents = split_by_key_membership(
            contents.selectExpr("number AS earlier", "content AS other"),
            candidates,
            "earlier",
        )[0]
        token_sets = F.struct(
            self.members(F.col("content")).alias("ours"),
            self.members(F.col("other")).alias("theirs"),
        )
        pairs = (
            candidates.join(earlier_contents, "earlier")
            .join(later_contents, "number")
            .select("number", F.inline(F.array(token_sets)))
        )
        overlap_sql = "size(array_intersect(ours, theirs))"
        matches = pairs.filter(
            f"{denominator + numerator}L * {overlap_sql} >= {numerator}L * (size(ours) + size(theirs))"
        )
        return matches.select("number").distinct()
