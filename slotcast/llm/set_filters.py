"""Prefix, length and positional filters for a Jaccard similarity join (Xiao et al. 2008), plus a bitmap filter.

With tokens globally ordered rarest first, two similar sets must share a token within their short prefixes. Each token
also flips one bit of a 128-bit bitmap, so the Hamming distance between bitmaps is a lower bound on the number of
differing tokens (Sandes et al. 2020). None of the filters produces false negatives.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hamming distance between the bitmaps of entries `a` and `b`.
DIFFERING_BITS = (
    "(bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits))"
)


@dataclass(frozen=True)
class SetFilters:
    """Candidate filters for a Jaccard similarity of at least `threshold`. Overlap bounds use integer arithmetic."""

    threshold: Fraction

    def outline(self) -> list[Column]:
        """Return a set's signature columns (size, bitmap, prefix) from sorted `tokens` with 38 random low bits."""
        bitmap_template = "aggregate(tokens, 0L, (bits, token) -> if(token & 64 = {}, bits ^ shiftleft(1L, token & 63), bits))"
        prefix_size = F.expr(
            f"int(size(tokens) - {self._least_overlap('size(tokens)')} + 1)"
        )
        return [
            F.size("tokens").alias("size"),
            F.expr(bitmap_template.format(0)).alias("low_bits"),
            F.expr(bitmap_template.format(64)).alias("high_bits"),
            F.slice("tokens", 1, prefix_size).alias("prefix"),
        ]

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Explode numbered signatures into one row per `bucket`. `remaining` counts tokens from the bucket's token on.

        A bucket combines a prefix token and an overlap range. The overlap required for a match is the same for both
        sets, and lies between a set's minimum overlap and its `remaining` count. That interval spans at most two
        ranges, so sets of very different sizes are never compared.
        """
        bucket_sql = f"int(shiftright(token, 7) & {2**31 - 1}) - range AS bucket"
        return (
            signatures.selectExpr(
                "*", f"{self._range(self._least_overlap('size'))} AS lowest"
            )
            .selectExpr("*", "posexplode(prefix) AS (position, token)")
            .selectExpr("*", "size - position AS remaining")
            .selectExpr(
                "*", f"explode(sequence(lowest, {self._range('remaining')})) AS range"
            )
            .selectExpr(
                bucket_sql, "number", "size", "remaining", "low_bits", "high_bits"
            )
        )

    def may_match(self) -> Column:
        """Return the join condition: `a` and `b` share a bucket and pass the bitmap, length and positional filters."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(
            f"""a.bucket = b.bucket
            AND {denominator + numerator}L * {DIFFERING_BITS} <= {denominator - numerator}L * (a.size + b.size)
            AND {denominator}L * least(a.size, b.size) >= {numerator}L * greatest(a.size, b.size)
            AND {denominator + numerator}L * least(a.remaining, b.remaining) >= {numerator}L * (a.size + b.size)"""
        )

    def _least_overlap(self, size_sql: str) -> str:
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"(({size_sql} * {numerator}L + {denominator - 1}) DIV {denominator})"

    def _range(self, overlap_sql: str) -> str:
        """Return SQL for an overlap's range index. Each range is slightly wider than [minimum overlap, set size]."""
        return f"int(ln({overlap_sql}) / {math.log(1.2 / self.threshold)!r}D)"
