"""Volume aggregations at key, slot and day granularity.

Every job starts with one of these aggregations. Map-side partial aggregation mitigates skew from hot posts:
regardless of business types or duplicate rows, a post is reduced to at most one row per date and slot.
Per-post windows and collected lists are safe after these aggregations and are never used before them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SLOT_KEY, SLOTS
from slotcast.functions.amounts import total
from slotcast.functions.codes import bitmap_position, is_valid_slot
from slotcast.functions.dates import month_number, month_start
from slotcast.session import effective_shuffle_partitions

POST_MONTH_KEY = ["post_id", "month_no"]
BIZ_TYPE_DAY_KEY = [*DAY_KEY, "biz_type"]

# Slots per packed row; must be a power of two.
SLOTS_PER_PACK = 8


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any `key` column. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))


def repartition_by_post(totals: DataFrame) -> DataFrame:
    """Repartition by post with an explicit count, since AQE coalesces small partitions regardless of downstream work."""
    return totals.repartition(
        effective_shuffle_partitions(totals.sparkSession), "post_id"
    )


def with_month_no(df: DataFrame, date_col: str = "work_date") -> DataFrame:
    """Add `month_no`, the join key between rows and their monthly aggregates.

    The key is non-nullable. A nullable key would add a filter to only one side of the join, preventing the two
    sides from reusing their common scan and shuffle.
    """
    return df.withColumn("month_no", F.coalesce(month_number(date_col), F.lit(0)))


def pack_start_and_offset() -> tuple[Column, Column]:
    """Return the start of a slot's packed row (`first_slot`) and the slot's offset within it (`place`)."""
    return F.col("periods").bitwiseAND(-SLOTS_PER_PACK).alias("first_slot"), F.col(
        "periods"
    ).bitwiseAND(SLOTS_PER_PACK - 1).alias("place")


def packed_totals(
    history: DataFrame, key: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate by `key` and `first_slot` into an `amounts` array of eight adjacent slots, null for slots with no rows.

    Compared with grouping by slot, packing halves the runtime and shuffle size on large inputs and needs far fewer
    streaming state rows. Each entry in `extra_aggs` is a named SQL aggregate that produces another array column.
    """

    def build_packed_array(aggregate: str) -> Column:
        slot_exprs = (
            f"{aggregate} FILTER (WHERE periods & {SLOTS_PER_PACK - 1} = {offset})"
            for offset in range(SLOTS_PER_PACK)
        )
        return F.expr(f"array({', '.join(slot_exprs)})")

    aggregates = {"amounts": "sum(coalesce(amount, 0))", **extra_aggs}
    first_slot, _ = pack_start_and_offset()
    return (
        drop_null_keys(history, [*key, "periods"])
        .groupBy(*key, first_slot)
        .agg(
            *[
                build_packed_array(aggregate).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
    )


def _unpack_totals(
    packed: DataFrame, key: Sequence[str], *extra_cols: str
) -> DataFrame:
    return (
        packed.select("*", F.posexplode("amounts").alias("place", "amount"))
        .filter("amount IS NOT NULL")
        .selectExpr(
            *key,
            "first_slot + place AS periods",
            "amount",
            *[f"{name}[place] AS {name}" for name in extra_cols],
        )
    )


def key_totals(
    history: DataFrame, related: DataFrame | None = None, **extra_aggs: str
) -> DataFrame:
    """Sum `amount` by date, post, business type and slot, collapsing duplicate keys into one row.

    Each entry in `extra_aggs` is a named SQL aggregate over the `related` rows with the same key, null if none match.
    Those rows are packed like the history, so the join needs no additional shuffle of the history totals.

    The result is rebalanced by month, ready for writing. That shuffle runs before the totals are unpacked.
    """
    packed = packed_totals(history, BIZ_TYPE_DAY_KEY)
    if related is not None:
        packed_related = packed_totals(related, BIZ_TYPE_DAY_KEY, **extra_aggs).drop(
            "amounts"
        )
        packed = packed.join(
            packed_related.hint("shuffle_hash"),
            [*BIZ_TYPE_DAY_KEY, "first_slot"],
            "left",
        )
    return _unpack_totals(
        packed.select("*", month_start()).hint("rebalance", "month_start"),
        BIZ_TYPE_DAY_KEY,
        *extra_aggs,
    )


def slot_totals(history: DataFrame, **extra_aggs: str) -> DataFrame:
    """Sum `amount` by date, post and slot, and compute any named SQL aggregates in `extra_aggs`."""
    return _unpack_totals(
        packed_totals(history, DAY_KEY, **extra_aggs), DAY_KEY, *extra_aggs
    )


def slot_totals_by_post(history: DataFrame) -> DataFrame:
    """Return slot totals partitioned by post. The shuffle runs before the totals are unpacked."""
    return _unpack_totals(
        packed_totals(history, DAY_KEY).repartition("post_id"), DAY_KEY
    )


def slot_totals_with_counts(history: DataFrame) -> DataFrame:
    """Return slot totals with `source_rows`, the number of input rows in each total."""
    return slot_totals(history, source_rows="count(*)")


def day_bitmask(condition: str = "true") -> Column:
    """Return an aggregate that sets a bit for each day with a row matching `condition`. Groups must not span months."""
    return F.expr(f"bit_or(if({condition}, shiftleft(1L, dayofmonth(work_date)), 0))")


def monthly_slot_sums(history: DataFrame, *group_cols: str) -> DataFrame:
    """Return the count (`slots`) and sum (`amount`) of slot totals by post, month, slot and `group_cols`.

    Counting days with a bitmask avoids computing the slot totals first. This takes one small shuffle instead of
    two large ones and, as a single aggregation, also supports streaming.
    """
    return (
        drop_null_keys(history, SLOT_KEY)
        .groupBy("post_id", month_start(), "periods", *group_cols)
        .agg(
            F.bit_count(day_bitmask()).cast("long").alias("slots"),
            total().alias("amount"),
        )
    )


def daily_totals(history: DataFrame) -> DataFrame:
    """Sum `amount` by date and post. Rows with a null slot are dropped, so daily totals match the slot totals."""
    return (
        drop_null_keys(history, SLOT_KEY).groupBy(*DAY_KEY).agg(total().alias("amount"))
    )


def daily_totals_with_counts(history: DataFrame) -> DataFrame:
    """Return daily totals with `slots`, the distinct slot count. A bitmap lets a day's slots shuffle as one row."""
    word, bit = bitmap_position("periods")
    bitmaps = (
        drop_null_keys(history, SLOT_KEY)
        .groupBy(*DAY_KEY, word)
        .agg(F.bit_or(bit).alias("seen"), total().alias("amount"))
    )
    return bitmaps.groupBy(*DAY_KEY).agg(
        F.sum(F.bit_count("seen")).alias("slots"), F.sum("amount").alias("amount")
    )


def monthly_totals(history: DataFrame) -> DataFrame:
    """Sum `amount` by post and month. The result equals the sum of the month's daily totals."""
    return (
        drop_null_keys(history, SLOT_KEY)
        .groupBy("post_id", month_start())
        .agg(total().alias("amount"))
    )


def distinct_daily_amounts(history: DataFrame) -> DataFrame:
    """Return the distinct amounts per date and post. A bitmap stores and shuffles up to 64 amounts as one row.

    A null amount is encoded as the first bit of a word with a null index.
    """
    word, bit = bitmap_position("amount")
    bitmaps = (
        drop_null_keys(history, DAY_KEY)
        .groupBy(*DAY_KEY, word)
        .agg(F.coalesce(F.bit_or(bit), F.lit(1)).alias("seen"))
    )
    set_bits = bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS place").filter(
        "bit_get(seen, place) = 1"
    )
    return set_bits.selectExpr(*DAY_KEY, "shiftleft(word, 6) + place AS amount")


def daily_distinct_sums(history: DataFrame) -> DataFrame:
    """Sum the distinct amounts by date and post. For example, 5, 5 and 3 give 8."""
    return (
        distinct_daily_amounts(history).groupBy(*DAY_KEY).agg(total().alias("amount"))
    )


def slot_curves(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate by `key` into `curve`, an ordered array of the 48 slot sums, null where no amount was reported.

    Aggregating directly into the array takes one shuffle; computing slot totals first would take two.
    """
    sum_exprs = ", ".join(
        f"sum(amount) FILTER (WHERE periods = {slot})" for slot in SLOTS
    )
    return (
        drop_null_keys(history, key)
        .filter(is_valid_slot())
        .groupBy(*key)
        .agg(F.expr(f"array({sum_exprs})").alias("curve"))
    )
