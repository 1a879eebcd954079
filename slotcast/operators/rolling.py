"""Lags and trailing means over slot totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import SLOT_KEY
from slotcast.functions.amounts import integer_divide
from slotcast.functions.dates import format_slash_date, month_start
from slotcast.operators.calendar import join_by_date, with_day_type
from slotcast.operators.ordering import with_global_row_number
from slotcast.operators.totals import (
    POST_MONTH_KEY,
    pack_start_and_offset,
    with_month_no,
)
from slotcast.session import effective_shuffle_partitions
from slotcast.sources.storage import checkpoint, stage

TRAILING_ROWS = 200
TRAILING_DAYS = 28
LAG_DAYS = [1, 7, 28]
# About six years of data for a post that operates 24/7.
BLOCK_ROWS = 100_000


def with_slot_lags(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each slot's 1-, 7- and 28-day lags and its total on the previous day of the same day type.

    Totals are shuffled before any columns are added, and a post's adjacent slots go to the same partition.
    They were aggregated together, so they stay contiguous and compress well.
    """
    first_slot, _ = pack_start_and_offset()
    # Double the partitions: slot groups distribute less evenly than single slots, and each task buffers two sorts.
    num_partitions = 2 * effective_shuffle_partitions(slots.sparkSession)
    repartitioned = slots.repartition(num_partitions, "post_id", first_slot).select(
        "*", first_slot
    )
    partition_cols = ["post_id", "periods", "first_slot"]
    slot_window = Window.partitionBy(*partition_cols).orderBy("day_no")
    day_type_window = Window.partitionBy(*partition_cols, "day_type").orderBy(
        "work_date"
    )
    last_same_type = F.when(
        F.col("day_type").isNotNull(), F.lag("amount").over(day_type_window)
    )
    # Apply this window first so that no sort includes both the day type and the lag columns.
    enriched = with_day_type(repartitioned, calendar, "left").withColumn(
        "last_same_type", last_same_type
    )
    return enriched.withColumn("day_no", F.unix_date("work_date")).select(
        *slots.columns,
        *[
            F.max("amount")
            .over(slot_window.rangeBetween(-days, -days))
            .alias(f"lag_{days}d")
            for days in LAG_DAYS
        ],
        "last_same_type",
    )


def with_trailing_means(slots: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the post's mean over its last 200 totals, and the same slot's mean over the last 28 days.

    The 200-row mean uses the difference of two running totals; a sliding frame would sum 200 rows for each row.
    """
    block_window = Window.partitionBy("post_id", "block").orderBy("day_no", "periods")
    slot_window = Window.partitionBy("post_id", "block", "periods").orderBy("day_no")
    frame_total = F.col("running_total") - F.lag(
        "running_total", TRAILING_ROWS, 0
    ).over(block_window)
    return (
        _split_into_overlapping_blocks(slots, block_rows)
        .withColumn("day_no", F.unix_date("work_date"))
        .withColumn(
            "running_total",
            F.sum("amount").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "mean_200",
            frame_total
            / F.least(F.row_number().over(block_window), F.lit(TRAILING_ROWS)),
        )
        .withColumn(
            "mean_28d",
            F.avg("amount").over(slot_window.rangeBetween(1 - TRAILING_DAYS, 0)),
        )
        .filter("NOT is_copy")
        .select(*slots.columns, "mean_200", "mean_28d")
    )


def _split_into_overlapping_blocks(slots: DataFrame, block_rows: int) -> DataFrame:
    """Split each post's totals on month boundaries into blocks of about `block_rows` rows to limit skew.

    A month is also replicated into each block that starts fewer than 200 rows after it. This includes the month
    immediately before a block, so both the row frame and the date range frame are complete.
    """
    slots_with_month = with_month_no(slots)
    post_window = Window.partitionBy("post_id")
    monthly_counts = (
        slots_with_month.groupBy(*POST_MONTH_KEY)
        .count()
        .withColumn("through", F.sum("count").over(post_window.orderBy("month_no")))
    )
    primary_block = F.expr(f"(through - count) div {block_rows}")
    lookahead_window = post_window.orderBy("through").rangeBetween(0, TRAILING_ROWS - 1)
    overlapping_blocks = F.collect_set(F.expr(f"through div {block_rows}")).over(
        lookahead_window
    )
    # Most posts fit in block 0. Omitting months that are only in that block keeps the lookup small, and usually empty.
    default_blocks = F.array(F.lit(0).cast("long"))
    month_blocks = monthly_counts.select(
        *POST_MONTH_KEY,
        F.array_union(F.array(primary_block), overlapping_blocks).alias("blocks"),
    )
    return (
        slots_with_month.join(
            stage(month_blocks.filter(F.col("blocks") != default_blocks)),
            POST_MONTH_KEY,
            "left",
        )
        .select(
            *slots.columns,
            F.posexplode(F.coalesce("blocks", default_blocks)).alias(
                "copy_no", "block"
            ),
        )
        .withColumn("is_copy", F.col("copy_no") > 0)
    )


def smoothed_monthly_level(
    slots: DataFrame,
    calendar: DataFrame,
    dates_as_text: bool,
    window_size: int = TRAILING_ROWS,
) -> DataFrame:
    """Globally order the slot totals on calendar dates and average the monthly level over the last `window_size` rows.

    `dates_as_text` sorts dates as unpadded strings: 2020/1/10 before 2020/1/2, October before February.
    In either order, a month's rows are contiguous and share a level, so the mean differs from the level only in the
    month's first rows. Those means are computed from each month's position range, avoiding a window over all rows.
    """
    date_window = Window.orderBy(
        format_slash_date("work_date") if dates_as_text else "work_date"
    )
    date_ranks = calendar.select(
        "work_date", F.row_number().over(date_window).alias("date_rank")
    )
    numbered = with_global_row_number(
        join_by_date(slots, date_ranks), ["date_rank", "post_id", "periods"]
    ).select("*", month_start())
    month_ranges = checkpoint(
        numbered.groupBy("month_start").agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            integer_divide(F.sum("amount"), F.count("*")).alias("month_amount"),
        )
    )
    # There are at most `window_size` rows per month, which bounds the broadcast size.
    boundary_means = F.broadcast(
        _compute_month_boundary_means(month_ranges, window_size)
    )
    return (
        join_by_date(numbered, month_ranges, "month_start")
        .join(boundary_means, "position", "left")
        .select(
            *SLOT_KEY,
            "position",
            "month_amount",
            F.coalesce("mean", "month_amount").alias("rolling_mean"),
        )
    )


def _compute_month_boundary_means(
    month_ranges: DataFrame, window_size: int
) -> DataFrame:
    """Compute the trailing `mean` at each month's first `window_size` positions, where frames overlap earlier months."""
    position = F.col("position")

    def add_overlap(acc: Column, month_range: Column) -> Column:
        overlap = F.least(month_range["last"], position) - F.greatest(
            month_range["first"] - 1, position - window_size
        )
        return acc + F.greatest(overlap, F.lit(0)) * month_range["month_amount"].cast(
            "double"
        )

    mean = F.aggregate("recent", F.lit(0.0), add_overlap) / F.least(
        position, F.lit(window_size)
    )
    lookback_window = Window.orderBy("first").rowsBetween(1 - window_size, 0)
    return (
        month_ranges.withColumn(
            "recent",
            F.collect_list(F.struct("first", "last", "month_amount")).over(
                lookback_window
            ),
        )
        .withColumn(
            "position",
            F.explode(
                F.sequence("first", F.least("last", F.col("first") + window_size - 1))
            ),
        )
        .select(position, mean.alias("mean"))
    )
