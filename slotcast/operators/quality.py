"""Data quality checks on the volume history before it is used for training."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SLOT_KEY, VOLUME_KEY
from slotcast.functions.amounts import total
from slotcast.functions.codes import (
    bitmap_position,
    is_valid_slot,
    is_well_formed_biz_type,
)
from slotcast.functions.dates import before_month, month_start
from slotcast.operators.calendar import (
    join_by_date,
    with_day_type,
    with_workday_sequence,
)
from slotcast.operators.cleaning import flag_possible_duplicates
from slotcast.operators.splitting import validation_size
from slotcast.operators.totals import BIZ_TYPE_DAY_KEY, day_bitmask, drop_null_keys
from slotcast.operators.trend import LAGS
from slotcast.sources.storage import stage

OUTLIER_MIN_TOTALS = 10
OUTLIER_DEVIATIONS = 6


def count_defects(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count rows per post for each defect type. Duplicates are grouped first, so each distinct row is checked once."""
    distinct_rows = history.groupBy(*VOLUME_KEY, "amount").agg(
        F.count("*").alias("copies")
    )
    joined = join_by_date(
        distinct_rows,
        calendar.select("work_date", F.lit(True).alias("listed")),
        how="left",
    )
    defect_conditions = {
        "null_key_rows": F.expr(
            " OR ".join(f"{column} IS NULL" for column in VOLUME_KEY)
        ),
        "null_amounts": F.col("amount").isNull(),
        "negative_amounts": F.col("amount") < 0,
        "bad_slots": ~is_valid_slot(),
        "bad_types": ~is_well_formed_biz_type(F.col("biz_type")),
        "off_calendar": F.col("work_date").isNotNull() & F.col("listed").isNull(),
    }
    return joined.groupBy("post_id").agg(
        F.sum("copies").alias("row_count"),
        *[
            total(F.when(condition, F.col("copies"))).alias(name)
            for name, condition in defect_conditions.items()
        ],
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
    )


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return duplicate keys and flag those with conflicting amounts. Null counts as a distinct amount."""
    is_partially_null = F.count("amount").between(1, F.count("*") - 1)
    return (
        flag_possible_duplicates(drop_null_keys(history, VOLUME_KEY), BIZ_TYPE_DAY_KEY)
        .filter("suspect")
        .groupBy(*VOLUME_KEY)
        .agg(
            F.count("*").alias("copies"),
            (is_partially_null | ~F.min("amount").eqNullSafe(F.max("amount"))).alias(
                "is_conflict"
            ),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.sum("amount").alias("total_amount"),
        )
        .filter("copies > 1")
    )


def check_grain(history: DataFrame) -> DataFrame:
    """Check, per post, that every reported slot has each of the post's business types exactly once.

    A day's slots are counted with a bitmap. They arrive together, so partial aggregation is effective even when
    a task reads only a few days.
    """
    word, bit = bitmap_position("periods")
    daily_bitmaps = stage(
        drop_null_keys(history, SLOT_KEY)
        .groupBy(*BIZ_TYPE_DAY_KEY, word)
        .agg(F.count("*").alias("rows"), F.bit_or(bit).alias("slots"))
    )
    post_counts = (
        daily_bitmaps.groupBy(*DAY_KEY, "word")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.bit_count("slots")).alias("keys"),
            F.bit_or("slots").alias("slots"),
        )
        .groupBy("post_id")
        .agg(
            F.sum("rows").alias("raw_rows"),
            F.sum(F.bit_count("slots")).alias("slot_rows"),
            F.sum("keys").alias("keys"),
        )
    )
    biz_type_counts = (
        daily_bitmaps.select("post_id", "biz_type")
        .distinct()
        .groupBy("post_id")
        .agg(F.count("*").alias("biz_types"))
    )
    missing = F.col("slot_rows") * F.col("biz_types") - F.col("keys")
    surplus = F.col("raw_rows") - F.col("keys")
    return post_counts.join(biz_type_counts, "post_id").select(
        "post_id",
        "raw_rows",
        "slot_rows",
        "biz_types",
        (F.col("raw_rows") / F.col("biz_types")).alias("implied_slot_rows"),
        missing.alias("missing_rows"),
        surplus.alias("surplus_rows"),
        ((missing == 0) & (surplus == 0)).alias("is_complete"),
    )


def find_reporting_gaps(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of workdays without a report between each post's first and last report.

    Each gap is derived from the reports on either side, so the missing days are never generated.
    """
    reports = with_workday_sequence(
        drop_null_keys(history, DAY_KEY).select(*DAY_KEY).distinct(), calendar
    )
    post_window = Window.partitionBy("post_id").orderBy("work_date")
    is_first_or_last = (
        F.lag("work_date").over(post_window).isNull()
        | F.lead("work_date").over(post_window).isNull()
    )
    gap_boundaries = reports.withColumn(
        "bounds_gap", F.col("is_workday") | is_first_or_last
    ).filter("bounds_gap")
    workdays_before = F.col("workdays_through") - F.col("is_workday").cast("long")
    return gap_boundaries.select(
        "post_id",
        F.lag("next_workday").over(post_window).alias("gap_start"),
        F.col("previous_workday").alias("gap_end"),
        (workdays_before - F.lag("workdays_through").over(post_window)).alias(
            "missed_days"
        ),
    ).filter("missed_days > 0")


def find_slot_outliers(slots: DataFrame) -> DataFrame:
    """Find totals more than six median absolute deviations from the median for their post, slot and day type.

    A group has at most one total per date, so it is small enough to process as a single array.
    """
    groups = (
        slots.repartition("post_id", "periods")
        .groupBy("post_id", "periods", "day_type")
        .agg(F.collect_list(F.struct("work_date", "amount")).alias("totals"))
        .filter(F.size("totals") >= OUTLIER_MIN_TOTALS)
    )

    def abs_deviation(slot: Column) -> Column:
        return F.abs(slot["amount"] - F.col("median_amount"))

    threshold = OUTLIER_DEVIATIONS * F.greatest("mad", F.lit(1.0))
    return (
        groups.withColumn("median_amount", _median(F.col("totals.amount")))
        .withColumn("mad", _median(F.transform("totals", abs_deviation)))
        .select(
            "*",
            F.inline(F.filter("totals", lambda slot: abs_deviation(slot) > threshold)),
        )
        .select(*SLOT_KEY, "day_type", "amount", "median_amount", "mad")
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    count = F.size(values)
    lower = F.get(sorted_values, F.shiftright(count - 1, 1))
    upper = F.get(sorted_values, F.shiftright(count, 1))
    return (lower.cast("double") + upper) / 2


def count_rows_by_stage(
    history: DataFrame, calendar: DataFrame, horizon: DataFrame, month: date
) -> DataFrame:
    """Count rows and posts at each pipeline stage, from the raw history to the train, validation and horizon sets."""
    has_slot_key = "post_id IS NOT NULL AND periods IS NOT NULL"
    conditions = {
        "slots": has_slot_key,
        "in_calendar": f"{has_slot_key} AND listed",
        "coded": f"{has_slot_key} AND wkd IS NOT NULL",
    }
    slot_counts = [
        F.bit_count(day_bitmask(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    monthly_counts = stage(
        with_day_type(
            history.filter(before_month(month)),
            calendar.withColumn("listed", F.lit(True)),
            "left",
        )
        .groupBy("post_id", month_start(), "periods")
        .agg(F.count("*").alias("raw"), *slot_counts)
    )
    months = monthly_counts.filter("in_calendar > 0").select("month_start").distinct()
    lag_availability = months.withColumn(
        "has_lags", F.row_number().over(Window.orderBy("month_start")) > len(LAGS)
    )
    post_counts = (
        join_by_date(monthly_counts, lag_availability, "month_start", "left")
        .withColumn("usable", F.when(F.col("has_lags"), F.col("coded")))
        .groupBy("post_id")
        .agg(
            *[
                total(name).alias(name)
                for name in ["raw", "slots", "in_calendar", "usable"]
            ]
        )
        .withColumn("validation", validation_size(F.col("usable")))
        .withColumn("train", F.col("usable") - F.col("validation"))
    )
    return _aggregate_stage_counts(post_counts).unionByName(
        _aggregate_stage_counts(
            horizon.groupBy("post_id").agg(F.count("*").alias("horizon"))
        )
    )


def _aggregate_stage_counts(post_counts: DataFrame) -> DataFrame:
    """Aggregate per-post counts and unpivot the stage columns to one row per stage, even if the input is empty."""
    stage_counts = [
        F.struct(
            F.lit(name).alias("stage"),
            total(name).alias("row_count"),
            F.count(F.when(F.col(name) > 0, F.col("post_id"))).alias("posts"),
        )
        for name in post_counts.drop("post_id").columns
    ]
    return post_counts.agg(F.array(*stage_counts).alias("sizes")).select(
        F.inline("sizes")
    )
