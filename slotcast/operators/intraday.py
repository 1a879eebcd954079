"""Intraday distribution of volume across slots."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SLOTS, SLOTS_PER_DAY
from slotcast.functions.amounts import (
    array_sum,
    ratio_if_positive,
    total,
    fill_nulls_with_zero,
)
from slotcast.functions.dates import month_start
from slotcast.operators.totals import drop_null_keys, slot_curves
from slotcast.operators.trend import calendar_month_lag


def day_profile(history: DataFrame, day: date, post_id: str) -> DataFrame:
    """Return volume by slot for one post on one date."""
    day_df = drop_null_keys(history, ["periods"]).filter(
        (F.col("work_date") == day) & (F.col("post_id") == post_id)
    )
    return day_df.groupBy("periods").agg(total().alias("amount"))


def typical_day_profiles(slots: DataFrame) -> DataFrame:
    """Compute the mean, exact median, maximum and share of daily volume per post, day type and slot."""
    slot_stats = slots.groupBy("post_id", "day_type", "periods").agg(
        F.count("*").alias("days"),
        F.avg("amount").alias("mean_amount"),
        F.median("amount").alias("median_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("amount").alias("amount"),
    )
    day_total = F.sum("amount").over(Window.partitionBy("post_id", "day_type"))
    return slot_stats.withColumn("share", F.try_divide("amount", day_total)).drop(
        "amount"
    )


def peak_hours(history: DataFrame) -> DataFrame:
    """Find each day's busiest two consecutive slots, taking the earliest on ties. Missing slots count as 0."""
    days = slot_curves(history, DAY_KEY).select(
        *DAY_KEY, fill_nulls_with_zero("curve").alias("slots")
    )
    hour_totals = F.zip_with(
        F.slice("slots", 1, SLOTS_PER_DAY - 1),
        F.slice("slots", 2, SLOTS_PER_DAY),
        lambda a, b: a + b,
    )
    days = days.withColumns({"hours": hour_totals, "day_amount": array_sum("slots")})
    peak = F.array_max("hours")
    return days.select(
        *DAY_KEY,
        F.array_position("hours", peak).cast("int").alias("start_slot"),
        peak.alias("hour_amount"),
        "day_amount",
        ratio_if_positive(peak, F.col("day_amount")).alias("share"),
    )


def interpolate_day_curves(history: DataFrame) -> DataFrame:
    """Return 48 amounts per day, linearly interpolated between reported slots and zero-padded at both ends."""
    points = F.transform(
        "curve",
        lambda x, i: F.struct(
            (i + 1).alias("periods"), x.cast("double").alias("amount")
        ),
    )
    reported_points = F.filter(points, lambda point: point["amount"].isNotNull())
    days = slot_curves(drop_null_keys(history, ["amount"]), DAY_KEY).withColumn(
        "points", reported_points
    )
    num_points = F.size("points")
    first = F.element_at("points", 1)
    last = F.element_at("points", -1)
    segments = F.zip_with(
        F.slice("points", 1, num_points - 1),
        F.slice("points", 2, num_points - 1),
        _interpolate_linear,
    )
    amounts = F.concat(
        F.array_repeat(F.lit(0.0), first["periods"] - 1),
        F.flatten(segments),
        F.array(last["amount"]),
        F.array_repeat(F.lit(0.0), SLOTS_PER_DAY - last["periods"]),
    )
    return days.select(
        *DAY_KEY,
        amounts.alias("amounts"),
        num_points.alias("reported_slots"),
        (last["periods"] - first["periods"] + 1 - num_points).alias(
            "interpolated_slots"
        ),
    )


def _interpolate_linear(left: Column, right: Column) -> Column:
    """Linearly interpolate amounts from `left` (inclusive) to `right` (exclusive)."""
    num_steps = right["periods"] - left["periods"]
    delta = right["amount"] - left["amount"]
    return F.transform(
        F.sequence(F.lit(0), num_steps - 1),
        lambda step: left["amount"] + delta * step / num_steps,
    )


def day_shapes(history: DataFrame) -> DataFrame:
    """Sum positive slot totals per date and post that has any, and add `shape`, each of the 48 slots' share."""
    days = slot_curves(history, DAY_KEY).withColumn(
        "curve", F.transform("curve", lambda x: F.greatest(x, F.lit(0)))
    )
    return _normalize_curves(days)


def shape_drift(history: DataFrame) -> DataFrame:
    """Compute the month-over-month overlap of each post's intraday distribution, using positive slot totals."""
    sum_exprs = ", ".join(f"sum(greatest(curve[{slot - 1}], 0))" for slot in SLOTS)
    daily_curves = slot_curves(history, DAY_KEY)
    monthly_curves = daily_curves.groupBy("post_id", month_start()).agg(
        F.expr(f"array({sum_exprs})").alias("curve")
    )
    lagged_df = _normalize_curves(monthly_curves).withColumn(
        "previous", calendar_month_lag("shape", 1, ["post_id"])
    )

    def get_peak_slot(shape_col: str) -> Column:
        return F.array_position(shape_col, F.array_max(shape_col)).cast("int")

    return drop_null_keys(lagged_df, ["previous"]).select(
        "post_id",
        "month_start",
        array_sum(
            F.zip_with("shape", "previous", lambda a, b: F.least(a, b)), "double"
        ).alias("overlap"),
        get_peak_slot("shape").alias("peak_slot"),
        get_peak_slot("previous").alias("previous_peak_slot"),
    )


def _normalize_curves(curves: DataFrame) -> DataFrame:
    """Replace each non-negative `curve` with its total `amount` and normalized `shape`. Drop zero-volume curves."""
    nonzero_curves = curves.withColumn("amount", array_sum("curve")).filter(
        "amount > 0"
    )
    return nonzero_curves.withColumn(
        "shape", F.transform("curve", lambda x: x / F.col("amount"))
    ).drop("curve")
