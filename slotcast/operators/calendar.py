"""Operators for the work calendar (`work_date, day_type`). Workday swaps mean day type can't be derived from weekday."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import DAY_TYPES, HOLIDAY, WORKING_DAY_TYPES
from slotcast.functions.codes import day_type_code
from slotcast.sources.storage import broadcast_if_small


def join_by_date(
    df: DataFrame, lookup: DataFrame, on: str = "work_date", how: str = "inner"
) -> DataFrame:
    """Broadcast-join a lookup table with at most one row per date, without shuffling `df`.

    The lookup's size is bounded by the date range (36,525 rows per century) regardless of data volume, so it is
    safe to broadcast. Broadcasting also avoids skew from a hot date or month.
    """
    return df.join(F.broadcast(lookup), on, how)


def with_day_type(df: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Add `day_type` and its code `wkd`. Dates missing from the calendar are dropped unless `how` is 'left'."""
    return join_by_date(df, calendar.withColumn("wkd", day_type_code()), how=how)


def filter_by_day_types(
    df: DataFrame, calendar: DataFrame, day_types: Sequence[str] = DAY_TYPES
) -> DataFrame:
    """Apply `with_day_type`, keeping only dates of the given day types (all known types by default)."""
    return with_day_type(df, calendar.filter(F.col("day_type").isin(*day_types)))


def audit(calendar: DataFrame) -> DataFrame:
    """Return every date in the calendar's range with a `status` of 'ok', 'unknown_code' or 'missing'."""
    date_range = calendar.agg(
        F.sequence(F.min("work_date"), F.max("work_date")).alias("dates")
    )
    status_df = calendar.select(
        "work_date",
        F.nullif("day_type", F.lit("")).alias("day_type"),
        day_type_code().alias("wkd"),
        F.when(day_type_code().isNull(), "unknown_code")
        .otherwise("ok")
        .alias("status"),
    )
    dates = date_range.select(F.explode("dates").alias("work_date"))
    return join_by_date(dates, status_df, how="left").fillna({"status": "missing"})


def with_holiday_distances(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add days since the last holiday and until the next, and the month's elapsed and remaining workdays."""
    holiday_date = F.when(F.col("day_type") == HOLIDAY, F.col("work_date"))
    workday_count = F.count_if(F.col("day_type").isin(WORKING_DAY_TYPES))
    month_window = Window.partitionBy(F.trunc("work_date", "month"))
    elapsed_workdays = workday_count.over(month_window.orderBy("work_date"))
    distances = _extend_calendar(calendar, df).select(
        "work_date",
        F.datediff(
            "work_date", F.max(holiday_date).over(Window.orderBy("work_date"))
        ).alias("days_since_holiday"),
        F.datediff(
            F.min(holiday_date).over(Window.orderBy(F.desc("work_date"))), "work_date"
        ).alias("days_to_holiday"),
        elapsed_workdays.cast("int").alias("workdays_done"),
        (workday_count.over(month_window) - elapsed_workdays)
        .cast("int")
        .alias("workdays_left"),
    )
    return df.join(broadcast_if_small(distances), "work_date")


def with_workday_sequence(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `is_workday`, the cumulative count `workdays_through`, and the previous and next workday."""
    is_workday = F.coalesce(F.col("day_type").isin(WORKING_DAY_TYPES), F.lit(False))
    workday_date = F.when(is_workday, F.col("work_date"))
    asc_window = Window.orderBy("work_date")
    desc_window = Window.orderBy(F.desc("work_date"))
    sequence = _extend_calendar(calendar, df).select(
        "work_date",
        is_workday.alias("is_workday"),
        F.count(workday_date).over(asc_window).alias("workdays_through"),
        F.max(workday_date)
        .over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous_workday"),
        F.min(workday_date)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_workday"),
    )
    return df.join(broadcast_if_small(sequence), "work_date")


def _extend_calendar(calendar: DataFrame, df: DataFrame) -> DataFrame:
    """Add missing dates from `df` to the calendar. With one row per date, an unpartitioned window is safe."""
    return calendar.join(df.select("work_date").distinct(), "work_date", "full")
