"""Monthly levels, their lags, and the slot-level trend features built from them.

Lags are computed on monthly aggregates and joined back, so no window function runs over slot rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import SLOT_KEY
from slotcast.functions.amounts import integer_divide
from slotcast.functions.dates import (
    before_month,
    format_month_key,
    month_number,
    month_start,
    shift_month,
)
from slotcast.operators.calendar import join_by_date, with_day_type
from slotcast.operators.totals import (
    POST_MONTH_KEY,
    drop_null_keys,
    monthly_slot_sums,
    with_month_no,
)


def lag_names(count: int) -> list[str]:
    """Return the lag column names for the previous `count` months. `month_0`, the row's own month, is excluded."""
    return [f"month_{lag}" for lag in range(1, count + 1)]


LAG_COUNT = 6
LAGS = lag_names(LAG_COUNT)
CALENDAR_INPUTS = ["periods", "wkd"]
TREND_INPUTS = [*CALENDAR_INPUTS, "month_0", *LAGS]
# A month's own level is unknown at prediction time, so forecasting models exclude it.
FORECAST_INPUTS = [*CALENDAR_INPUTS, *LAGS]


def with_calendar_features(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `wkd` and `month_start`, keeping only rows whose date is in the calendar."""
    return with_day_type(df, calendar.select("*", month_start())).select(
        *df.columns, "wkd", "month_start"
    )


def aggregate_history_to_cells(
    history: DataFrame, calendar: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate volume on calendar dates into cells: `slots` and `amount` by post, month, slot, day type and `group_cols`.

    Slot totals in a cell share all features, so cells are sufficient for levels, scalers and squared-error fits.
    """
    return monthly_slot_sums(
        with_day_type(drop_null_keys(history, [*SLOT_KEY, *group_cols]), calendar),
        "wkd",
        *group_cols,
    )


def aggregate_slots_to_cells(slots: DataFrame) -> DataFrame:
    """Aggregate precomputed dated slot totals into monthly cells."""
    return slots.groupBy("post_id", "month_start", "periods", "wkd").agg(
        F.count("*").alias("slots"), F.sum("amount").alias("amount")
    )


def union_with_horizon(slots: DataFrame, horizon: DataFrame) -> DataFrame:
    """Union history and horizon rows, flagged with `is_horizon` so that nothing depends on row order."""
    return slots.withColumn("is_horizon", F.lit(False)).unionByName(
        horizon.withColumn("is_horizon", F.lit(True))
    )


def monthly_levels_from_cells(cells: DataFrame) -> DataFrame:
    """Compute `month_0`, each month's mean slot total across all posts, truncated toward zero."""
    return cells.groupBy("month_start").agg(
        integer_divide(F.sum("amount"), F.sum("slots")).alias("month_0")
    )


def monthly_levels_from_slots(slots: DataFrame) -> DataFrame:
    """Compute monthly levels from dated slot totals."""
    return monthly_levels_from_cells(slots.withColumn("slots", F.lit(1)))


def append_placeholder_month(levels: DataFrame, month: date) -> DataFrame:
    """Append the forecast month with a placeholder level of 0, so that its lags are computed too."""
    single_row = levels.sparkSession.range(0, 1, numPartitions=1)
    return levels.unionByName(
        single_row.select(
            month_start(F.lit(month)), F.lit(0).cast("long").alias("month_0")
        )
    )


def with_row_lags(
    months: DataFrame,
    value_col: str,
    partition_cols: Sequence[str] = (),
    lags: int = LAG_COUNT,
) -> DataFrame:
    """Add `lags` row-based lags of `value_col` per partition, skipping missing months. Requires one row per month."""
    window = Window.partitionBy(*partition_cols).orderBy("month_start")
    return months.withColumns(
        {
            name: F.lag(value_col, offset).over(window)
            for offset, name in enumerate(lag_names(lags), 1)
        }
    )


def calendar_month_lag(
    value_col: str, months: int, partition_cols: Sequence[str]
) -> Column:
    """Return `value_col` from exactly `months` calendar months earlier in the partition, or null if that month is missing."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(month_number("month_start"))
        .rangeBetween(-months, -months)
    )
    return F.max(value_col).over(window)


def build_trend_table(
    levels: DataFrame, month: date, lags: int = LAG_COUNT
) -> DataFrame:
    """Return `month_0` and its lags for every month with a level and for the forecast month."""
    return with_row_lags(append_placeholder_month(levels, month), "month_0", lags=lags)


def format_trend_table(trend: DataFrame) -> DataFrame:
    """Format the trend table for reporting, with each month's string key and chronological position."""
    return trend.select(
        "month_start",
        format_month_key("month_start").alias("year_month"),
        F.row_number().over(Window.orderBy("month_start")).alias("position"),
        F.col("month_0").alias("month_amount"),
        *LAGS,
    )


def upsert_trend_month(
    formatted_trend: DataFrame, history: DataFrame, calendar: DataFrame, month: date
) -> DataFrame:
    """Upsert a new or redelivered `month` into a formatted trend table.

    History is read only for that month and any earlier months that the table does not cover yet.
    """
    placeholder_month = formatted_trend.agg(F.max("month_start")).first()[0]
    first_month = min(placeholder_month, month)
    next_month = shift_month(month, 1)
    new_levels = monthly_levels_from_cells(
        aggregate_history_to_cells(
            history.filter(~before_month(first_month) & before_month(next_month)),
            calendar,
        )
    )
    unchanged = formatted_trend.filter(
        (F.col("month_start") < placeholder_month)
        & ~F.col("month_start").between(first_month, month)
    )
    levels = unchanged.select(
        "month_start", F.col("month_amount").alias("month_0")
    ).unionByName(new_levels)
    return format_trend_table(
        build_trend_table(levels, max(placeholder_month, next_month))
    )


def with_trend(df: DataFrame, trend: DataFrame) -> DataFrame:
    """Left-join the trend columns on `month_start`."""
    return join_by_date(df, trend, "month_start", "left")


def join_trend_and_drop_incomplete(df: DataFrame, trend: DataFrame) -> DataFrame:
    """Join the trend columns and drop rows with missing features: the first six months and unknown day types."""
    return drop_null_keys(with_trend(df, trend), ["wkd", *LAGS])


def build_trend_features(
    slots: DataFrame, horizon: DataFrame, month: date
) -> DataFrame:
    """Build the nine trend features for every complete history row and every horizon row.

    Levels and rows reuse the same shuffle of slot totals, so the history is scanned once and nothing is persisted.
    """
    trend = build_trend_table(monthly_levels_from_slots(slots), month)
    features = union_with_horizon(
        join_trend_and_drop_incomplete(slots, trend),
        with_trend(horizon.fillna({"amount": 0}), trend),
    )
    return features.select(*SLOT_KEY, "is_horizon", "wkd", "month_0", *LAGS, "amount")


def with_post_monthly_lags(slots: DataFrame) -> DataFrame:
    """Add the post's mean slot total for each of the previous six calendar months."""
    lags = {
        name: calendar_month_lag("month_amount", lag, ["post_id"])
        for lag, name in enumerate(LAGS, 1)
    }
    return _join_on_post_month(
        slots, monthly_post_means(slots).withColumns(lags)
    ).select(*slots.columns, *LAGS)


def daily_trend(days: DataFrame) -> DataFrame:
    """Add the post's mean daily amount for the row's month and for the previous six months with data."""
    monthly_means = with_row_lags(monthly_post_means(days), "month_amount", ["post_id"])
    return _join_on_post_month(days, monthly_means).select(
        "post_id", "work_date", "amount", "month_amount", *LAGS
    )


def monthly_post_means(df: DataFrame) -> DataFrame:
    """Compute `month_amount`, the mean amount by post and month."""
    return df.groupBy("post_id", month_start()).agg(
        F.avg("amount").alias("month_amount")
    )


def _join_on_post_month(df: DataFrame, monthly_means: DataFrame) -> DataFrame:
    return with_month_no(df).join(
        with_month_no(monthly_means, "month_start"), POST_MONTH_KEY
    )
