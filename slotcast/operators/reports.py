"""Volume reports by month, day type and business type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import NORMAL_WORKDAY
from slotcast.functions.amounts import ratio_if_positive, total
from slotcast.functions.dates import month_start
from slotcast.operators.calendar import filter_by_day_types
from slotcast.operators.ordering import with_global_row_number, with_running_total
from slotcast.operators.totals import drop_null_keys
from slotcast.operators.trend import calendar_month_lag


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the `row_count` of each non-null value and its `position` by descending frequency."""
    counts = (
        drop_null_keys(df, [column])
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return with_global_row_number(counts, [F.desc("row_count"), column])


def distinct_amounts(history: DataFrame, *group_cols: str) -> DataFrame:
    """Return the exact distinct count of amounts, including null, and the row count."""
    filtered = drop_null_keys(history, group_cols) if group_cols else history
    return (
        filtered.groupBy(*group_cols, "amount")
        .count()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("distinct_amounts"), total("count").alias("row_count"))
    )


def resample_monthly(daily_totals: DataFrame) -> DataFrame:
    """Average each post's daily totals by month, labelled by month end. Includes empty months in its date range."""
    monthly_means = daily_totals.groupBy("post_id", month_start()).agg(
        F.count("*").alias("days"), F.avg("amount").alias("mean")
    )
    next_month_with_data = F.lead("month_start").over(
        Window.partitionBy("post_id").orderBy("month_start")
    )
    month_ranges = monthly_means.withColumn(
        "through", F.coalesce(F.add_months(next_month_with_data, -1), "month_start")
    )
    filled = month_ranges.withColumn(
        "month",
        F.explode(F.sequence("month_start", "through", F.expr("INTERVAL 1 MONTH"))),
    )
    has_data = F.col("month") == F.col("month_start")
    return filled.select(
        "post_id",
        F.last_day("month").alias("month_end"),
        F.when(has_data, F.col("days")).otherwise(0).alias("days"),
        F.when(has_data, F.col("mean")).alias("mean_amount"),
    )


def monthly_growth(monthly_totals: DataFrame) -> DataFrame:
    """Add the year-to-date total and the month-over-month and year-over-year ratios."""
    ratios = monthly_totals.withColumns(
        {
            "month_ratio": ratio_if_positive(
                F.col("amount"), calendar_month_lag("amount", 1, ["post_id"])
            ),
            "year_ratio": ratio_if_positive(
                F.col("amount"), calendar_month_lag("amount", 12, ["post_id"])
            ),
        }
    )
    year_to_date = F.sum("amount").over(
        Window.partitionBy("post_id", F.year("month_start")).orderBy("month_start")
    )
    return ratios.select(
        *monthly_totals.columns,
        year_to_date.alias("year_to_date"),
        "month_ratio",
        "year_ratio",
    )


def day_type_effects(daily_totals: DataFrame) -> DataFrame:
    """Compare each day type's volume with the post's normal workdays in the same month."""
    workday_amount = F.when(F.col("day_type") == NORMAL_WORKDAY, F.col("amount"))
    baseline = F.avg(workday_amount).over(
        Window.partitionBy("post_id", F.trunc("work_date", "month"))
    )
    return (
        daily_totals.repartition("post_id")
        .withColumn("base", baseline)
        .filter("base > 0")
        .groupBy("post_id", "day_type")
        .agg(
            F.count("*").alias("days"),
            F.avg("amount").alias("mean_amount"),
            (F.sum("amount") / F.sum("base")).alias("ratio"),
        )
    )


def biz_type_mix(history: DataFrame) -> DataFrame:
    """Compute the rank and share of each business type per post and month.

    The number of types per post is unbounded, so ranking is distributed across tasks instead of using one window.
    """
    biz_type_totals = (
        drop_null_keys(history, ["work_date", "post_id", "biz_type"])
        .groupBy("post_id", month_start(), "biz_type")
        .agg(total().alias("amount"))
    )
    ranked = with_running_total(
        biz_type_totals,
        "amount",
        ["post_id", "month_start"],
        [F.desc("amount"), "biz_type"],
    )
    return ranked.select(
        *biz_type_totals.columns,
        F.col("position").cast("int"),
        ratio_if_positive(F.col("amount"), F.col("group_total")).alias("share"),
        ratio_if_positive(F.col("running_total"), F.col("group_total")).alias(
            "cumulative_share"
        ),
    )


def volume_cube(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate slot totals with a known day type into a cube over month, post and day type.

    Rolling up posts by date first leaves one row per date in every group. A plain count then gives the distinct
    dates, and the cube expands only daily rows.
    """
    daily_totals = slots.groupingSets(
        [["work_date", "post_id"], ["work_date"]], "work_date", "post_id"
    ).agg(
        F.count("*").alias("slots"),
        F.sum("amount").alias("amount"),
        F.max("amount").alias("peak"),
    )
    grouping_sets = [["month_start", "day_type"], ["month_start"], ["day_type"], []]
    return (
        filter_by_day_types(daily_totals, calendar)
        .select("*", month_start())
        .groupingSets(
            [["post_id", *group_cols] for group_cols in grouping_sets],
            "month_start",
            "post_id",
            "day_type",
        )
        .agg(
            F.sum("slots").alias("slots"),
            F.count("*").alias("days"),
            F.sum("amount").alias("amount"),
            F.max("peak").alias("peak_slot_amount"),
        )
    )
