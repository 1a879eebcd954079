"""Blank templates that define the slots and days to forecast."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SLOTS_PER_DAY
from slotcast.functions.dates import in_month, month_start, shift_month
from slotcast.operators.calendar import join_by_date
from slotcast.operators.totals import drop_null_keys, repartition_by_post


def build_day_template(
    history: DataFrame, calendar: DataFrame, month: date
) -> DataFrame:
    """Build one row per calendar date in `month` for each post that reported in the previous month."""
    dates = (
        calendar.filter(in_month(month))
        .agg(F.sort_array(F.collect_set("work_date")))
        .first()[0]
    )
    active_posts = (
        drop_null_keys(history.filter(in_month(shift_month(month, -1))), ["post_id"])
        .select("post_id")
        .distinct()
    )
    return repartition_by_post(active_posts).select(
        F.explode(F.lit(dates).cast("array<date>")).alias("work_date"),
        "post_id",
        F.lit(None).cast("long").alias("amount"),
    )


def build_slot_template(day_template: DataFrame) -> DataFrame:
    """Explode each template day into its 48 slots."""
    periods = F.explode(F.sequence(F.lit(1), F.lit(SLOTS_PER_DAY)))
    return day_template.select(*DAY_KEY, periods.alias("periods"), "amount")


def check_coverage(
    slot_template: DataFrame,
    day_template: DataFrame,
    calendar: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Report template contents and calendar and history coverage for each date and post in either template."""
    template_summary = (
        slot_template.unionByName(day_template, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("periods").alias("slots"),
            F.bool_or(F.col("periods").isNull()).alias("in_day_template"),
            F.count("amount").alias("prefilled"),
        )
    )
    first_reports = (
        drop_null_keys(history, DAY_KEY)
        .groupBy("post_id")
        .agg(F.min("work_date").alias("first_report"))
    )
    return (
        join_by_date(
            template_summary,
            calendar.select("work_date", F.lit(True).alias("in_calendar")),
            how="left",
        )
        .join(first_reports, "post_id", "left")
        .select(
            *template_summary.columns,
            "in_calendar",
            (F.col("first_report") < month_start()).alias("has_history")
        )
        .fillna(False)
    )
