"""Streaming aggregations over incoming volume rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SLOT_KEY
from slotcast.functions.amounts import integer_divide, total
from slotcast.functions.codes import is_valid_slot
from slotcast.functions.dates import month_start, slot_start
from slotcast.operators.totals import slot_totals_with_counts, drop_null_keys
from slotcast.plans.shared_sql import SLOTS_CTE
from slotcast.sources.storage import resolve_output_dir
from slotcast.sources.tables import Tables
from slotcast.streaming.runner import upsert_stream


def stream_slot_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update slot totals from incoming volume rows, including late-arriving ones."""
    slots_df = slot_totals_with_counts(Tables(spark, data_dir).stream("volume_history"))
    return upsert_stream(
        slots_df, SLOT_KEY, f"{resolve_output_dir(spark, output_dir)}/live_slot_totals"
    )


STREAM_SLOT_TOTALS_SQL = f"WITH {SLOTS_CTE} SELECT work_date, post_id, periods, amount, source_rows FROM slots"


def compute_monthly_post_levels(history_df: DataFrame) -> DataFrame:
    """Compute the slot count, total volume and truncated mean slot volume per post and month.

    Chained streaming aggregations require a watermark. Each monthly group therefore tracks its distinct slots in
    a set, with at most one integer per day and slot, and needs no state for individual slot totals.
    """
    slot_of_month = F.col("periods").cast("long") * 32 + F.dayofmonth("work_date")
    return (
        drop_null_keys(history_df, SLOT_KEY)
        .groupBy("post_id", month_start())
        .agg(
            F.size(F.collect_set(slot_of_month)).cast("long").alias("slots"),
            total().alias("amount"),
        )
        .withColumn("month_amount", integer_divide("amount", "slots"))
    )


def stream_monthly_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each post's monthly mean slot volume, the input to its trend features."""
    levels_df = compute_monthly_post_levels(
        Tables(spark, data_dir).stream("volume_history")
    )
    return upsert_stream(
        levels_df,
        ["post_id", "month_start"],
        f"{resolve_output_dir(spark, output_dir)}/live_monthly_levels",
    )


STREAM_MONTHLY_LEVEL_SQL = f"""
WITH {SLOTS_CTE}
SELECT post_id, month_start, count(*) AS slots, sum(amount)::BIGINT AS amount,
       (sum(amount) // count(*))::BIGINT AS month_amount
FROM slots GROUP BY post_id, month_start
"""


def compute_sliding_load(history_df: DataFrame) -> DataFrame:
    """Sum each post's volume over two-hour windows that start on the hour, including those that span midnight."""
    valid_df = (
        drop_null_keys(history_df, DAY_KEY)
        .filter(is_valid_slot())
        .withColumn("slot_start", slot_start())
    )
    windowed_df = valid_df.groupBy(
        "post_id", F.window("slot_start", "2 hours", "1 hour")
    ).agg(total().alias("amount"), F.count("*").alias("source_rows"))
    start = F.col("window.start")
    return windowed_df.select(
        "post_id",
        start.cast("date").alias("start_date"),
        F.hour(start).alias("start_hour"),
        "amount",
        "source_rows",
    )


def stream_sliding_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each post's volume over two-hour windows that slide by one hour."""
    load_df = compute_sliding_load(Tables(spark, data_dir).stream("volume_history"))
    return upsert_stream(
        load_df,
        ["post_id", "start_date", "start_hour"],
        f"{resolve_output_dir(spark, output_dir)}/live_load",
    )


STREAM_SLIDING_LOAD_SQL = """
WITH windowed AS (
    SELECT post_id, amount, work_date + to_hours((periods - 1) // 2 - unnest([0, 1])) AS opens FROM volume_history
    WHERE work_date IS NOT NULL AND post_id IS NOT NULL AND periods BETWEEN 1 AND 48)
SELECT post_id, opens::DATE AS start_date, hour(opens)::INT AS start_hour,
       coalesce(sum(amount), 0)::BIGINT AS amount, count(*) AS source_rows
FROM windowed GROUP BY ALL
"""
