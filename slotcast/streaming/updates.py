"""Streaming jobs for the change feed of corrections and deletes, which has duplicate and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SLOT_MINUTES, VOLUME_KEY
from slotcast.functions.codes import bitmap_position, is_valid_slot
from slotcast.operators.totals import drop_null_keys
from slotcast.operators.updates import winners
from slotcast.plans.shared_sql import LATEST_UPDATES_CTE
from slotcast.sources.storage import resolve_output_dir
from slotcast.sources.tables import Tables
from slotcast.streaming.runner import upsert_stream

LATE_AFTER_SECONDS = 86_400


def stream_latest_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest update for each volume key. An older message never overwrites a newer one."""
    latest_df = winners(Tables(spark, data_dir).stream("volume_updates")).drop(
        "received_at"
    )
    return upsert_stream(
        latest_df,
        VOLUME_KEY,
        f"{resolve_output_dir(spark, output_dir)}/live_latest_updates",
    )


STREAM_LATEST_UPDATES_SQL = f"WITH {LATEST_UPDATES_CTE} SELECT * FROM winners"


def aggregate_received_messages(updates_df: DataFrame) -> DataFrame:
    """Compute ID bitmaps of all messages and of late messages, plus the maximum delay, per received date and post.

    Bitwise OR is idempotent, so map-side aggregation removes duplicates regardless of their number or arrival time.
    `dropDuplicates` would shuffle all duplicates of a message to one task.
    """
    days_sql = "bigint(datediff(date(received_at), work_date))"
    minutes_sql = f"({days_sql} * 24 + hour(received_at)) * 60 + minute(received_at) - periods * {SLOT_MINUTES}"
    delay_seconds = F.expr(f"({minutes_sql}) * 60 + second(received_at)")
    word_index, bit_mask = bitmap_position("update_id")
    return (
        drop_null_keys(updates_df, DAY_KEY)
        .filter(is_valid_slot())
        .groupBy(
            F.col("received_at").cast("date").alias("received_date"),
            "post_id",
            word_index,
        )
        .agg(
            F.bit_or(bit_mask).alias("ids"),
            F.bit_or(
                F.when(delay_seconds > LATE_AFTER_SECONDS, bit_mask).otherwise(0)
            ).alias("late_ids"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def stream_late_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the delay from slot end to report arrival per received date and post, counting duplicates once."""
    bitmaps_df = aggregate_received_messages(
        Tables(spark, data_dir).stream("volume_updates")
    )
    stored_df = upsert_stream(
        bitmaps_df,
        ["received_date", "post_id", "word"],
        f"{resolve_output_dir(spark, output_dir)}/live_delays",
    )
    return stored_df.groupBy("received_date", "post_id").agg(
        F.sum(F.bit_count("ids")).alias("updates"),
        F.sum(F.bit_count("late_ids")).alias("late_updates"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


STREAM_LATE_REPORTS_SQL = """
WITH messages AS (
    SELECT DISTINCT update_id, received_at::DATE AS received_date, post_id,
           date_diff('second', work_date + to_minutes(30 * periods), date_trunc('second', received_at)) AS delay
    FROM volume_updates WHERE work_date IS NOT NULL AND post_id IS NOT NULL AND periods BETWEEN 1 AND 48)
SELECT received_date, post_id, count(*) AS updates, count(*) FILTER (delay > 86400) AS late_updates,
       max(delay) AS max_delay_seconds
FROM messages GROUP BY ALL
"""
