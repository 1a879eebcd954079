"""Ingestion jobs for volume files, the calendar and the templates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotcast.domain import FORECAST_MONTH
from slotcast.functions.dates import month_start
from slotcast.operators import calendar, deliveries, templates
from slotcast.plans.shared_sql import CALENDAR_CTE, VALIDATED_LINES_CTE
from slotcast.sources.csv_files import CRLF, store_csv, write_csv
from slotcast.sources.storage import append_missing, resolve_output_dir, stage, store
from slotcast.sources.tables import Tables


def ingest_volume_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load volume files into a typed table partitioned by month and quarantine invalid lines.

    Lines are keyed by file name and line number, so reloading all or part of a file is idempotent.
    """
    output_root = resolve_output_dir(spark, output_dir)
    validated_df = stage(deliveries.validate_lines(Tables(spark, data_dir).lines))
    append_missing(
        deliveries.rejected_lines(validated_df),
        f"{output_root}/quarantine",
        deliveries.LINE_KEY,
        "reason",
    )
    accepted_df = deliveries.accepted_rows(validated_df).select("*", month_start())
    return append_missing(
        accepted_df, f"{output_root}/volume", deliveries.LINE_KEY, "month_start"
    ).drop("month_start")


INGEST_VOLUME_FILES_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, work_date, f[2] AS post_id, nullif(f[3], '') AS biz_type,
       try_cast(f[4] AS INT) AS periods, try_cast(f[5] AS BIGINT) AS amount
FROM judged_lines WHERE outcome = 'accepted'
"""


def rejected_volume_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return rejected lines, partitioned by their first validation error, so senders can fix them."""
    rejected_df = deliveries.rejected_lines(
        deliveries.validate_lines(Tables(spark, data_dir).lines)
    )
    return store(
        rejected_df,
        f"{resolve_output_dir(spark, output_dir)}/rejected_lines",
        partition_by=["reason"],
    )


REJECTED_VOLUME_LINES_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, outcome AS reason, line_text FROM judged_lines WHERE outcome NOT IN ('skipped', 'accepted')
"""


def load_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the calendar to CSV, read it back, and flag missing dates and unknown day type codes."""
    path = f"{resolve_output_dir(spark, output_dir)}/work_calendar.csv"
    calendar_df = store_csv(Tables(spark, data_dir).read("work_calendar"), path, CRLF)
    return calendar.audit(calendar_df.toDF("work_date", "day_type"))


LOAD_CALENDAR_SQL = f"""
WITH {CALENDAR_CTE},
span AS (
    SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS work_date FROM calendar)
SELECT work_date, nullif(day_type, '') AS day_type, wkd,
       CASE WHEN calendar.work_date IS NULL THEN 'missing' WHEN wkd IS NULL THEN 'unknown_code' ELSE 'ok' END AS status
FROM span LEFT JOIN calendar USING (work_date)
"""


def check_templates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both templates to CSV and validate the files against each other, the calendar and the history."""
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    slot_template_df = store_csv(
        tables.slot_template, f"{output_root}/slot_template.csv", CRLF
    )
    day_template_df = store_csv(
        tables.day_template, f"{output_root}/day_template.csv", CRLF
    )
    return templates.check_coverage(
        slot_template_df, day_template_df, tables.calendar, tables.history
    )


CHECK_TEMPLATES_SQL = """
WITH slot_days AS (
    SELECT work_date, post_id, count(*) AS slots, count(amount) AS filled FROM slot_template GROUP BY ALL),
days AS (
    SELECT work_date, post_id, coalesce(slots, 0) AS slots, day_template.post_id IS NOT NULL AS in_day_template,
           coalesce(filled, 0) + (amount IS NOT NULL)::BIGINT AS prefilled
    FROM slot_days FULL JOIN day_template USING (work_date, post_id))
SELECT *, work_date IN (SELECT orig_dt FROM work_calendar) AS in_calendar,
       EXISTS (SELECT 1 FROM volume_history h
               WHERE h.post_id = days.post_id AND h.work_date < date_trunc('month', days.work_date)) AS has_history
FROM days
"""


def build_horizon_template(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
) -> DataFrame:
    """Write the month's blank slot and day templates for all active posts and return the slot template."""
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    day_template_df = templates.build_day_template(
        tables.history, tables.calendar, month
    )
    slot_template_df = templates.build_slot_template(day_template_df)
    write_csv(day_template_df, f"{output_root}/day_template.csv", CRLF)
    write_csv(slot_template_df, f"{output_root}/slot_template.csv", CRLF)
    return slot_template_df


BUILD_HORIZON_TEMPLATE_SQL = """
WITH active AS (
    SELECT DISTINCT post_id FROM volume_history
    WHERE post_id IS NOT NULL AND work_date BETWEEN DATE '2020-11-01' AND DATE '2020-11-30'),
december AS (SELECT orig_dt FROM work_calendar WHERE orig_dt BETWEEN DATE '2020-12-01' AND DATE '2020-12-31'),
days AS (SELECT unnest((SELECT list(orig_dt) FROM december)) AS work_date, post_id FROM active)
SELECT work_date, post_id, unnest(generate_series(1, 48))::INT AS periods, NULL::BIGINT AS amount FROM days
"""
