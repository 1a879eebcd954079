"""Data quality jobs that check the history before it is used for training."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import FORECAST_MONTH
from slotcast.operators import cleaning, quality
from slotcast.operators.calendar import filter_by_day_types
from slotcast.plans.months import get_horizon, get_slot_totals
from slotcast.plans.shared_sql import HAS_VOLUME_KEY, TREND_CTE, TYPED_SLOTS_CTE
from slotcast.sources.storage import (
    resolve_output_dir,
    reads_from,
    stage,
    store,
    write_json_record,
)
from slotcast.sources.tables import Tables

log = logging.getLogger(__name__)


def volume_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows per post by defect type. Rows with a null `post_id` are reported as one group."""
    tables = Tables(spark, data_dir)
    return quality.count_defects(tables.history, tables.calendar)


VOLUME_QUALITY_REPORT_SQL = f"""
SELECT post_id, count(*) AS row_count,
       count(*) FILTER (NOT ({HAS_VOLUME_KEY})) AS null_key_rows,
       count(*) FILTER (amount IS NULL) AS null_amounts,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER (periods NOT BETWEEN 1 AND 48) AS bad_slots,
       count(*) FILTER (biz_type NOT SIMILAR TO '[A-Z][0-9]+') AS bad_types,
       count(*) FILTER (work_date IS NOT NULL AND orig_dt IS NULL) AS off_calendar,
       count(*) - count(DISTINCT (work_date, biz_type, periods, amount)) AS repeated_rows
FROM volume_history LEFT JOIN work_calendar ON orig_dt = work_date GROUP BY post_id
"""


def repeated_volume_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, which inflate slot totals, and flag those with conflicting amounts."""
    return quality.find_duplicate_keys(Tables(spark, data_dir).history)


REPEATED_VOLUME_KEYS_SQL = f"""
SELECT work_date, post_id, biz_type, periods, count(*) AS copies, count(DISTINCT [amount]) > 1 AS is_conflict,
       min(amount) AS min_amount, max(amount) AS max_amount, sum(amount)::BIGINT AS total_amount
FROM volume_history WHERE {HAS_VOLUME_KEY} GROUP BY ALL HAVING count(*) > 1
"""


def reconcile_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial or duplicate loads by checking that each post has one row per slot and business type."""
    return quality.check_grain(Tables(spark, data_dir).history)


RECONCILE_GRAIN_SQL = """
SELECT post_id, count(*) AS raw_rows, count(DISTINCT (work_date, periods)) AS slot_rows,
       count(DISTINCT [biz_type]) AS biz_types, raw_rows / biz_types AS implied_slot_rows,
       slot_rows * biz_types - count(DISTINCT (work_date, periods, biz_type)) AS missing_rows,
       raw_rows - count(DISTINCT (work_date, periods, biz_type)) AS surplus_rows,
       missing_rows = 0 AND surplus_rows = 0 AS is_complete
FROM volume_history WHERE work_date IS NOT NULL AND post_id IS NOT NULL AND periods IS NOT NULL GROUP BY post_id
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive working days on which a post has no records."""
    tables = Tables(spark, data_dir)
    return quality.find_reporting_gaps(tables.history, tables.calendar)


REPORTING_GAPS_SQL = """
WITH spans AS (SELECT post_id, min(work_date) AS opened, max(work_date) AS closed FROM volume_history
               WHERE post_id IS NOT NULL GROUP BY ALL),
workdays AS (SELECT orig_dt AS work_date, row_number() OVER (ORDER BY orig_dt) AS n FROM work_calendar
             WHERE wkd_typ_cd IN ('WN', 'WS')),
missed AS (
    SELECT post_id, work_date, n - row_number() OVER (PARTITION BY post_id ORDER BY n) AS gap
    FROM (SELECT * FROM spans JOIN workdays ON work_date BETWEEN opened AND closed)
    ANTI JOIN volume_history USING (post_id, work_date))
SELECT post_id, min(work_date) AS gap_start, max(work_date) AS gap_end, count(*) AS missed_days
FROM missed GROUP BY post_id, gap
"""


def slot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volume outliers per post, slot and day type using the median absolute deviation."""
    tables = Tables(spark, data_dir)
    return quality.find_slot_outliers(
        filter_by_day_types(get_slot_totals(tables), tables.calendar)
    )


SLOT_OUTLIERS_SQL = f"""
WITH {TYPED_SLOTS_CTE},
centred AS (
    SELECT work_date, post_id, periods, day_type, amount, median(amount) OVER peers AS median_amount FROM typed_slots
    WINDOW peers AS (PARTITION BY post_id, periods, day_type) QUALIFY count(*) OVER peers >= 10)
SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY post_id, periods, day_type) AS mad FROM centred
QUALIFY abs(amount - median_amount) > 6 * greatest(mad, 1)
"""


def dataset_sizes(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Count rows and posts at each stage, from raw history to the train, validation and horizon sets."""
    tables = Tables(spark, data_dir)
    return quality.count_rows_by_stage(
        tables.history, tables.calendar, get_horizon(tables, month), month
    )


DATASET_SIZES_SQL = f"""
WITH {TREND_CTE},
usable AS (SELECT post_id, count(*) AS n, round(count(*) / 5)::BIGINT AS held_out FROM history_rows GROUP BY ALL)
SELECT 'raw' AS stage, count(*) AS row_count, count(DISTINCT post_id) AS posts
    FROM volume_history WHERE work_date < DATE '2020-12-01'
UNION ALL SELECT 'slots', count(*), count(DISTINCT post_id) FROM slots WHERE work_date < DATE '2020-12-01'
UNION ALL SELECT 'in_calendar', count(*), count(DISTINCT post_id) FROM past
UNION ALL SELECT 'usable', count(*), count(DISTINCT post_id) FROM history_rows
UNION ALL SELECT 'validation', coalesce(sum(held_out), 0)::BIGINT, count(*) FROM usable WHERE held_out > 0
UNION ALL SELECT 'train', coalesce(sum(n - held_out), 0)::BIGINT, count(*) FROM usable WHERE n > held_out
UNION ALL SELECT 'horizon', count(*), count(DISTINCT post_id) FROM future
"""


_POST_CODES_CTE = r"""
post_codes AS (
    SELECT post_id, count(*) AS row_count, coalesce(sum(amount), 0)::BIGINT AS amount,
           array_to_string([if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c)
                            FOR c IN string_split(post_id, '')], '') AS narrow
    FROM volume_history WHERE post_id IS NOT NULL GROUP BY post_id),
main_codes AS (
    SELECT post_id, first(post_id) OVER alike AS main_post_id, row_count,
           first(row_count) OVER alike AS main_row_count, amount
    FROM post_codes
    WINDOW alike AS (PARTITION BY upper(regexp_replace(narrow, '[\pZ\t-\r\x85]', '', 'g'))
                     ORDER BY row_count DESC, post_id))"""


def suspect_post_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find post codes that differ from a more frequent code only in case, whitespace or character width."""
    return cleaning.find_misspelled_posts(Tables(spark, data_dir).history)


SUSPECT_POST_CODES_SQL = (
    f"WITH {_POST_CODES_CTE} SELECT * FROM main_codes WHERE post_id <> main_post_id"
)


def clean_volume_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cleaned history with canonical post codes and no duplicate, conflicting or invalid rows.

    To use it in other jobs, pass `clean_history` as their `volume_history` input. Rejected rows are quarantined,
    partitioned by status, and a report records the row count per status. Returns every input row with its status.
    """
    history_df = Tables(spark, data_dir).history
    output_root = resolve_output_dir(spark, output_dir)
    clean_path = f"{output_root}/clean_history"
    quarantine_path = f"{output_root}/history_quarantine"
    validated_df = cleaning.validate_rows(history_df)
    if reads_from(history_df, clean_path) or reads_from(history_df, quarantine_path):
        # Materialize first: the input is a previous run's output and is about to be overwritten.
        validated_df = stage(validated_df)
    clean_metrics = Observation()
    rejected_metrics = Observation()
    clean_df = (
        validated_df.filter("status = 'kept'")
        .drop("post_id")
        .withColumnRenamed("main_post_id", "post_id")
    )
    store(
        clean_df.select(*history_df.columns).observe(
            clean_metrics, F.count("*").alias("kept")
        ),
        clean_path,
    )
    status_counts = [
        F.count_if(F.col("status") == name).alias(name)
        for name in cleaning.STATUSES
        if name != "kept"
    ]
    rejected_df = validated_df.filter("status != 'kept'").drop("main_post_id")
    store(
        rejected_df.observe(rejected_metrics, *status_counts),
        quarantine_path,
        ["status"],
    )
    report = clean_metrics.get | rejected_metrics.get
    log.info("Rows by status: %s", report)
    write_json_record(spark, report, f"{output_root}/cleaning_report")
    return validated_df


CLEAN_VOLUME_HISTORY_SQL = f"""
WITH {_POST_CODES_CTE},
checked AS (
    SELECT volume_history.*, main_post_id,
           CASE WHEN NOT ({HAS_VOLUME_KEY}) THEN 'null_key' WHEN periods NOT BETWEEN 1 AND 48 THEN 'bad_slot'
                WHEN (volume_history.amount >= 0) IS NOT TRUE THEN 'bad_amount' END AS fault
    FROM volume_history LEFT JOIN main_codes USING (post_id))
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE WHEN min(amount) OVER same_key < max(amount) OVER same_key THEN 'conflict'
                            WHEN row_number() OVER (same_key ORDER BY post_id) = 1 THEN 'kept'
                            ELSE 'copy' END) AS status
FROM checked WINDOW same_key AS (PARTITION BY work_date, main_post_id, biz_type, periods, fault)
"""
