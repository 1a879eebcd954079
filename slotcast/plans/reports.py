"""Jobs that build exact or sketch-based volume reports by day, month, day type and business type."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.domain import DAY_KEY
from slotcast.operators import reports, sketches, totals, trend
from slotcast.operators.calendar import filter_by_day_types, with_day_type
from slotcast.plans.months import get_slot_totals
from slotcast.plans.shared_sql import (
    CALENDAR_CTE,
    DAYS_CTE,
    TYPED_DAYS_CTE,
    TYPED_SLOTS_CTE,
)
from slotcast.sources.storage import resolve_output_dir, store
from slotcast.sources.tables import Tables


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll volume up to one total per post and day, with the day type and the number of reported slots."""
    tables = Tables(spark, data_dir)
    daily_df = totals.daily_totals_with_counts(tables.volume)
    return with_day_type(daily_df, tables.calendar, "left").select(
        *DAY_KEY, "day_type", "slots", "amount"
    )


DAILY_TOTALS_SQL = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE}
SELECT work_date, post_id, day_type, slots, amount FROM days LEFT JOIN calendar USING (work_date)
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's daily sum of distinct amounts with its monthly mean and six monthly lags.

    Duplicate amounts within a day are counted once; use `daily_totals` for the actual totals.
    """
    return trend.daily_trend(
        totals.daily_distinct_sums(Tables(spark, data_dir).history)
    )


DISTINCT_SUMS_CTE = """
distinct_sums AS (
    SELECT post_id, work_date, date_trunc('month', work_date)::DATE AS month_start,
           coalesce(sum(DISTINCT amount), 0)::BIGINT AS amount
    FROM volume_history WHERE post_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL)"""

DAILY_TREND_SQL = f"""
WITH {DISTINCT_SUMS_CTE},
months AS (
    SELECT post_id, month_start, avg(amount) AS month_amount,
           {", ".join(f"lag(avg(amount), {lag}) OVER series AS month_{lag}" for lag in range(1, 7))}
    FROM distinct_sums GROUP BY post_id, month_start WINDOW series AS (PARTITION BY post_id ORDER BY month_start))
SELECT * EXCLUDE (month_start) FROM distinct_sums JOIN months USING (post_id, month_start)
"""


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each post's daily totals to monthly means labelled by month end, keeping empty months."""
    return reports.resample_monthly(totals.daily_totals(Tables(spark, data_dir).volume))


RESAMPLE_MONTHLY_SQL = f"""
WITH {DAYS_CTE},
months AS (
    SELECT post_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM days GROUP BY post_id)
SELECT post_id, last_day(month_start) AS month_end, count(amount) AS days, avg(amount) AS mean_amount
FROM months LEFT JOIN days USING (post_id, month_start) GROUP BY ALL
"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of each post's monthly volume."""
    return reports.monthly_growth(totals.monthly_totals(Tables(spark, data_dir).volume))


MONTHLY_GROWTH_SQL = f"""
WITH {DAYS_CTE},
months AS (SELECT post_id, month_start, sum(amount)::BIGINT AS amount FROM days GROUP BY ALL)
SELECT m.*,
       (sum(m.amount) OVER same_year)::BIGINT AS year_to_date,
       m.amount / a.amount AS month_ratio, m.amount / b.amount AS year_ratio
FROM months m
LEFT JOIN months a ON a.post_id = m.post_id AND a.month_start = m.month_start - INTERVAL 1 MONTH AND a.amount > 0
LEFT JOIN months b ON b.post_id = m.post_id AND b.month_start = m.month_start - INTERVAL 1 YEAR AND b.amount > 0
WINDOW same_year AS (PARTITION BY m.post_id, year(m.month_start) ORDER BY m.month_start)
"""


def day_type_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's volume on weekends, holidays and swapped days with its normal workday baseline."""
    tables = Tables(spark, data_dir)
    return reports.day_type_effects(
        filter_by_day_types(totals.daily_totals(tables.volume), tables.calendar)
    )


DAY_TYPE_EFFECTS_SQL = f"""
WITH {TYPED_DAYS_CTE},
bases AS (SELECT post_id, month_start, avg(amount) AS base FROM typed_days WHERE day_type = 'WN' GROUP BY ALL)
SELECT post_id, day_type, count(*) AS days, avg(amount) AS mean_amount, sum(amount) / sum(base) AS ratio
FROM typed_days JOIN bases USING (post_id, month_start) WHERE base > 0 GROUP BY ALL
"""


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume over a cube of month, post and day type, including subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return reports.volume_cube(get_slot_totals(tables), tables.calendar)


VOLUME_CUBE_SQL = f"""
WITH {TYPED_SLOTS_CTE}
SELECT month_start, post_id, day_type, count(*) AS slots, count(DISTINCT work_date) AS days,
       sum(amount)::BIGINT AS amount, max(amount) AS peak_slot_amount
FROM typed_slots GROUP BY CUBE (month_start, post_id, day_type) HAVING count(*) > 0
"""


def biz_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per business type, most frequent first."""
    return reports.value_counts(Tables(spark, data_dir).history, "biz_type")


BIZ_TYPE_COUNTS_SQL = """
SELECT biz_type, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, biz_type) AS position
FROM volume_history WHERE biz_type IS NOT NULL GROUP BY biz_type
"""


def biz_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each post's monthly volume by business type, with ranks and cumulative shares."""
    return reports.biz_type_mix(Tables(spark, data_dir).history)


BIZ_TYPE_MIX_SQL = """
WITH sums AS (
    SELECT post_id, date_trunc('month', work_date)::DATE AS month_start, biz_type,
           coalesce(sum(amount), 0)::BIGINT AS amount
    FROM volume_history WHERE work_date IS NOT NULL AND post_id IS NOT NULL AND biz_type IS NOT NULL GROUP BY ALL)
SELECT *, (row_number() OVER ranked)::INT AS position,
       CASE WHEN sum(amount) OVER whole > 0 THEN amount / sum(amount) OVER whole END AS share,
       CASE WHEN share IS NOT NULL THEN sum(amount) OVER ranked / sum(amount) OVER whole END AS cumulative_share
FROM sums WINDOW whole AS (PARTITION BY post_id, month_start),
                 ranked AS (PARTITION BY post_id, month_start ORDER BY amount DESC, biz_type)
"""


def distinct_amount_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct amounts per post."""
    return reports.distinct_amounts(Tables(spark, data_dir).history, "post_id")


DISTINCT_AMOUNT_COUNTS_SQL = """
SELECT post_id, count(DISTINCT [amount]) AS distinct_amounts, count(*) AS row_count
FROM volume_history WHERE post_id IS NOT NULL GROUP BY ALL
"""


def approx_distinct_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate monthly and cumulative distinct amount counts per post."""
    sketch_df = sketches.amount_sketches(Tables(spark, data_dir).history)
    return sketches.estimate_distinct_counts(
        store(sketch_df, f"{resolve_output_dir(spark, output_dir)}/amount_sketches")
    )


def approx_slot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and peak slot volume across all posts for each day type and slot."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_slot_quantiles(
        filter_by_day_types(get_slot_totals(tables), tables.calendar)
    )


def approx_frequent_biz_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business types that make up at least 1% of all rows, with estimated counts."""
    return sketches.find_frequent_biz_types(Tables(spark, data_dir).history)
