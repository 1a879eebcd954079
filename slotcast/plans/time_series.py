"""Jobs that smooth, decompose and segment volume time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotcast.domain import FORECAST_MONTH, NORMAL_WORKDAY
from slotcast.operators import rolling, time_series, totals
from slotcast.operators.calendar import filter_by_day_types
from slotcast.plans.months import get_slot_totals
from slotcast.plans.shared_sql import CALENDAR_CTE, DAYS_CTE, SLOTS_CTE, TYPED_DAYS_CTE
from slotcast.sources.tables import Tables


def trend_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the monthly level with a trailing 200-row mean over the slot table, sorting dates as strings."""
    tables = Tables(spark, data_dir)
    return rolling.smoothed_monthly_level(
        get_slot_totals(tables), tables.calendar, dates_as_text=True
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the monthly level with a trailing 200-row mean over the slot table in chronological order."""
    tables = Tables(spark, data_dir)
    return rolling.smoothed_monthly_level(
        get_slot_totals(tables), tables.calendar, dates_as_text=False
    )


def _smoothed_level_sql(date_sort_expr: str) -> str:
    return f"""
WITH {SLOTS_CTE}, {CALENDAR_CTE},
numbered AS (
    SELECT work_date, post_id, periods, row_number() OVER (ORDER BY {date_sort_expr}, post_id, periods) AS position,
           (sum(amount) OVER whole // count(*) OVER whole)::BIGINT AS month_amount
    FROM slots JOIN calendar USING (work_date) WINDOW whole AS (PARTITION BY month_start))
SELECT *, avg(month_amount) OVER (ORDER BY position ROWS 199 PRECEDING) AS rolling_mean FROM numbered
"""


TREND_ROLLING_MEAN_SQL = _smoothed_level_sql("strftime(work_date, '%Y/%-m/%-d')")
ROLLING_MEAN_SQL = _smoothed_level_sql("work_date")


def rolling_slot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth slot volume per post with trailing 200-slot and 28-day means."""
    return rolling.with_trailing_means(get_slot_totals(Tables(spark, data_dir)))


ROLLING_SLOT_MEAN_SQL = f"""
WITH {SLOTS_CTE}
SELECT work_date, post_id, periods, amount,
       avg(amount) OVER (PARTITION BY post_id ORDER BY work_date, periods ROWS 199 PRECEDING) AS mean_200,
       avg(amount) OVER (PARTITION BY post_id, periods ORDER BY work_date RANGE INTERVAL 27 DAY PRECEDING) AS mean_28d
FROM slots
"""


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each post's daily volume into trend, weekday factor and remainder."""
    return time_series.weekly_decomposition(
        totals.daily_totals(Tables(spark, data_dir).volume)
    )


WEEKLY_DECOMPOSITION_SQL = f"""
WITH {DAYS_CTE},
dates AS (
    SELECT post_id, unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS work_date
    FROM days GROUP BY post_id),
filled AS (
    SELECT post_id, work_date, coalesce(amount, 0) AS amount FROM dates LEFT JOIN days USING (post_id, work_date)),
smoothed AS (
    SELECT *, CASE WHEN count(*) OVER around = 7 THEN avg(amount) OVER around END AS trend FROM filled
    WINDOW around AS (PARTITION BY post_id ORDER BY work_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
factored AS (
    SELECT *, avg(amount / trend) FILTER (trend > 0) OVER (PARTITION BY post_id, isodow(work_date)) AS weekday_factor
    FROM smoothed)
SELECT *, CASE WHEN trend > 0 AND weekday_factor > 0 THEN amount / (trend * weekday_factor) END AS remainder
FROM factored
"""


def daily_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each post's daily volume at lags of 1 to 31 days, for lag selection."""
    return time_series.autocorrelation(
        totals.daily_totals(Tables(spark, data_dir).volume)
    )


DAILY_AUTOCORRELATION_SQL = f"""
WITH {DAYS_CTE}
SELECT a.post_id, (a.work_date - b.work_date)::INT AS lag_days, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1
            THEN corr(a.amount, b.amount) END AS correlation
FROM days a JOIN days b ON a.post_id = b.post_id AND a.work_date - b.work_date BETWEEN 1 AND 31 GROUP BY 1, 2
"""


def post_linear_trend(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Fit a linear trend to each post's normal workday totals and extrapolate it to the start of `month`."""
    return time_series.fit_linear_trend(
        _get_normal_workday_totals(Tables(spark, data_dir)), month
    )


POST_LINEAR_TREND_SQL = f"""
WITH {TYPED_DAYS_CTE},
points AS (SELECT post_id, work_date - DATE '2020-12-01' AS x, amount AS y FROM typed_days WHERE day_type = 'WN')
SELECT post_id, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM points GROUP BY post_id HAVING count(*) >= 3
"""


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-step-ahead forecasts of daily volume per post and day type with Holt's linear trend method."""
    tables = Tables(spark, data_dir)
    return time_series.exponential_smoothing(
        filter_by_day_types(totals.daily_totals(tables.volume), tables.calendar)
    )


EXPONENTIAL_SMOOTHING_SQL = f"""
WITH RECURSIVE {TYPED_DAYS_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY post_id, day_type ORDER BY work_date) AS n FROM typed_days),
steps AS (
    SELECT post_id, work_date, day_type, amount, NULL::DOUBLE AS expected,
           amount::DOUBLE AS level, 0::DOUBLE AS slope, n
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT d.post_id, d.work_date, d.day_type, d.amount, level + slope,
           level + slope + 0.3 * (d.amount - level - slope), slope + 0.03 * (d.amount - level - slope), d.n
    FROM steps s JOIN numbered d ON d.post_id = s.post_id AND d.day_type = s.day_type AND d.n = s.n + 1)
SELECT * EXCLUDE (slope, n) FROM steps
"""


def seasonal_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each post's slot volume as a product of month, day type and slot factors."""
    tables = Tables(spark, data_dir)
    return time_series.fit_seasonal_factors(
        filter_by_day_types(get_slot_totals(tables), tables.calendar)
    )


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each post's workday history at level shifts to identify periods representative of current volume."""
    return time_series.segment_by_level(
        _get_normal_workday_totals(Tables(spark, data_dir))
    )


def _get_normal_workday_totals(tables: Tables) -> DataFrame:
    return filter_by_day_types(
        totals.daily_totals(tables.volume), tables.calendar, [NORMAL_WORKDAY]
    )
