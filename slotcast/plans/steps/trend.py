"""Pipeline steps from slot totals to trend features, in execution order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import FORECAST_MONTH, SLOT_KEY
from slotcast.functions import dates
from slotcast.operators import totals, trend
from slotcast.operators.calendar import with_day_type
from slotcast.plans.months import (
    cells_before,
    get_horizon,
    slots_before,
    get_slot_totals,
)
from slotcast.plans.shared_sql import (
    CALENDAR_CTE,
    DAYS_CTE,
    LAG_COLUMNS,
    SLOTS_CTE,
    TREND_CTE,
)
from slotcast.sources.storage import (
    checkpoint,
    resolve_output_dir,
    stage,
    store_partitioned_by_flag,
)
from slotcast.sources.tables import Tables

_DATED_COLUMNS = "work_date, post_id, periods, amount, wkd, month_start"


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join slot totals to the calendar to add the day type, dropping unmatched dates."""
    return encode_day_type(spark, data_dir).drop("wkd")


JOIN_CALENDAR_SQL = f"""
WITH {SLOTS_CTE}, {CALENDAR_CTE} SELECT work_date, post_id, periods, amount, day_type FROM slots JOIN calendar USING (work_date)
"""


def encode_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slot totals with the day type and its numeric encoding, which is null for unknown day types."""
    tables = Tables(spark, data_dir)
    return with_day_type(get_slot_totals(tables), tables.calendar)


ENCODE_DAY_TYPE_SQL = f"""
WITH {SLOTS_CTE}, {CALENDAR_CTE}
SELECT work_date, post_id, periods, amount, day_type, wkd FROM slots JOIN calendar USING (work_date)
"""


def derive_column(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return the slot totals available for training, with the encoded day type and month."""
    return slots_before(Tables(spark, data_dir), month)


DERIVE_COLUMN_SQL = f"WITH {TREND_CTE} SELECT {_DATED_COLUMNS} FROM past"


def fill_missing(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return the forecast horizon rows with null amounts filled with 0."""
    return get_horizon(Tables(spark, data_dir), month).fillna({"amount": 0})


FILL_MISSING_SQL = f"""
WITH {TREND_CTE} SELECT work_date, post_id, periods, coalesce(amount, 0) AS amount, wkd, month_start FROM future
"""


def union_history_horizon(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Union history and horizon rows, adding an `is_horizon` flag."""
    tables = Tables(spark, data_dir)
    return trend.union_with_horizon(
        slots_before(tables, month), get_horizon(tables, month)
    )


UNION_HISTORY_HORIZON_SQL = f"""
WITH {TREND_CTE}
SELECT {_DATED_COLUMNS}, false AS is_horizon FROM past UNION ALL SELECT {_DATED_COLUMNS}, true FROM future
"""


def split_history_horizon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
) -> DataFrame:
    """Write history and horizon rows partitioned by `is_horizon`, for use with other modelling tools."""
    path = f"{resolve_output_dir(spark, output_dir)}/history_and_horizon"
    return store_partitioned_by_flag(
        union_history_horizon(spark, data_dir, month), path, "is_horizon"
    )


SPLIT_HISTORY_HORIZON_SQL = UNION_HISTORY_HORIZON_SQL


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a string month key, such as 2019-8-1, to each daily total."""
    daily_df = totals.daily_totals(Tables(spark, data_dir).volume)
    return daily_df.withColumn("year_month", dates.format_month_key("work_date"))


MONTH_KEY_SQL = f"""
WITH {DAYS_CTE} SELECT work_date, post_id, amount, strftime(month_start, '%Y-%-m-%-d') AS year_month FROM days
"""


def parse_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the history's distinct month keys into dates, since the strings do not sort chronologically."""
    month_keys_df = month_key(spark, data_dir).select("year_month").distinct()
    return month_keys_df.withColumn(
        "month_start", dates.parse_month_key(F.col("year_month"))
    )


PARSE_MONTH_KEY_SQL = f"""
WITH {DAYS_CTE} SELECT DISTINCT strftime(month_start, '%Y-%-m-%-d') AS year_month, month_start FROM days
"""


def monthly_slot_mean(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Compute each month's mean slot total across all posts, before truncation."""
    cells_df = cells_before(Tables(spark, data_dir), month)
    return cells_df.groupBy("month_start").agg(
        (F.sum("amount") / F.sum("slots")).alias("mean_amount")
    )


MONTHLY_SLOT_MEAN_SQL = f"WITH {TREND_CTE} SELECT month_start, avg(amount) AS mean_amount FROM past GROUP BY ALL"


def truncate_to_int(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Compute each month's level: its mean slot total truncated toward zero."""
    return trend.monthly_levels_from_cells(cells_before(Tables(spark, data_dir), month))


TRUNCATE_TO_INT_SQL = f"WITH {TREND_CTE} SELECT month_start, trunc(avg(amount))::BIGINT AS month_0 FROM past GROUP BY ALL"


def append_horizon_month(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Append a placeholder row for the forecast month to the monthly levels."""
    return trend.append_placeholder_month(
        truncate_to_int(spark, data_dir, month), month
    )


APPEND_HORIZON_MONTH_SQL = f"WITH {TREND_CTE} SELECT * FROM levels"


def monthly_lags(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Add lag features holding the levels of the six preceding months that have data."""
    return trend.with_row_lags(append_horizon_month(spark, data_dir, month), "month_0")


MONTHLY_LAGS_SQL = f"WITH {TREND_CTE} SELECT * FROM trend"


def sort_months(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return the months in the order used to compute the lags."""
    trend_df = trend.format_trend_table(monthly_lags(spark, data_dir, month))
    return trend_df.select("position", "month_start", "month_amount").orderBy(
        "position"
    )


SORT_MONTHS_SQL = f"""
WITH {TREND_CTE}
SELECT (row_number() OVER (ORDER BY month_start))::INT AS position, month_start, month_0 AS month_amount FROM levels
"""


def join_monthly_trend(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Join the monthly level and lags to each history row, keeping the earliest months, whose lags are null."""
    slots_df = stage(slots_before(Tables(spark, data_dir), month))
    trend_df = checkpoint(
        trend.build_trend_table(trend.monthly_levels_from_slots(slots_df), month)
    )
    return trend.with_trend(slots_df, trend_df).select(
        *SLOT_KEY, "amount", "wkd", "month_0", *trend.LAGS
    )


JOIN_MONTHLY_TREND_SQL = f"""
WITH {TREND_CTE}
SELECT work_date, post_id, periods, amount, wkd, month_0, {LAG_COLUMNS} FROM past JOIN trend USING (month_start)
"""


def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Keep the history rows that have a known day type and all six lags."""
    return totals.drop_null_keys(
        join_monthly_trend(spark, data_dir, month), trend.TREND_INPUTS
    )


DROP_INCOMPLETE_ROWS_SQL = f"""
WITH {TREND_CTE} SELECT work_date, post_id, periods, amount, wkd, month_0, {LAG_COLUMNS} FROM history_rows
"""
