"""Feature engineering jobs that build model inputs from volume data and templates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotcast.domain import FORECAST_MONTH, HOLDOUT_MONTH, SLOT_KEY
from slotcast.functions.codes import biz_type_number
from slotcast.functions.dates import before_month
from slotcast.operators import encoding, rolling, totals, training_sets, trend
from slotcast.operators.calendar import with_day_type, with_holiday_distances
from slotcast.operators.preprocessing import Preprocessor
from slotcast.operators.scaling import Scaler
from slotcast.operators.splitting import with_split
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
    z_score,
    z_scores,
)
from slotcast.sources.storage import resolve_output_dir, stage, store
from slotcast.sources.tables import Tables


def trend_features(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Add day type, monthly mean slot volume and its six lags to every history and horizon slot."""
    tables = Tables(spark, data_dir)
    return trend.build_trend_features(
        slots_before(tables, month), get_horizon(tables, month), month
    )


TREND_FEATURES_SQL = f"""
WITH {TREND_CTE}
SELECT work_date, post_id, periods, false AS is_horizon, wkd, month_0, {LAG_COLUMNS}, amount FROM history_rows
UNION ALL
SELECT work_date, post_id, periods, true, wkd, month_0, {LAG_COLUMNS}, coalesce(amount, 0) FROM horizon_rows
"""


def trend_train_set(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Build the scaled and encoded train, validation and horizon sets for the trend model."""
    tables = Tables(spark, data_dir)
    return training_sets.trend_train_set(
        stage(slots_before(tables, month)), get_horizon(tables, month), month
    )


# The holdout assignment depends on Spark's hash function, so this reference query omits `split`.
UNSPLIT_TREND_TRAIN_SET_SQL = f"""
WITH {TREND_CTE},
posts AS (SELECT post_id, (row_number() OVER (ORDER BY post_id) - 1)::INT AS post_index FROM history_rows GROUP BY 1),
scaled AS (
    SELECT work_date, post_id, periods, {z_scores(trend.TREND_INPUTS, "history_rows")} AS features, amount AS label
    FROM history_rows
    UNION ALL
    SELECT work_date, post_id, periods, {z_scores(trend.TREND_INPUTS, "horizon_rows")}, NULL FROM horizon_rows)
SELECT work_date, post_id, periods, features, post_index, label FROM scaled LEFT JOIN posts USING (post_id)
"""


def fit_feature_scaler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
) -> DataFrame:
    """Fit and save scaling statistics for the trend features, along with each feature's correlation with volume."""
    statistics = training_sets.compute_input_statistics(
        slots_before(Tables(spark, data_dir), month), month
    )
    return store(statistics, f"{resolve_output_dir(spark, output_dir)}/feature_scaler")


FIT_FEATURE_SCALER_SQL = f"WITH {TREND_CTE}" + "UNION ALL".join(f"""
SELECT '{name}' AS feature, count(*) AS row_count, avg({name}) AS mean, stddev_samp({name}) AS deviation,
       CASE WHEN min({name}) < max({name}) AND min(amount) < max(amount) THEN corr({name}, amount) END AS correlation
FROM history_rows
""" for name in trend.TREND_INPUTS)


def scale_horizon_with_history(
    spark: SparkSession,
    data_dir: str,
    month: date = FORECAST_MONTH,
    scaler_dir: str | None = None,
) -> DataFrame:
    """Scale the month's features with statistics fitted on history, preserving the monthly trend for the forecast.

    If `scaler_dir` is set, use the statistics saved there by `fit_feature_scaler` instead of newly fitted ones.
    """
    tables = Tables(spark, data_dir)
    inputs = training_sets.TrendInputs(cells_before(tables, month), month)
    scaler = (
        Scaler.from_table(spark.read.parquet(scaler_dir), trend.TREND_INPUTS)
        if scaler_dir
        else inputs.scaler
    )
    return training_sets.scale_horizon(get_horizon(tables, month), inputs.trend, scaler)


SCALE_HORIZON_WITH_HISTORY_SQL = f"""
WITH {TREND_CTE}
SELECT work_date, post_id, periods, {z_scores(trend.FORECAST_INPUTS, "history_rows")} AS features FROM horizon_rows
"""


def baseline_train_set(
    spark: SparkSession, data_dir: str, month: date = HOLDOUT_MONTH
) -> DataFrame:
    """Build the scaled, encoded and split training set for the calendar-only model."""
    return training_sets.build_calendar_train_set(
        stage(slots_before(Tables(spark, data_dir), month))
    )


_CALENDAR_INPUTS = f"""work_date, post_id, periods,
       {z_score("periods", "chosen")} AS periods_z, {z_score("wkd", "chosen")} AS wkd_z,
       (dense_rank() OVER (ORDER BY post_id) - 1)::INT AS post_index"""

UNSPLIT_BASELINE_TRAIN_SET_SQL = f"""
WITH {SLOTS_CTE}, {CALENDAR_CTE},
chosen AS (SELECT * FROM slots JOIN calendar USING (work_date) WHERE work_date < DATE '2020-11-01')
SELECT {_CALENDAR_INPUTS}, amount AS label FROM chosen
"""


def baseline_horizon_set(
    spark: SparkSession, data_dir: str, month: date = HOLDOUT_MONTH
) -> DataFrame:
    """Build the calendar-only model's features for the slots of the forecast month."""
    return training_sets.build_calendar_horizon_set(
        get_horizon(Tables(spark, data_dir), month)
    )


BASELINE_HORIZON_SET_SQL = f"""
WITH {CALENDAR_CTE},
chosen AS (
    SELECT * FROM slot_template JOIN calendar USING (work_date)
    WHERE work_date BETWEEN DATE '2020-11-01' AND DATE '2020-11-30')
SELECT {_CALENDAR_INPUTS} FROM chosen
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split slot totals 80/20 into train and validation sets, stratified by post."""
    return with_split(get_slot_totals(Tables(spark, data_dir)))


def encoded_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode slot totals as integer columns for post, slot, day type and amount."""
    slots, raw_rows = _join_slots_and_history_to_calendar(
        Tables(spark, data_dir), "inner"
    )
    return encoding.with_post_code(slots, fit_on=raw_rows).select(
        *SLOT_KEY, "post", "wkd", "amount"
    )


ENCODED_SLOTS_SQL = f"""
WITH {SLOTS_CTE}, {CALENDAR_CTE}
SELECT work_date, post_id, periods,
       (CASE post_id WHEN 'A' THEN 0 WHEN 'B' THEN 1
        ELSE 1 + dense_rank() OVER (PARTITION BY post_id IN ('A', 'B') ORDER BY post_id) END)::INT AS post, wkd, amount
FROM slots JOIN calendar USING (work_date)
"""


def encoded_biz_type_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode raw volume rows with day type and business type number, for modelling at business type granularity."""
    tables = Tables(spark, data_dir)
    return (
        with_day_type(tables.history, tables.calendar)
        .drop("day_type")
        .withColumn("type_no", biz_type_number())
    )


ENCODED_BIZ_TYPE_ROWS_SQL = f"""
WITH {CALENDAR_CTE}
SELECT volume_history.*, wkd,
       CASE WHEN substr(biz_type, 2) SIMILAR TO '[0-9]{{1,9}}' THEN try_cast(substr(biz_type, 2) AS INT) END AS type_no
FROM volume_history JOIN calendar USING (work_date)
"""


def one_hot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the post and day code of every slot total, with sorted vocabularies and no category dropped."""
    slots, raw_rows = _join_slots_and_history_to_calendar(
        Tables(spark, data_dir), "left"
    )
    encoded = encoding.with_one_hot_codes(slots, fit_on=raw_rows)
    return encoded.select(
        *SLOT_KEY, "amount", "day_type_flags", "post_index", "post_width"
    )


ONE_HOT_SLOTS_SQL = f"""
WITH {SLOTS_CTE}, {CALENDAR_CTE},
coded AS (SELECT * FROM slots LEFT JOIN calendar USING (work_date)),
widened AS (
    SELECT *, (SELECT coalesce(list_sort(list_distinct(list(day_type))), []) FROM coded) AS codes,
              (SELECT count(DISTINCT post_id) FROM coded)::INT AS post_width
    FROM coded)
SELECT work_date, post_id, periods, amount,
       [(code IS NOT DISTINCT FROM day_type)::INT FOR code IN codes] AS day_type_flags,
       (dense_rank() OVER (ORDER BY post_id) - 1)::INT AS post_index, post_width
FROM widened
"""


def preprocess_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = HOLDOUT_MONTH,
) -> DataFrame:
    """Fit and save the scaler and one-hot vocabularies on history before `month`, then transform the full history."""
    history = Tables(spark, data_dir).history
    path = f"{resolve_output_dir(spark, output_dir)}/preprocessor"
    Preprocessor.fit(history.filter(before_month(month))).save(path)
    return Preprocessor.load(spark, path).transform(history)


PREPROCESS_TABLE_SQL = f"""
WITH fitted AS (SELECT * FROM volume_history WHERE work_date < DATE '2020-11-01'),
positions AS (
    SELECT *, (1 + row_number() OVER (ORDER BY column_no, value))::INT AS position
    FROM (SELECT 1 AS column_no, post_id AS value FROM fitted UNION SELECT 2, biz_type FROM fitted)
    WHERE value IS NOT NULL)
SELECT volume_history.*, {z_scores(["periods", "amount"], "fitted")} AS scaled,
       [p FOR p IN [posts.position, types.position] IF p IS NOT NULL] AS hot_positions,
       (SELECT 2 + count(*) FROM positions)::INT AS width
FROM volume_history
LEFT JOIN positions posts ON posts.column_no = 1 AND posts.value = post_id
LEFT JOIN positions types ON types.column_no = 2 AND types.value = biz_type
"""


def post_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the post's mean slot volume for each of the previous six calendar months to every slot."""
    return trend.with_post_monthly_lags(get_slot_totals(Tables(spark, data_dir)))


POST_TREND_FEATURES_SQL = f"""
WITH {SLOTS_CTE},
months AS (SELECT post_id, month_start, avg(amount) AS mean FROM slots GROUP BY ALL),
lags AS (
    SELECT post_id, a.month_start, date_diff('month', b.month_start, a.month_start) AS back, b.mean
    FROM months a JOIN months b USING (post_id)),
wide AS (
    SELECT post_id, month_start, {", ".join(f"max(mean) FILTER (back = {lag}) AS month_{lag}" for lag in range(1, 7))}
    FROM lags GROUP BY ALL)
SELECT work_date, post_id, periods, amount, {LAG_COLUMNS} FROM slots JOIN wide USING (post_id, month_start)
"""


def slot_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each slot's 1-, 7- and 28-day volume lags and its volume on the previous day of the same type."""
    tables = Tables(spark, data_dir)
    return rolling.with_slot_lags(get_slot_totals(tables), tables.calendar)


SLOT_LAG_FEATURES_SQL = f"""
WITH {SLOTS_CTE}, {CALENDAR_CTE}
SELECT s.work_date, s.post_id, s.periods, s.amount, a.amount AS lag_1d, b.amount AS lag_7d, c.amount AS lag_28d,
       CASE WHEN day_type IS NOT NULL
            THEN lag(s.amount) OVER (PARTITION BY s.post_id, s.periods, day_type ORDER BY s.work_date)
       END AS last_same_type
FROM slots s LEFT JOIN calendar USING (work_date)
LEFT JOIN slots a ON a.post_id = s.post_id AND a.periods = s.periods AND a.work_date = s.work_date - 1
LEFT JOIN slots b ON b.post_id = s.post_id AND b.periods = s.periods AND b.work_date = s.work_date - 7
LEFT JOIN slots c ON c.post_id = s.post_id AND c.periods = s.periods AND c.work_date = s.work_date - 28
"""


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add holiday distances and the month's elapsed and remaining workday counts to each post's daily totals."""
    tables = Tables(spark, data_dir)
    return with_holiday_distances(totals.daily_totals(tables.volume), tables.calendar)


HOLIDAY_FEATURES_SQL = f"""
WITH {DAYS_CTE},
holidays AS (SELECT orig_dt FROM work_calendar WHERE wkd_typ_cd = 'NH'),
workdays AS (SELECT orig_dt FROM work_calendar WHERE wkd_typ_cd IN ('WN', 'WS'))
SELECT work_date, post_id, amount,
       (work_date - (SELECT max(orig_dt) FROM holidays WHERE orig_dt <= work_date))::INT AS days_since_holiday,
       ((SELECT min(orig_dt) FROM holidays WHERE orig_dt >= work_date) - work_date)::INT AS days_to_holiday,
       (SELECT count(*) FROM workdays WHERE orig_dt BETWEEN month_start AND work_date)::INT AS workdays_done,
       (SELECT count(*) FROM workdays WHERE orig_dt BETWEEN work_date + 1 AND last_day(work_date))::INT AS workdays_left
FROM days
"""


def _join_slots_and_history_to_calendar(
    tables: Tables, how: str
) -> tuple[DataFrame, DataFrame]:
    """Return slot totals and raw history rows, each joined to the calendar.

    Both contain the same categories, but building vocabularies from the raw rows avoids a large shuffle.
    """
    raw_rows = totals.drop_null_keys(tables.history, SLOT_KEY)
    return with_day_type(
        totals.slot_totals(raw_rows), tables.calendar, how
    ), with_day_type(raw_rows, tables.calendar, how)
