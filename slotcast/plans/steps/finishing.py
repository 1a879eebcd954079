"""Steps that post-process raw predictions, write forecast files and compute error metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SLOT_KEY
from slotcast.functions import metrics
from slotcast.functions.amounts import whole_amount
from slotcast.operators import evaluation, finalize, totals
from slotcast.plans.shared_sql import (
    DAILY_FORECASTS_CTE,
    DAYS_CTE,
    MSE,
    PREDICTION_PAIRS_CTE,
    SMOOTHED_MAPE,
    INTEGER_SLOTS_CTE,
)
from slotcast.sources.csv_files import store_csv
from slotcast.sources.storage import resolve_output_dir
from slotcast.sources.tables import Tables


def sink_predictions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw predictions to CSV, partitioned by run, and read them back."""
    path = f"{resolve_output_dir(spark, output_dir)}/raw_runs"
    return store_csv(Tables(spark, data_dir).predictions, path, partition_by=["run_id"])


SINK_PREDICTIONS_CSV_SQL = "SELECT * FROM raw_predictions"


def clamp_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `whole_amount` column with each raw prediction clamped and truncated to a non-negative integer."""
    return Tables(spark, data_dir).predictions.withColumn(
        "whole_amount", whole_amount(F.col("amount"))
    )


CLAMP_NON_NEGATIVE_SQL = f"""
WITH {INTEGER_SLOTS_CTE}
SELECT raw_predictions.*, whole_slots.amount AS whole_amount
FROM raw_predictions JOIN whole_slots USING (run_id, work_date, post_id, periods)
"""


def fill_day_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the day template with actual daily totals, the ground truth for the daily forecast."""
    tables = Tables(spark, data_dir)
    daily_actuals_df = totals.daily_totals(
        evaluation.filter_to_date_range(tables.volume, tables.day_template)
    )
    return finalize.fill_day_template(daily_actuals_df, tables.day_template)


FILL_DAY_TEMPLATE_SQL = f"""
WITH {DAYS_CTE} SELECT work_date, post_id, days.amount FROM day_template JOIN days USING (work_date, post_id)
"""


def finalize_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of each run's final slot and daily forecasts. `periods` is null for daily rows."""
    slots_df, daily_df = _build_slot_and_daily_forecasts(Tables(spark, data_dir))
    return slots_df.unionByName(daily_df, allowMissingColumns=True)


FINALIZE_FORECAST_SQL = f"""
WITH {DAILY_FORECASTS_CTE}
SELECT * FROM whole_slots
UNION ALL BY NAME SELECT * FROM daily_forecasts SEMI JOIN day_template USING (work_date, post_id)
"""


def sink_forecast_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's slot and daily forecasts as sorted CSV, then read them back and return their union."""
    output_root = resolve_output_dir(spark, output_dir)
    slots_df, daily_df = _build_slot_and_daily_forecasts(Tables(spark, data_dir))
    slots_df = store_csv(
        slots_df.orderBy("run_id", *SLOT_KEY),
        f"{output_root}/slot_forecasts",
        partition_by=["run_id"],
    )
    daily_df = store_csv(
        daily_df.orderBy("run_id", *DAY_KEY),
        f"{output_root}/daily_forecasts",
        partition_by=["run_id"],
    )
    return slots_df.unionByName(daily_df, allowMissingColumns=True)


SINK_FORECAST_CSV_SQL = FINALIZE_FORECAST_SQL


def _build_slot_and_daily_forecasts(tables: Tables) -> tuple[DataFrame, DataFrame]:
    daily_df = finalize.fill_day_template(
        finalize.daily_forecasts(tables.predictions), tables.day_template
    )
    return finalize.whole_slots(tables.predictions), daily_df


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slot-level mean squared error per run and post, to show which posts drive a run's score."""
    return _compute_scores_by(Tables(spark, data_dir), "post_id").drop("smoothed_mape")


MSE_SQL = f"WITH {PREDICTION_PAIRS_CTE} SELECT run_id, post_id, {MSE} AS mse FROM pairs GROUP BY ALL"


def smoothed_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed MAPE per run and post over all predicted slots."""
    return _compute_scores_by(Tables(spark, data_dir), "post_id").drop("mse")


SMOOTHED_MAPE_SQL = f"WITH {PREDICTION_PAIRS_CTE} SELECT run_id, post_id, {SMOOTHED_MAPE} AS smoothed_mape FROM pairs GROUP BY ALL"


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per run and date, rounded to the four decimal places used in reports."""
    return _compute_scores_by(Tables(spark, data_dir), "work_date", rounded=True)


ROUND_METRIC_SQL = f"""
WITH {PREDICTION_PAIRS_CTE}
SELECT run_id, work_date, round_even({MSE}, 4) AS mse, round_even({SMOOTHED_MAPE}, 4) AS smoothed_mape
FROM pairs GROUP BY run_id, work_date
"""


def _compute_scores_by(
    tables: Tables, group_col: str, rounded: bool = False
) -> DataFrame:
    joined_df = evaluation.join_slot_actuals(tables.predictions, tables.volume)
    return joined_df.groupBy("run_id", group_col).agg(
        *metrics.error_scores("actual", "prediction", rounded)
    )
