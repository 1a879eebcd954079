"""Streaming jobs for forecast scoring, monitoring and model updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, FORECAST_MONTH, SLOT_KEY
from slotcast.functions.dates import before_month, in_month
from slotcast.models import training
from slotcast.models.forecasts import integer_forecast
from slotcast.models.slot_model import SlotModelSettings, SlotModel
from slotcast.operators.evaluation import filter_to_date_range
from slotcast.operators.finalize import daily_forecasts
from slotcast.operators.totals import daily_totals
from slotcast.operators.trend import aggregate_history_to_cells, with_calendar_features
from slotcast.plans.months import cells_before, get_horizon
from slotcast.plans.shared_sql import DAILY_FORECASTS_CTE, DAYS_CTE
from slotcast.sources.schemas import SLOT_TEMPLATE
from slotcast.sources.storage import resolve_output_dir, read_parquet_or_empty, stage
from slotcast.sources.tables import Tables
from slotcast.sources.upsert_table import UpsertTable
from slotcast.streaming.runner import run_available_now, upsert_stream

ALERT_THRESHOLD_PERCENT = 25
_CELL_KEY = ["post_id", "month_start", "periods", "wkd"]


def compute_forecast_status(
    history_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Join daily actuals to date with their forecasts and set `alert` where the smoothed error exceeds 25%."""
    actuals_df = daily_totals(
        filter_to_date_range(history_df, forecasts_df)
    ).withColumnRenamed("amount", "actual")
    actual = F.col("actual").cast("decimal(19, 0)")
    alert = 100 * F.abs(actual - F.col("forecast")) > ALERT_THRESHOLD_PERCENT * F.abs(
        actual + 1
    )
    return actuals_df.join(
        forecasts_df.withColumnRenamed("amount", "forecast"), DAY_KEY
    ).withColumn("alert", alert)


def stream_forecast_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare incoming volume with the latest run's daily forecast and flag the days that deviate from it.

    Each run has its own status table, so a new run is compared with the full volume history, not just new rows.
    """
    tables = Tables(spark, data_dir)
    run_id = tables.predictions.agg(F.max("run_id")).first()[0]
    forecasts_df = stage(
        daily_forecasts(
            tables.predictions.filter(F.col("run_id") == run_id).drop("run_id")
        )
    )
    status_df = compute_forecast_status(tables.stream("volume_history"), forecasts_df)
    return upsert_stream(
        status_df,
        DAY_KEY,
        f"{resolve_output_dir(spark, output_dir)}/live_status/run_{run_id}",
    )


STREAM_FORECAST_MONITOR_SQL = f"""
WITH {DAYS_CTE}, {DAILY_FORECASTS_CTE}
SELECT work_date, post_id, days.amount AS actual, f.amount AS forecast,
       4 * abs(actual::HUGEINT - forecast) > abs(actual + 1) AS alert
FROM days JOIN daily_forecasts f USING (work_date, post_id) WHERE run_id = (SELECT max(run_id) FROM raw_predictions)
"""


def stream_score_slots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
) -> DataFrame:
    """Score incoming template slots with a saved model. The model is trained and saved on the first run only."""
    tables = Tables(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_scoring/{month:%Y-%m}"
    if not SlotModel.is_saved(spark, f"{job_dir}/model"):
        training.fit_on_all(
            cells_before(tables, month), month, SlotModelSettings()
        ).save(f"{job_dir}/model")
    features_df = with_calendar_features(
        tables.stream("slot_template").filter(in_month(month)), tables.calendar
    )
    scored_df = integer_forecast(
        SlotModel.load(spark, f"{job_dir}/model"), features_df
    ).select(*SLOT_KEY, "amount")
    run_available_now(
        spark,
        scored_df.writeStream.format("parquet").option("path", f"{job_dir}/forecast"),
        job_dir,
    )
    return read_parquet_or_empty(spark, f"{job_dir}/forecast", scored_df.schema)


def stream_update_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
) -> DataFrame:
    """Incrementally train the slot model on incoming volume and refresh the month's forecast after each micro-batch.

    Each batch updates the sufficient statistics from which the model is refitted. Previously processed volume is
    never reread, and the forecast matches that of training on the full history.
    """
    tables = Tables(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_model/{month:%Y-%m}"
    forecast_table = UpsertTable(spark, f"{job_dir}/forecast", SLOT_TEMPLATE, SLOT_KEY)

    def refresh_forecast(cells_df: DataFrame) -> None:
        model = training.fit_on_all(cells_df, month, SlotModelSettings())
        model.save(f"{job_dir}/model")
        forecast_table.replace(integer_forecast(model, get_horizon(tables, month)))

    history_df = tables.stream("volume_history").filter(before_month(month))
    upsert_stream(
        aggregate_history_to_cells(history_df, tables.calendar),
        _CELL_KEY,
        f"{job_dir}/cells",
        after_batch=refresh_forecast,
    )
    return forecast_table.read()
