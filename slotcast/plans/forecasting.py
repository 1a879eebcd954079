"""Monthly forecasting jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, FORECAST_MONTH, HOLDOUT_MONTH, SLOT_KEY
from slotcast.functions.amounts import whole_amount
from slotcast.functions.dates import before_month, in_month
from slotcast.models import daily_model, forecasts, network, training
from slotcast.models.slot_model import CALENDAR_ONLY, SlotModelSettings, SlotModel
from slotcast.operators import finalize, totals
from slotcast.operators.calendar import join_by_date
from slotcast.plans import evaluation, finalizing
from slotcast.plans.months import cells_before, get_horizon, get_slots_by_post_before
from slotcast.plans.shared_sql import CALENDAR_CTE, SLOTS_CTE
from slotcast.sources.csv_files import read_csv, store_csv, write_csv
from slotcast.sources.run_store import RunStore
from slotcast.sources.schemas import SLOT_PREDICTIONS
from slotcast.sources.storage import (
    is_complete,
    resolve_output_dir,
    store,
    write_json_record,
)
from slotcast.sources.tables import Tables, with_paths

log = logging.getLogger(__name__)


def forecast_next_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
    retrain: bool = False,
    settings: SlotModelSettings = SlotModelSettings(),
) -> DataFrame:
    """Generate the month's final slot and daily forecast files from the volume history.

    The model is evaluated on a holdout set for the report, then refitted on all rows to forecast.
    Raw predictions are saved before finalization. If complete predictions already exist, the job skips to
    finalization unless `retrain` is set. Each output fully overwrites its previous version.
    """
    tables = Tables(spark, data_dir)
    month_dir = f"{resolve_output_dir(spark, output_dir)}/{month:%Y-%m}"
    tables.check("volume_history", "work_calendar", "slot_template", "day_template")
    raw_path = f"{month_dir}/raw_predictions"
    if retrain or not is_complete(spark, raw_path):
        write_csv(
            _validate_and_forecast(
                tables, month, settings, f"{month_dir}/training_report"
            ),
            raw_path,
        )
    else:
        log.info("Finalizing the raw predictions saved in %s", raw_path)
    raw_predictions = read_csv(spark, raw_path, SLOT_PREDICTIONS, quoted_line_ends=True)
    write_csv(
        finalize.whole_slots(raw_predictions).orderBy(*SLOT_KEY),
        f"{month_dir}/slot_forecast",
    )
    daily_forecast = finalize.fill_day_template(
        finalize.daily_forecasts(raw_predictions), tables.day_template
    )
    return _combine_raw_and_final_forecasts(
        raw_predictions,
        store_csv(daily_forecast.orderBy(*DAY_KEY), f"{month_dir}/daily_forecast"),
    )


def publish_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
    settings: SlotModelSettings = SlotModelSettings(),
) -> DataFrame:
    """Forecast the month, publish the result to the run store, then finalize and score every run.

    The `runs` output subdirectory holds any earlier runs from the input and all runs published there.
    Predictions that are already stored are not duplicated. Returns the raw and final predictions of every run.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    tables.check("volume_history", "work_calendar", "slot_template", "day_template")
    predictions = _validate_and_forecast(
        tables, month, settings, f"{output_root}/training_report"
    )
    run_store = RunStore(spark, f"{output_root}/runs")
    if tables.has("raw_predictions"):
        run_store.adopt(tables.predictions)
    log.info(
        "The forecast is run %d",
        run_store.publish(store_csv(predictions, f"{output_root}/raw_predictions")),
    )

    published_data_dir = with_paths(data_dir, raw_predictions=run_store.path)
    finalizing.finalize_slot_forecast(spark, published_data_dir, output_root)
    daily_forecast = finalizing.finalize_daily_forecast(
        spark, published_data_dir, output_root
    )
    finalizing.export_forecast_files(spark, published_data_dir, output_root)
    store(
        evaluation.forecast_accuracy(spark, published_data_dir),
        f"{output_root}/run_scores",
    )
    return _combine_raw_and_final_forecasts(run_store.read(), daily_forecast, "run_id")


def _combine_raw_and_final_forecasts(
    raw_predictions: DataFrame, daily_forecast: DataFrame, *run_key: str
) -> DataFrame:
    amount_cols = [
        F.col("amount").alias("raw_amount"),
        whole_amount(F.col("amount")).alias("amount"),
        "day_amount",
    ]
    joined = raw_predictions.join(
        daily_forecast.withColumnRenamed("amount", "day_amount"),
        [*run_key, *DAY_KEY],
        "left",
    )
    return joined.select(*run_key, *SLOT_KEY, *amount_cols)


def slot_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
    settings: SlotModelSettings = SlotModelSettings(),
) -> DataFrame:
    """Train on history, calendar and monthly trend, and write raw predictions for every slot of the month.

    Template rows whose date is missing from the calendar are kept with null amounts. The finalization, export and
    scoring jobs can read the written predictions as their `raw_predictions` input.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    predictions = _predict_raw_amounts(
        _validate(tables, month, settings, f"{output_root}/training_report").model,
        tables,
        month,
    )
    unmatched_slots = join_by_date(
        tables.slot_template.filter(in_month(month)), tables.calendar, how="left_anti"
    )
    all_slots = predictions.unionByName(
        unmatched_slots.select(*SLOT_KEY), allowMissingColumns=True
    )
    return store_csv(all_slots, f"{output_root}/raw_predictions")


def baseline_slot_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = HOLDOUT_MONTH,
) -> DataFrame:
    """Forecast from post, slot and day type only, as the calendar-only baseline for the trend models."""
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    fit = _validate(
        tables, month, CALENDAR_ONLY, f"{output_root}/baseline_training_report"
    )
    return store_csv(
        _predict_raw_amounts(fit.model, tables, month),
        f"{output_root}/baseline_raw_predictions",
    )


def _validate(
    tables: Tables, month: date, settings: SlotModelSettings, report_path: str
) -> training.Fit:
    """Fit a model with a holdout split and write a report of row counts and error metrics."""
    fit = training.fit_with_holdout(
        get_slots_by_post_before(tables, month), month, settings
    )
    report = {
        scores.pop("split"): scores
        for scores in (row.asDict() for row in fit.scores().collect())
    }
    report["horizon"] = {"row_count": get_horizon(tables, month).count()}
    log.info("Model for %s: %s", f"{month:%Y-%m}", report)
    write_json_record(tables.spark, report, report_path)
    return fit


def _validate_and_forecast(
    tables: Tables, month: date, settings: SlotModelSettings, report_path: str
) -> DataFrame:
    """Run `_validate`, refit on all rows without rescanning the history, and forecast the month."""
    fit = _validate(tables, month, settings, report_path)
    return _predict_raw_amounts(
        SlotModel.fit(fit.cells, fit.model.trend, month, settings), tables, month
    )


def _predict_raw_amounts(model: SlotModel, tables: Tables, month: date) -> DataFrame:
    return model.predict(get_horizon(tables, month)).select(
        *SLOT_KEY, F.col("prediction").alias("amount")
    )


def network_slot_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
    schedule: network.TrainingSchedule = network.TrainingSchedule(
        epochs=20, epochs_per_average=5
    ),
) -> DataFrame:
    """Train a dense neural network on every post's volume and write its raw predictions for the month's slots."""
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/network_raw_predictions"
    predictions = network.forecast_slots(
        cells_before(tables, month), get_horizon(tables, month), month, schedule
    )
    return store_csv(
        predictions.select(*SLOT_KEY, F.col("prediction").alias("amount")), path
    )


def recursive_month_forecast(
    spark: SparkSession,
    data_dir: str,
    month: date = HOLDOUT_MONTH,
    months: int = 2,
    settings: SlotModelSettings = SlotModelSettings(),
) -> DataFrame:
    """Forecast several months ahead by feeding each month's predicted mean into the next month's lags."""
    tables = Tables(spark, data_dir)
    model = training.fit_on_all(cells_before(tables, month), month, settings)
    return forecasts.recursive_forecast(
        model, get_horizon(tables, month, months), month, months
    )


def quantile_slot_forecast(
    spark: SparkSession, data_dir: str, month: date = HOLDOUT_MONTH
) -> DataFrame:
    """Forecast low, middle and high volume quantiles for every slot, so that planners can allow for peaks."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_quantiles(
        get_slots_by_post_before(tables, month), get_horizon(tables, month), month
    )


def biz_type_forecast(
    spark: SparkSession, data_dir: str, month: date = HOLDOUT_MONTH
) -> DataFrame:
    """Forecast each slot by business type, with the per-type forecasts summing to the post's slot forecast."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_biz_types(
        tables.history, tables.calendar, get_horizon(tables, month), month
    )


def post_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = HOLDOUT_MONTH,
) -> DataFrame:
    """Fit and save one model per post, and directly forecast each post's daily volume for the month."""
    tables = Tables(spark, data_dir)
    daily_totals = totals.daily_totals(tables.volume.filter(before_month(month)))
    fitted_models = daily_model.fit_daily_models(daily_totals, tables.calendar)
    parameters = store(
        fitted_models, f"{resolve_output_dir(spark, output_dir)}/daily_models"
    )
    return daily_model.forecast_days(
        parameters, tables.day_template.filter(in_month(month)), tables.calendar
    )


def profile_mean_forecast(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast without a model, from six-month means per post, slot and day type, with fallbacks for new posts."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_profile_means(
        tables.volume, tables.calendar, tables.slot_template, month
    )


PROFILE_MEAN_FORECAST_SQL = f"""
WITH {SLOTS_CTE}, {CALENDAR_CTE},
recent AS (
    SELECT * FROM slots LEFT JOIN calendar USING (work_date)
    WHERE work_date BETWEEN DATE '2020-06-01' AND DATE '2020-11-30'),
means AS (
    SELECT work_date, post_id, periods,
           (SELECT sum(r.amount) // count(*) FROM recent r
            WHERE r.post_id = t.post_id AND r.periods = t.periods AND r.day_type = c.day_type) AS by_type,
           (SELECT sum(r.amount) // count(*) FROM recent r
            WHERE r.post_id = t.post_id AND r.periods = t.periods) AS by_post,
           (SELECT sum(r.amount) // count(*) FROM recent r WHERE r.periods = t.periods) AS by_slot
    FROM slot_template t LEFT JOIN calendar c USING (work_date)
    WHERE work_date BETWEEN DATE '2020-12-01' AND DATE '2020-12-31')
SELECT work_date, post_id, periods,
       CASE WHEN by_type IS NOT NULL THEN 'day_type' WHEN by_post IS NOT NULL THEN 'post_slot'
            WHEN by_slot IS NOT NULL THEN 'slot' ELSE 'none' END AS basis,
       greatest(coalesce(by_type, by_post, by_slot), 0)::BIGINT AS amount
FROM means
"""
