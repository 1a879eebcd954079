"""Jobs that fit, tune, explain and apply models."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import FORECAST_MONTH, HOLDOUT_MONTH, SLOT_KEY
from slotcast.functions.dates import in_month, shift_month
from slotcast.models import network, training
from slotcast.models.slot_model import HINDSIGHT, SlotModelSettings, SlotModel
from slotcast.operators.evaluation import split_scores
from slotcast.operators.splitting import validation_rows
from slotcast.operators.training_sets import TrendInputs
from slotcast.plans.months import (
    cells_before,
    get_horizon,
    slots_before,
    get_slots_by_post_before,
)
from slotcast.sources.storage import resolve_output_dir, stage, store, write_json_record
from slotcast.sources.tables import Tables

# Ordered from equal weights for all months to the strongest recency weighting.
CANDIDATES = (
    SlotModelSettings(half_life_months=None, trees=4, depth=4),
    SlotModelSettings(half_life_months=3.0, trees=4, depth=3),
    SlotModelSettings(half_life_months=1.0, trees=3, depth=3),
)


def fit_slot_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
    settings: SlotModelSettings = HINDSIGHT,
) -> DataFrame:
    """Fit and save the trend model, then return the reloaded model's training and validation predictions."""
    model, df, _ = training.fit_on_complete_rows(
        slots_before(Tables(spark, data_dir), month), month, settings
    )
    path = f"{resolve_output_dir(spark, output_dir)}/trend_model"
    model.save(path)
    return (
        SlotModel.load(spark, path)
        .predict(df)
        .select(*SLOT_KEY, "split", "amount", "prediction")
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    month: date = FORECAST_MONTH,
    settings: SlotModelSettings = HINDSIGHT,
) -> DataFrame:
    """Report training and validation error after each tree of the model that `fit_slot_regressor` saves."""
    model, df, _ = training.fit_on_complete_rows(
        slots_before(Tables(spark, data_dir), month), month, settings
    )
    return split_scores(model.predict_step_by_step(df), "checkpoint")


def tune_slot_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = HOLDOUT_MONTH,
) -> DataFrame:
    """Evaluate three hyperparameter candidates on a holdout month and save the best model."""
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    holdout_df = slots_before(tables, shift_month(month, 1)).filter(in_month(month))
    tuning = training.tune(
        _filter_known_day_types(cells_before(tables, month)),
        _filter_known_day_types(holdout_df),
        month,
        CANDIDATES,
    )
    trials = [
        {
            "candidate": candidate_id,
            "settings": asdict(model.settings),
            "mse": tuning.errors.get(candidate_id),
        }
        for candidate_id, model in tuning.models.items()
    ]
    write_json_record(
        spark,
        {"chosen": tuning.chosen, "candidates": trials},
        f"{output_root}/tuning_report",
    )
    tuning.models[tuning.chosen].save(f"{output_root}/tuned_model")
    return tuning.predictions.withColumn("chosen", F.col("candidate") == tuning.chosen)


def _filter_known_day_types(df: DataFrame) -> DataFrame:
    return df.filter(F.col("wkd").isNotNull())


def feature_importance(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Compute the permutation importance of post, slot, day type and each monthly lag."""
    slots_df = get_slots_by_post_before(Tables(spark, data_dir), month)
    model, df, _ = training.fit_with_holdout(
        slots_df, month, SlotModelSettings(half_life_months=None)
    )
    return training.permutation_importance(model, validation_rows(df))


def train_dense_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
    schedule: network.TrainingSchedule = network.TrainingSchedule(),
) -> DataFrame:
    """Run distributed training of the 11-128-128-1 network on the full history and write its weights."""
    inputs = TrendInputs(cells_before(Tables(spark, data_dir), month), month)
    weights_df = network.train_network(inputs, schedule).to_table(spark)
    return store(
        weights_df, f"{resolve_output_dir(spark, output_dir)}/network_weights.parquet"
    )


def score_dense_network(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Score all history and horizon slots with the pretrained network, scaling the two sets independently."""
    tables = Tables(spark, data_dir)
    model = network.DenseNetwork.from_table(tables.network_weights)
    return network.score_slots(
        model, stage(slots_before(tables, month)), get_horizon(tables, month), month
    )
